from tickyard.llm.samples import sample_values


def test_samples_are_bounded_distinct_and_ignore_order_and_copies(spark):
    rows = [(f"line {i}", i % 3 == 0) for i in range(3000)] + [(None, True), ("odd", None)]
    one = sample_values(spark.createDataFrame(rows + [("line 0", True)] * 2000, "v string, k boolean"), "v", "k", 50)
    two = sample_values(spark.createDataFrame(rows[::-1], "v string, k boolean").repartition(7), "v", "k", 50)
    assert one == two
    assert {k: len(set(v)) for k, v in one.items()} == {True: 50, False: 50}
    assert all((int(v.split()[1]) % 3 == 0) == k for k, values in one.items() for v in values if v)


def test_small_and_empty_tables_are_taken_whole(spark):
    few = spark.createDataFrame([("a", True), ("b", True), ("a", True)], "v string, k boolean")
    assert {k: sorted(v) for k, v in sample_values(few, "v", "k", 5).items()} == {True: ["a", "b"]}
    assert sample_values(few.limit(0), "v", "k", 5) == {}
