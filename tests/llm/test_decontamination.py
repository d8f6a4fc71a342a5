"""Benchmark leaks planted among documents made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, sentence
from tickyard.llm.decontamination import common_words, find_leaks, latent_space


def test_finds_planted_items_and_no_others(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, rng.randint(15, 55))) for i in range(30)]
    rows, truth = [], set()
    for i in range(300):
        words = sentence(rng, rng.randint(5, 300)).split()
        if i % 5 == 0:
            item, text = items[i // 5 % 30]
            leaked = text.split()
            if i % 10 == 0:  # reworded: one word in eight differs, the closing words do not
                leaked = [w + "x" if n % 8 == 3 and n < len(leaked) - 3 else w for n, w in enumerate(leaked)]
            at = rng.randint(0, len(words))
            words[at:at] = leaked
            truth.add((i, item))
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0.5 AS share").repartition(4)
    benchmark = spark.createDataFrame([*items, (77, None), (78, "short")], "item_id long, text string")
    found = find_leaks(df, benchmark, "doc_id").collect()
    assert {(r.doc_id, r.item_id) for r in found} == truth
    assert len(found) == len(truth)
    assert find_leaks(df.limit(0), benchmark, "doc_id").count() == 0
    assert find_leaks(df, benchmark.limit(0), "doc_id").count() == 0


def test_finds_short_items_of_common_words_among_rare_ones(spark):
    rng = random.Random(6)
    common = [f"c{i}" for i in range(200)]
    items = [(i, " ".join(rng.sample(common, 8 + i % 7))) for i in range(28)]
    rows = [(i, " ".join(rng.choices(common, k=200))) for i in range(100)]
    for i, text in items:
        rare = [f"r{rng.random()}" for _ in range(80)]
        rare[20 + i:20 + i] = text.split()
        rows.append((1000 + i, " ".join(rare)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_leaks(df, spark.createDataFrame(items, "item_id long, text string"), "doc_id").collect()
    assert {(r.doc_id, r.item_id) for r in found if r.doc_id >= 1000} == {(1000 + i, i) for i, _ in items}


def test_space_is_fitted_on_every_text(spark):
    """Few of very many texts have the items' words; whichever ids they have, all of them shape the space."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(120)]
    items = [" ".join(rng.sample(vocabulary, 20)) for _ in range(12)]
    telling = [(i, " ".join(rng.sample(vocabulary, 12))) for i in range(40)]
    many = spark.range(400_000).select("id", F.lit("x y").alias("text"))
    texts = many.union(spark.createDataFrame(telling, "id long, text string"))
    near = [s.items @ s.items.T for s in (latent_space(texts.withColumn("id", F.col("id") + shift), items, rank=8)
                                          for shift in (0, 1_000_000))]
    assert np.allclose(*near, atol=1e-3)


def test_common_words_equals_table():
    rng = random.Random(4)
    for _ in range(200):
        x, y = ([rng.randint(0, 6) for _ in range(rng.randint(0, 20))] for _ in range(2))
        row = [0] * (len(y) + 1)
        for a in x:
            last, row = row, [0]
            for j, b in enumerate(y):
                row.append(last[j] + 1 if a == b else max(last[j + 1], row[j]))
        assert common_words(x, y) == row[-1]
