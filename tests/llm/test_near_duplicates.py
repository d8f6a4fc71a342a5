"""Near-duplicate classes against a comparison of all pairs."""

import random

from tests.llm.rows import ODD_TEXTS, sentence
from tickyard.llm.components import components
from tickyard.llm.near_duplicates import near_duplicate_classes


def runs(text):
    words, seen, out = (text or "").split(), {}, set()
    for i in range(len(words) - 4):
        run = tuple(words[i:i + 5])
        seen[run] = seen.get(run, 0) + 1
        out.add((run, seen[run]))
    return out


def plain_classes(rows):
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = [(i, runs(t), (t or "").split()) for i, t in rows]
    for n, (i, x, v) in enumerate(sets):
        for j, y, w in sets[:n]:
            if v and (v == w or len(x | y) and len(x & y) >= 0.8 * len(x | y)):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in root}


def test_classes_equal_all_pairs(spark):
    rng = random.Random(11)
    texts = []
    for size in (1, 1, 1, 2, 3, 5, 40):
        base = sentence(rng, rng.randint(120, 400)).split()
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 100)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
    texts += [texts[5], "few words here", "few  words\nhere", "five words are just enough", "five words are just enough"]
    rng.shuffle(texts)
    rows = list(enumerate(texts + ODD_TEXTS))
    df = spark.createDataFrame(rows, "id long, text string").selectExpr("*", "1 AS class", "'x' AS a")
    found = {r["id"]: r["class"] for r in near_duplicate_classes(df, "id").collect()}
    assert found == plain_classes(rows)
    assert near_duplicate_classes(df.limit(0), "id").count() == 0


def test_finds_copies_among_pages_of_one_template(spark):
    rng = random.Random(5)
    template = sentence(rng, 179)
    pages = [f"{template} {' '.join(f'w{rng.random()}' for _ in range(25))}" for _ in range(240)]
    for page in pages[:80]:  # one word of the page's own record differs
        words = page.split()
        words[-rng.randint(1, 25)] = "changed"
        pages.append(" ".join(words))
    rng.shuffle(pages)
    rows = list(enumerate(pages))
    found = near_duplicate_classes(spark.createDataFrame(rows, "id long, text string"), "id").collect()
    assert {r["id"]: r["class"] for r in found} == plain_classes(rows)
    assert len({r["class"] for r in found}) == 240


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0 if i < 21 else 21) for i in range(41)}


def test_components_of_links_in_any_order(spark):
    rng = random.Random(2)
    links = [(rng.randrange(900), rng.randrange(900)) for _ in range(600)]
    root = {i: i for link in links if link[0] != link[1] for i in link}
    for _ in links:  # labels spread along links until all are settled
        before = dict(root)
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(root)
    assert {r.node: r.root for r in found} == root


def test_settled_links_need_no_further_turn(spark):
    context = spark.sparkContext
    context.setJobGroup("settled links", "links of copies to their first text")
    try:
        found = components(spark.range(1, 500).selectExpr("id AS a", "id % 5 AS b").where("a >= 5"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jobs = context.statusTracker().getJobIdsForGroup("settled links")
    assert found.count() == 500
    assert 0 < len(jobs) <= 6
