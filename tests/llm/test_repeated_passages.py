"""Removed passages against a plain search for every run of twenty words."""

import random

import pytest

from tests.llm.rows import ODD_TEXTS, sentence
from tickyard.llm import repeated_passages


def plain(rows):
    first, out = {}, []
    for i, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            run = tuple(words[at:at + 20])
            if first.setdefault(run, (i, at)) != (i, at):
                gone.update(range(at, at + 20))
        out.append((i, len(words), len(gone), b" ".join(w for n, w in enumerate(words) if n not in gone).decode()))
    return out


@pytest.mark.parametrize("frequent", [10_000, 12])
def test_equal_to_plain_search(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    monkeypatch.setattr(repeated_passages, "SHARD_PASSAGES", 50)
    rng = random.Random(6)
    shared = [sentence(rng, n) for n in (19, 20, 21, 60, 200)]
    texts = []
    for i in range(120):
        parts = [sentence(rng, rng.randint(1, 40)) for _ in range(3)]
        parts.insert(1, rng.choice(shared))
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    texts += [texts[4], texts[4] + " more", "one two three " * 60, *ODD_TEXTS]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "id long, text string").selectExpr("*", "1 AS row").repartition(4)
    found = repeated_passages.remove_repeats(df, "id").collect()
    assert sorted(map(tuple, found)) == plain(rows)


def test_repeated_rows_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    df = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "id long, text string")
    found = repeated_passages.remove_repeats(df, "id", digests=True).collect()
    assert sorted((r.id or 9, r.n_removed) for r in found) == [(1, 0), (1, 0), (2, 0), (9, 30)]
    assert repeated_passages.remove_repeats(df.limit(0), "id").count() == 0
