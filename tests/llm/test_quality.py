"""Quality rules against a plain version, and the classifier on held-out rows."""

import random
import re
from collections import Counter

import pytest

from tests.llm.rows import documents, sentence
from tickyard.llm import quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    repeated = {j for i, r in enumerate(runs) if times[r] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_rule_counts_equal_plain_version(spark):
    rows = documents()
    rng = random.Random(5)
    line = sentence(rng, 12)
    rows += [(900, f"{line}\n{line}\n {line}\n{line} #*|"), (901, f"{line} x {line}"), (902, "ü " * 19), (902, "ü " * 20)]
    df = spark.createDataFrame(rows, "id long, text string").repartition(3)
    model = quality.train_quality(df.selectExpr("id", "text", "1 AS label"))
    found = quality.rate_quality(df, model).collect()
    assert len(found) == len(rows)
    for r in found:
        counts = plain_counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert r.kept == (not r.base_failed)  # one label only: every text counts as good


def test_classifier_separates_held_out_rows(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        text, good = sentence(rng, rng.randint(30, 120)), i % 3 > 0
        rows.append((i, text if good else text.replace(" ", "!! ").upper(), int(good)))
    df = spark.createDataFrame(rows, "id long, text string, label int")
    found = quality.rate_quality(df.where("id >= 300"), quality.train_quality(df.where("id < 300"))).collect()
    assert sum(r.kept == bool(r.label) for r in found) >= 0.97 * len(found)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_without_texts(spark, rows):
    df = spark.createDataFrame(rows, "id long, text string").selectExpr("id", "text", "'x' AS kept")
    model = quality.train_quality(df.selectExpr("id", "text", "CAST(NULL AS INT) AS label"))
    assert [(r.id, r.kept) for r in quality.rate_quality(df, model).collect()] == [(i, False) for i, _ in rows]
