"""Lattice probabilities against listing every cut, and word counts against a plain count."""

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents
from tickyard.llm import likelihood
from tickyard.llm.likelihood import MARK, Pieces, score_texts


def cuts(word):
    if not word:
        yield ()
    for i in range(1, len(word) + 1):
        for rest in cuts(word[i:]):
            yield word[:i], *rest


def test_lattice_equals_all_cuts():
    pieces = Pieces([MARK, MARK + b"th", b"th", b"he", b"the", b"er", "é".encode()], [0, -1, -2, -3, -4, -5, -6])
    chance = dict(zip(pieces.texts, np.exp(pieces.logs), strict=True))
    words = [b"the", b"there", "thé".encode(), b"x", b""]
    truth, used = [], Counter()
    for word in words:
        ways = [(c, math.prod(chance.get(p, 0) for p in c)) for c in cuts(MARK + word)]
        truth.append(sum(p for _, p in ways))
        for way, p in ways:
            for piece in way:
                used[piece] += 2 * p / truth[-1]
    assert np.allclose(pieces.log_probabilities(words, pieces.logs), np.log(truth))
    expected = pieces.expected(words, np.full(len(words), 2))
    assert np.allclose(expected, [used[p] for p in pieces.texts])


@pytest.mark.parametrize("frequent", [150_000, 10])
def test_base_scores_equal_plain_count(spark, monkeypatch, frequent):
    monkeypatch.setattr(likelihood, "FREQUENT_WORDS", frequent)
    rows = documents(n=60)
    df = spark.createDataFrame(rows, "id long, text string").selectExpr("*", "1 AS score").repartition(3)
    found = score_texts(df, "id", F.crc32(F.col("id").cast("string").cast("binary")) % 10 == 0).collect()
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [" end"]
              for i, t in rows}
    held = {i: crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(t for i, own in tokens.items() if not held[i] for t in own)
    n, v = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.id], len(own), n)
        assert r.n_known == sum(counts[t] > 0 for t in own)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own), rel_tol=1e-9)
        assert -1e7 < r.score < 0
    assert score_texts(df.limit(0), "id", F.lit(False)).count() == 0
