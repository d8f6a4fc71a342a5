"""Secrets by fixed patterns and by the tagger. All credentials here are made up for the test."""

import random
import re

import numpy as np
import pyarrow as pa

from tests.llm.rows import ODD_TEXTS, sentence
from tickyard.llm.chains import best_tags, marginals, token_marginals, token_tags
from tickyard.llm.secrets import N_FEATURES, SecretTagger, Tokens, find_secrets, mask_secrets, train_secret_tagger

ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text):
    found = [("assign", *m.span()) for m in re.finditer(ASSIGN, text or "") if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def rows():
    rng = random.Random(8)
    out = []
    for i in range(240):
        words = sentence(rng, rng.randint(5, 80)).split()
        if i % 3 == 0:
            key = "".join(rng.choice("0123456789abcdef") for _ in range(40))
            words[len(words) // 2:2] = [rng.choice([f'token = "{key}"', f"Api_Key:{key.upper()}", key, "AKIA" + key[:16].upper()])]
        out.append((i, " ".join(words)))
    return out + [(900, "é ñ secret='short' password: AAAABBBBCCCC= AKIA12"), *((1000 + i, t) for i, t in enumerate(ODD_TEXTS))]


def test_pattern_spans_stay_and_clean_texts_have_none(spark):
    df = spark.createDataFrame(rows(), "id long, text string").repartition(3)
    model = train_secret_tagger(df)
    found = find_secrets(df, model).collect()
    assert len(found) == df.count()
    for r in found:
        base = plain_spans(r.text)
        assert [tuple(s) for s in r.secrets if s.kind != "tagged"] == base
        if r.id < 240 and r.id % 3:
            assert not r.secrets
    assert find_secrets(df.limit(0), model).count() == 0


def test_tagger_finds_what_patterns_miss(spark):
    df = spark.createDataFrame(rows(), "id long, text string")
    model = train_secret_tagger(df)
    missed = "the in on re token = <<9F3A77C01BD24E5588AA90CC17DE42B6F00A1C3D>> th an er"  # upper case, in brackets
    given = spark.createDataFrame([(1, missed, "x"), (2, None, "y")], "id long, text string, other string")
    assert [s.kind for s in find_secrets(given, model).collect()[0].secrets] == ["tagged"]
    masked = mask_secrets(given, model).collect()
    assert masked[0].text == "the in on re token = <<<secret>>> th an er" and masked[1].text is None
    assert masked[0].other == "x"


def test_marginals_of_chains_of_any_size():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 9, 30)
    scores, moves = rng.normal(size=(sizes.sum(), 3)), rng.normal(size=(3, 3))
    inside = np.arange(8) < sizes[:, None]
    padded = np.zeros((30, 8, 3))
    padded[inside] = scores
    chance, expected = marginals(padded, moves, sizes)
    found, moved = token_marginals(scores, moves, sizes, together=7)
    assert np.allclose(found, chance[inside])
    assert np.allclose(moved, expected)
    assert token_marginals(scores[:0], moves, sizes[:0])[0].shape == (0, 3)


def test_tags_of_chains_of_any_size():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 20, 50)
    scores, moves = rng.normal(size=(sizes.sum(), 3)).astype(np.float32), rng.normal(size=(3, 3))
    wanted = [best_tags(own[None], moves, np.array([len(own)]))[0] for own in np.split(scores, np.cumsum(sizes)[:-1])]
    assert (token_tags(scores, moves, sizes, cells=40) == np.concatenate(wanted)).all()
    assert len(token_tags(scores[:0], moves, sizes[:0])) == 0


def test_neighbouring_texts_do_not_matter():
    """Any weights tag a text alike alone, in a batch and in another order."""
    rng = np.random.default_rng(3)
    model = SecretTagger(rng.normal(size=(N_FEATURES, 3)).astype(np.float32), rng.normal(size=(3, 3)))
    texts = [t or "" for _, t in rows()]

    def tagged(own):
        found = model.tagged(Tokens.of(pa.array(own)))
        return [found.get(i, []) for i in range(len(own))]

    together = tagged(texts)
    assert sum(map(len, together)) > 1000
    assert together == tagged(texts[::-1])[::-1] == [tagged([t])[0] for t in texts]


def test_lines_without_tokens_train_a_tagger(spark):
    df = spark.createDataFrame([("!!!",), ("...\n???",)], "text string")
    assert [r.secrets for r in find_secrets(df, train_secret_tagger(df, steps=2)).collect()] == [[], []]
