"""Language evidence: texts decide, and other evidence decides where texts cannot."""

import random

import numpy as np
import pyarrow as pa

from tests.llm.rows import ODD_TEXTS, sentence
from tickyard.llm.language import NO_SLOT, _trigrams, identify_languages

SYLLABLES = {"en": "th an er in on re st nd", "fr": "eau oi é ç que ai ou ment", "de": "sch ung ei ä keit ch ö ver"}


def rows(n=300):
    rng = random.Random(3)
    out = []
    for i in range(n):
        code = ("en", "fr", "de")[i % 3]
        declared = code if i % 10 else rng.choice(["en", "fr", None, "xx"])
        out.append((i, sentence(rng, 40, SYLLABLES[code]), declared, f"www.{code}site{i % 6}.{code}", code))
    return out


def test_texts_outweigh_wrong_declarations(spark):
    given = rows()
    df = spark.createDataFrame(given, "id long, text string, declared string, host string, truth string")
    found = {r.id: r for r in identify_languages(df, "id", languages=("de", "en", "fr")).collect()}
    assert len(found) == len(given)
    assert all(found[i].language == truth and found[i].kept for i, *_, truth in given)


def test_host_and_markup_decide_for_texts_without_trigrams(spark):
    given = rows() + [(1000, "12", "fr", "www.frsite1.fr", "fr"), (1001, "12", None, "new.desite2.de", "de")]
    df = spark.createDataFrame(given, "id long, text string, declared string, host string, truth string")
    found = {r.id: r.language for r in identify_languages(df, "id", languages=("de", "en", "fr")).collect()}
    assert (found[1000], found[1001]) == ("fr", "de")


def test_odd_and_missing_rows(spark):
    given = [(i % 7, t, None, None) for i, t in enumerate(ODD_TEXTS * 2)]
    df = spark.createDataFrame(given, "id long, text string, declared string, host string")
    found = identify_languages(df.selectExpr("*", "1 AS kept", "2 AS logs"), "id").collect()
    assert len(found) == len(given)
    assert sum(r.language is None and not r.kept for r in found) == 6
    assert identify_languages(df.limit(0), "id").count() == 0


def test_other_languages_and_junk_are_not_kept(spark):
    strange = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności", "Все люди рождаются свободными и равными",
               "すべての人間は、生まれながらにして自由であり", "#### 1234 || 5567 -- 99 %% 12 ++ 38"]
    given = rows() + [(1000 + i, t, None, None, None) for i, t in enumerate(strange)]
    df = spark.createDataFrame(given, "id long, text string, declared string, host string, truth string")
    found = {r.id: r for r in identify_languages(df, "id").collect()}
    assert {(found[i].language, found[i].kept) for i in range(1000, 1004)} == {("other", False)}
    assert all(found[i].language == truth and found[i].kept for i, *_, truth in given[:300])


def test_rarely_declared_languages_are_told_apart(spark):
    """Two languages made up for the test, each declared by under one in a hundred texts, besides 150 stray codes."""
    rng = random.Random(8)
    given = rows(1500)
    rare = {"cy": "wy dd ll ngh rhw yn fy", "fi": "ää kk uo yö iss tta nen"}
    strange = [(5000 + i, sentence(rng, 120, rare[code]), code if i % 4 else None, None, code)
               for i, code in enumerate(["cy", "fi"] * 8)]
    stray = [(9000 + i, sentence(rng, 40, SYLLABLES["en"]), f"q{i}", None, "en") for i in range(150)]
    df = spark.createDataFrame(given + strange + stray, "id long, text string, declared string, host string, truth string")
    found = {r.id: r for r in identify_languages(df.coalesce(2), "id").collect()}
    assert len(found) == len(given) + len(strange) + len(stray)
    assert all(found[i].language == truth and found[i].kept for i, *_, truth in given + strange + stray)


def test_neighbouring_texts_do_not_matter(spark):
    """Each text's own evidence is the same alone, in a batch and in another order."""
    texts = [t for _, t, *_ in rows(30)] + ["ok", "", "a", None, "xy"]
    table = np.random.default_rng(1).random(NO_SLOT + 1)
    table[NO_SLOT] = 0

    def scores(own):
        slots, bounds = _trigrams(pa.record_batch({"text": pa.array(own, pa.string())}), "text")
        return [table[slots[a:b]].sum() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    together = scores(texts)
    assert together == scores(texts[::-1])[::-1] == [scores([t])[0] for t in texts]
    assert together[-5:] == [0] * 5
