"""The corpus pipeline on rows made up for the test."""

import random

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, sentence


def test_stages_remove_what_they_should(spark, tmp_path):
    rng = random.Random(21)
    texts = [sentence(rng, rng.randint(60, 200)) for _ in range(120)]
    item = sentence(rng, 30)
    texts[3] = texts[2] + " tail"  # near copy
    texts[5] = f"{texts[5]} {item}"  # leak
    texts[7] += ' token = "0123456789abcdef0123456789abcdef"'  # made-up secret
    rows = [(i, t, "en", f"src{i % 3}", len(t), None) for i, t in enumerate(texts)]
    odd = [(500 + i, t, None, None, None, "x") for i, t in enumerate(ODD_TEXTS)] + [rows[9], rows[9]]
    schema = "doc_id long, text string, lang string, source string, n_chars int, kept string"
    for name, given in (("plain", rows), ("odd", rows + odd), ("empty", [])):
        spark.createDataFrame(given, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        found = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        ids = sorted(r.doc_id for r in found if r.doc_id < 500)
        assert ids == ([i for i in range(120) if i not in (3, 5)] if given else [])
        assert all(r.n_tokens == len(r.token_ids) > 0 for r in found)


def test_secrets_are_masked(spark):
    rng = random.Random(22)
    secret = "0123456789abcdef0123456789abcdef"  # made up
    rows = [(i, sentence(rng, 50) + (f'\ntoken = "{secret}" {sentence(rng, 5)}' if i % 4 == 0 else ""), "en", "a", 0) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    for doc in corpus_pipeline.mask_secrets(spark, docs, "").collect():
        before = rows[doc.doc_id][1]
        assert doc.n_chars == len(doc.text) and secret not in doc.text
        assert ("<secret>" in doc.text) == (secret in before)
        assert doc.text.split("\n")[0] == before.split("\n")[0]
