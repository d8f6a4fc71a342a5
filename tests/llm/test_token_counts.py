"""Token counts against the vocabulary's own library."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.rows import documents
from tickyard.llm.token_counts import VOCABULARY, TokenCounter, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
LIBRARY = SentencePieceProcessor(model_file=MODEL)
with open(MODEL, "rb") as file:
    COUNTER = TokenCounter(file.read())
TEXTS = ["<s> </s><unk> <0x0A>", "▁▁ ▁x ▁", "the" * 3000, "=-" * 999, " " * 5000, "aaaa" * 700 + " b" + "=" * 3000,
         "é ﬁ ½ \U0001f600\r\n"]


def test_equal_to_library(spark):
    rows = documents(n=20) + [(1000 + i, t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "id long, text string, n_tokens int").repartition(3)
    found = {(r.id, r.text): r for r in count_tokens(df, limit=100).collect()}
    assert len(found) == len(rows)
    for key in rows:
        text = key[1] or ""
        n = len(LIBRARY.encode(text))
        assert found[key][2:] == (len(text.encode()), n, n > 100), text[:50]
    assert count_tokens(df.limit(0)).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text("the ai\n", max_size=900), st.text("=-*_ ▁", max_size=900))))
def test_any_texts_together(texts):
    assert COUNTER.count(texts).tolist() == [len(ids) for ids in LIBRARY.encode(texts)]
