"""Encoding and decoding against the vocabulary's own library, text by text."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tests.llm.rows import documents
from tickyard.llm import encoding
from tickyard.llm.encoding import WordEncoder, encode_texts, vocabulary_json
from tickyard.llm.lexicon import Lexicon, compile_lexicon
from tickyard.llm.words import Words, add_columns

TEXTS = ["It's we'll THE<|endoftext|>x <|startoftext|>", "Σίσυφος ΟΔΟΣ İstanbul 1234 ½²", "éa ́b c d\x1ce ​"]


def test_equal_to_library(spark):
    rows = documents(n=20)
    rows += [(1000 + i, t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id long, text string").repartition(3)
    library = Tokenizer.from_str(vocabulary_json())
    plain = {(r.id, r.text): r for r in encode_texts(df).collect()}
    digests = {(r.id, r.text): r for r in encode_texts(df, digests=True).collect()}
    assert len(plain) == len(rows)
    for key in rows:
        ids = library.encode(key[1] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (plain[key].n_tokens, plain[key].token_ids, plain[key].decoded) == (len(ids), ids, decoded)
        assert digests[key].ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[key].decoded_sha256 == sha256(decoded.encode()).hexdigest()
    assert encode_texts(df.limit(0)).count() == 0


def test_workers_free_the_encoder_when_another_step_begins(spark):
    df = spark.createDataFrame(documents(n=20), "id long, text string").repartition(4)
    encode_texts(df).collect()

    def held(batch):
        caches = (encoding._tokenizer, encoding._lexicon, encoding._encoder)
        return [pa.array([sum(c.cache_info().currsize for c in caches)] * batch.num_rows, pa.int64())]

    assert {r.held for r in add_columns(df, held, "held long").collect()} == {0}


def test_encoder_keeps_a_bounded_number_of_rare_words():
    texts = [f"w{i}" for i in range(150_000)]  # made up for this test
    words = Words.of(pa.array([" ".join(texts)]))
    encoder = WordEncoder(vocabulary_json(), Lexicon(compile_lexicon([])))
    found = encoder.encode(words.data, words.start, words.end)
    assert len(encoder.merged) <= 105_000
    library = Tokenizer.from_str(vocabulary_json()).encode_batch(texts, add_special_tokens=False)
    assert [f[0] for f in found] == [" ".join(map(str, e.ids)) for e in library]


def test_lexicon_finds_its_words_only():
    words = [b"", b"a", b"ab", b"abc", b"bc", b"xbc", "ñu".encode(), b"zzzz"]
    lexicon = Lexicon(compile_lexicon([(w, [i, i + 1]) for i, w in enumerate(words)]))
    probes = [*words, b"b", b"abcd", b"c", b"zzz"]
    data = np.frombuffer(b"".join(probes), np.uint8)
    ends = np.cumsum([len(p) for p in probes])
    found = lexicon.find(data, ends - [len(p) for p in probes], ends)
    assert [lexicon.tokens(i)[0] for i in found[:len(words)]] == list(range(len(words)))
    assert (found[len(words):] == -1).all()
    assert len(lexicon.targets) < sum(map(len, words))  # shared endings
