"""Encode and decode whole texts with an existing byte-pair vocabulary.

The vocabulary's pre-tokenizer never joins characters across blanks, so a text's tokens are those of its words in
order. Frequent words are compiled, with their token ids, into a minimal acyclic transducer that executors
memory-map; each other distinct word of a batch is merged exactly by the vocabulary's own rules.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickyard.llm.lexicon import Lexicon, compile_lexicon
from tickyard.llm.shared import share_array
from tickyard.llm.words import Words, add_columns, cached_for_step, text_chunks

LEXICON_WORDS = 200_000
OFTEN = 6  # times in a few megabytes of text from which a word counts as frequent there
_CACHE_WORDS = 100_000  # about 30 MB in each Python worker
_MERGED_TOGETHER = 2000  # words; the library's result takes far more memory than the ids

VOCABULARY = "word_bpe_49k.json"


def vocabulary_json(folder: str | None = None) -> str:
    """The tokenizer file's text, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


@cached_for_step
def _tokenizer(definition: str) -> tuple[Tokenizer, list[str]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    size = max(tokenizer.get_vocab().values(), default=-1) + 1
    return tokenizer, [tokenizer.id_to_token(i) or "" for i in range(size)]


@cached_for_step
def _lexicon(file: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(file), mmap_mode="r"))


def frequent_words(df: DataFrame, text: str = "text", most: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of all texts, at most ``most``.

    Counts are summed over pieces of a few megabytes in which the word is frequent; words that are not, are left to
    exact merging.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, text):
            words = Words.of(batch.column(text))
            _, at, times = np.unique(words.hash, return_index=True, return_counts=True)
            raw = words.data.tobytes()
            often = np.flatnonzero((times >= OFTEN) & (words.end[at] - words.start[at] <= 64))
            found = [raw[words.start[i]:words.end[i]] for i in at[often]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(times[often], pa.int64())],
                                             ["word", "times"])

    counts = df.select(text).mapInArrow(count, "word binary, times long").groupBy("word").agg(F.sum("times").alias("n"))
    return [bytes(r.word) for r in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


def build_lexicon(spark: SparkSession, words: list[bytes], definition: str) -> str:
    """Compile the words' token ids and hand the transducer to all executors; returns its file name there."""
    tokenizer, _ = _tokenizer(definition)
    encoded = tokenizer.encode_batch([w.decode() for w in words], add_special_tokens=False)
    return share_array(spark, compile_lexicon(zip(words, (e.ids for e in encoded), strict=True)), "lexicon")


class WordEncoder:
    """Token ids and decoded text of words, each as one string."""

    def __init__(self, definition: str, lexicon: Lexicon) -> None:
        self.tokenizer, self.pieces = _tokenizer(definition)
        self.lexicon = lexicon
        self.listed: dict[int, tuple[str, str, int]] = {}
        self.merged: dict[bytes, tuple[str, str, int]] = {}

    def entry(self, ids: list[int]) -> tuple[str, str, int]:
        return " ".join(map(str, ids)), " ".join([self.pieces[i] for i in ids]), len(ids)

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[tuple[str, str, int]]:
        numbers = self.lexicon.find(data, start, end).tolist()
        raw, out, unseen = data.tobytes(), [], {}
        for i, (number, a, b) in enumerate(zip(numbers, start.tolist(), end.tolist(), strict=True)):
            if number >= 0:
                found = self.listed.get(number)
                if found is None:
                    found = self.listed[number] = self.entry(self.lexicon.tokens(number))
            else:
                found = self.merged.get(raw[a:b])
                if found is None:
                    unseen[i] = raw[a:b]
            out.append(found)
        for some in batched(unseen.items(), _MERGED_TOGETHER):
            if len(self.merged) > _CACHE_WORDS:
                self.merged.clear()
            texts = [word.decode() for _, word in some]
            for (i, word), e in zip(some, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                out[i] = self.merged[word] = self.entry(e.ids)
        return out


@cached_for_step
def _encoder(definition: str, file: str) -> WordEncoder:
    return WordEncoder(definition, _lexicon(file))


def _strings(batch: pa.RecordBatch, text: str, encoder: WordEncoder) -> Iterator[tuple[int, str, str]]:
    """Number of tokens, ids and decoded text of each text."""
    words = Words.of(batch.column(text))
    _, at, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
    entries = encoder.encode(words.data, words.start[at], words.end[at])
    ids, decoded = [e[0] for e in entries], [e[1] for e in entries]
    sizes = words.per_text(np.array([e[2] for e in entries], np.int64)[inverse] if entries else np.zeros(0, np.int64))
    empty = {i for i, e in enumerate(entries) if not e[2]}
    order = inverse.tolist()
    for n, a, b in zip(sizes.tolist(), words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        own = order[a:b] if not empty else [i for i in order[a:b] if i not in empty]
        yield n, " ".join([ids[i] for i in own]), " ".join([decoded[i] for i in own])


def encode_texts(df: DataFrame, text: str = "text", folder: str | None = None, digests: bool = False,
                 drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the token ids of each whole text and what they decode to.

    Adds ``n_tokens`` and ``token_ids`` (an array) and ``decoded``; with ``digests`` the SHA-256 of the ids joined by
    blanks and of the decoded text instead. A null or empty text has no tokens and decodes to the empty text. Text
    that spells a special token gets that token's id.
    """
    definition = vocabulary_json(folder)
    file = build_lexicon(df.sparkSession, frequent_words(df, text), definition)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = list(_strings(batch, text, _encoder(definition, file)))
        n = pa.array([r[0] for r in rows], pa.int64())
        if digests:
            return [n, *(pa.array([sha256(r[i].encode()).hexdigest() for r in rows], pa.string()) for i in (1, 2))]
        return [n, pa.array([list(map(int, r[1].split())) for r in rows], pa.list_(pa.int32())),
                pa.array([r[2] for r in rows], pa.string())]

    fields = ("n_tokens long, ids_sha256 string, decoded_sha256 string" if digests
              else "n_tokens long, token_ids array<int>, decoded string")
    return add_columns(df, compute, fields, text, drop)
