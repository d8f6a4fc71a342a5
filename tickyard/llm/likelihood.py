"""Score texts by the probability of their words as lattices of subword pieces.

An existing vocabulary supplies the pieces and their first weights. Each distinct word of the corpus is a lattice of
all ways to cut it into pieces; one pass over the training words turns the first weights into expected piece counts,
and a word's probability is the sum over all its cuts (forward recursion on a log scale). A text's words are
independent, so its probability is their product and that of its end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickyard.llm.words import Words, running_hash, slice_hash, text_chunks
from tickyard.session import materialize

VOCABULARY = "piece_bpe_32k.model"
MARK = "▁".encode()  # how pieces write the begin of a word
LONGEST_PIECE = 24  # bytes; longer pieces are not used
FREQUENT_WORDS = 150_000  # words whose scores every task holds
COUNT_BYTES = 8_000_000
_SLOTS = 20
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_CODES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)


class Pieces:
    """Pieces by the hash of their bytes; the last 256 are the single bytes, so every word can be cut."""

    def __init__(self, pieces: list[bytes], scores: list[float]) -> None:
        self.texts = [*pieces, *(bytes([b]) for b in range(256))]
        weights = np.append(1 / (1 - np.array(scores)), np.full(256, 1e-5))  # scores count down from the commonest
        self.logs = np.log(weights / weights.sum())
        self.hashes = np.array([self._hash(p) for p in self.texts], np.uint64)
        self.slots = np.full(1 << _SLOTS, -1, np.int32)
        self.next = np.full(len(self.texts), -1, np.int32)  # the piece that had the slot before
        for i, slot in enumerate((self.hashes >> np.uint64(64 - _SLOTS)).tolist()):
            self.next[i], self.slots[slot] = self.slots[slot], i

    @staticmethod
    def _hash(piece: bytes) -> int:
        running = running_hash(_CODES[np.frombuffer(piece, np.uint8)])
        return int(slice_hash(running, np.array([0]), np.array([len(piece)]))[0])

    @classmethod
    def load(cls, folder: str | None = None) -> Pieces:
        """The vocabulary's ordinary pieces, from ``folder`` or the folder that TOKENIZER_DIR names."""
        model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
        rows = [(model.id_to_piece(i).encode(), model.get_score(i)) for i in range(model.get_piece_size())
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        rows = [(p, s) for p, s in rows if len(p) <= LONGEST_PIECE and len(p) > 1]
        return cls([p for p, _ in rows], [s for _, s in rows])

    def edges(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each word, end and piece length (less one): the piece that ends there, or -1; and the words' sizes."""
        marked = [MARK + w for w in words]
        sizes = np.array([len(w) for w in marked])
        data = np.frombuffer(b"".join(marked), np.uint8)
        running = running_hash(_CODES[data])
        first = np.cumsum(sizes) - sizes
        out = np.full((len(words), sizes.max(initial=0), LONGEST_PIECE), -1, np.int32)
        word = np.repeat(np.arange(len(words)), sizes)
        end = np.arange(len(data)) + 1
        for size in range(1, LONGEST_PIECE + 1):
            able = end - size >= first[word]
            a, b, w = end[able] - size, end[able], word[able]
            keys = slice_hash(running, a, b)
            piece = self.slots[(keys >> np.uint64(64 - _SLOTS)).astype(np.int64)]
            while True:
                other = np.flatnonzero((piece >= 0) & (self.hashes[piece] != keys))
                if not len(other):
                    break
                piece[other] = self.next[piece[other]]
            out[w, b - 1 - first[w], size - 1] = piece
        return out, sizes

    def forward(self, edges: np.ndarray, logs: np.ndarray) -> np.ndarray:
        """Log-probability of each word's first bytes, over all cuts."""
        n, length, _ = edges.shape
        ahead = np.full((n, length + LONGEST_PIECE), -np.inf)
        ahead[:, LONGEST_PIECE - 1] = 0
        for t in range(length):
            before = ahead[:, t:t + LONGEST_PIECE][:, ::-1]
            ahead[:, t + LONGEST_PIECE] = _log_sum(np.where(edges[:, t] >= 0, before + logs[edges[:, t]], -np.inf))
        return ahead[:, LONGEST_PIECE - 1:]

    def log_probabilities(self, words: list[bytes], logs: np.ndarray) -> np.ndarray:
        """The natural logarithm of each word's probability."""
        out = np.zeros(len(words))
        for group in _alike(words):
            edges, sizes = self.edges([words[i] for i in group])
            out[group] = self.forward(edges, logs)[np.arange(len(group)), sizes]
        return out

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all cuts of all words by their probability."""
        total = np.zeros(len(self.logs))
        for group in _alike(words):
            edges, sizes = self.edges([words[i] for i in group])
            ahead = self.forward(edges, self.logs)
            n, length, _ = edges.shape
            rows = np.arange(n)
            behind = np.full((n, length + 1), -np.inf)
            behind[rows, sizes] = 0
            whole, times = ahead[rows, sizes], counts[group]
            for t in range(length, 0, -1):
                for size in range(1, min(t, LONGEST_PIECE) + 1):
                    piece = edges[:, t - 1, size - 1]
                    on = np.flatnonzero((piece >= 0) & (behind[:, t] > -np.inf))
                    if len(on):
                        rest = self.logs[piece[on]] + behind[on, t]
                        behind[on, t - size] = np.logaddexp(behind[on, t - size], rest)
                        share = np.exp(ahead[on, t - size] + rest - whole[on])
                        total += np.bincount(piece[on], share * times[on], len(total))
        return total


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(1)
    safe = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(x - safe[:, None]).sum(1)) + safe


def _alike(words: list[bytes], cells: int = 60_000) -> Iterator[np.ndarray]:
    """Indices of words of about one length, so that a group's table stays small."""
    sizes = np.array([len(w) + len(MARK) for w in words])
    order, at = np.argsort(sizes, kind="stable"), 0
    while at < len(order):
        to = at + 1
        while to < len(order) and (to - at + 1) * sizes[order[min(len(order) - 1, to + 255)]] <= cells:
            to = min(len(order), to + 256)
        yield order[at:to]
        at = to


def _count_words(rows: DataFrame) -> DataFrame:
    """(word, c) for each distinct word, with its count in training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text", COUNT_BYTES):
            words = Words.of(batch.column("text"), _FOLD)
            trained = ~np.array(batch.column("held_out").to_pylist(), bool)[words.text]
            _, at, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
            times = np.bincount(inverse, trained, len(at)).astype(np.int64)
            raw = words.data.tobytes()
            found = [raw[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(times)], ["word", "n"])

    return rows.select("text", "held_out").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("c"))


def score_texts(df: DataFrame, id: str, held_out: Column, text: str = "text", folder: str | None = None) -> DataFrame:
    """One row for each row of ``df``: the log10-probability of its text, and that under a plain word model.

    Texts are lower-cased (A-Z) and learned from where ``held_out`` is false or null. Tokens are words and one end
    for each text; a null text is empty and has only the end. ``n_known`` counts tokens that training texts have,
    ``train_tokens`` all of theirs; ``base_score`` is the smoothed single-word model, ``score`` the lattice model.
    """
    pieces = Pieces.load(folder)
    context = df.sparkSession.sparkContext
    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counted = materialize(_count_words(rows))
    shared = context.broadcast(pieces)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.logs))
        for batch in batches:
            total += shared.value.expected(batch.column("word").to_pylist(), batch.column("c").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["piece", "n"])

    found = counted.where("c > 0").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(
        F.sum("n").alias("n")).toArrow()  # a row for each piece of the vocabulary
    expected = np.full(len(pieces.logs), 0.01)
    expected[found.column("piece").to_numpy()] += found.column("n").to_numpy()
    ends = rows.where("not held_out").count()
    whole = expected.sum() + ends + 0.01
    logs, end_log = np.log(expected / whole), float(np.log((ends + 0.01) / whole))

    weights = context.broadcast(logs)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shared.value.log_probabilities(words, weights.value))], ["word", "c", "log"])

    known = materialize(counted.mapInArrow(weigh, "word binary, c long, log double"))
    total, distinct = known.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    n, v = total + ends, distinct + (ends > 0)
    below = np.log10(n + 0.1 * (v + 1))

    top = known.orderBy(F.desc("c"), "word").limit(FREQUENT_WORDS).toArrow()
    listed = Words.of(top.column("word").combine_chunks().cast(pa.string()))
    order = np.argsort(listed.hash)
    frequent = context.broadcast((listed.hash[order], top.column("c").to_numpy()[order], top.column("log").to_numpy()[order]))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text one row with the sums over frequent words, and one for each of its other words."""
        hashes, counts, scores = frequent.value
        for batch in text_chunks(batches, "text"):
            words = Words.of(batch.column("text"), _FOLD)
            at = np.minimum(np.searchsorted(hashes, words.hash), max(0, len(hashes) - 1))
            common = hashes[at] == words.hash if len(hashes) else np.zeros(len(words.hash), bool)
            c = np.where(common, counts[at], 0) if len(hashes) else np.zeros(len(words.hash))
            base = np.where(common, np.log10(c + 0.1), 0)
            score = np.where(common, scores[at], 0) if len(hashes) else base
            rare = np.flatnonzero(~common)
            size, raw, row = batch.num_rows, words.data.tobytes(), batch.column("row").to_numpy()
            # No word holds a blank, so these keys match none and spread evenly.
            keys = [b" %d" % r for r in row.tolist()]
            keys += [raw[a:b] for a, b in zip(words.start[rare].tolist(), words.end[rare].tolist(), strict=True)]
            none, zeros = np.zeros(len(rare), np.int64), np.zeros(len(rare))
            of = np.append(np.arange(size), words.text[rare])
            first = pa.array(of, mask=np.arange(len(of)) >= size)  # only a text's first row names it
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(first), batch.column("held_out").take(first), pa.array(row[of]), pa.array(keys, pa.binary()), pa.array(np.append(np.diff(words.first), none)),
                 pa.array(np.append(words.per_text((common & (c > 0)).astype(np.int64)), none)),
                 pa.array(np.append(words.per_text(base), zeros)), pa.array(np.append(words.per_text(score), zeros))],
                ["id", "held_out", "row", "word", "words", "known", "base", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    sums = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        gather, f"id {kind}, held_out boolean, row long, word binary, words long, known long, base double, score double")
    joined = sums.join(known, "word", "left")
    plain = F.when(F.col("c").isNotNull(), F.log10(F.col("c") + 0.1)).otherwise(0.0)
    found = joined.groupBy("row").agg(
        F.first("id", ignorenulls=True).alias("id"), F.first("held_out", ignorenulls=True).alias("held_out"),
        F.sum("words").alias("words"), F.sum(F.col("known") + F.when(F.col("c") > 0, 1).otherwise(0)).alias("known"),
        F.sum(F.col("base") + plain).alias("base"), F.sum(F.col("score") + F.coalesce("log", F.lit(0.0))).alias("score"))
    tokens = F.col("words") + 1
    return found.select(
        F.col("id").alias(id), "held_out", tokens.alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"), F.lit(int(n)).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(ends + 0.1)) - tokens * float(below)).alias("base_score"),
        ((F.col("score") + end_log) / float(np.log(10))).alias("score"))
