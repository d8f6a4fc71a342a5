"""Remove passages of twenty words or more that an earlier place in the corpus already has.

Every run of twenty words has an anchor, its smallest five-word hash, so equal runs have equal anchors. Only runs
whose anchor recurs can be repeated; a bitmap of fixed size tells which to cut out of their texts. They are dealt to shards by anchor; each shard confirms the phrases that occur
again, compiles them into an Aho-Corasick automaton over words, and streams its texts' passages through it to locate
every occurrence. Passages with an anchor too frequent for one shard are matched by grouped aggregation instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.llm.words import Words, add_columns, mix, repeated, running_hash, slice_hash, text_chunks
from tickyard.session import materialize, scratch_path

PHRASE = 20
ANCHOR = 5
LONGEST = 64  # phrases of one passage row
SHARD_PASSAGES = 1_500  # an automaton of so many stays in a processor's cache
FREQUENT = 10_000  # passages with one anchor from which they are matched by aggregation
MARK_BITS = 27  # of the bitmap of recurring anchors


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First phrase and number of phrases of each passage with one anchor, the anchor, and how often it counts."""
    begin, _ = words.windows(PHRASE)
    if not len(begin):
        return begin, begin, np.zeros(0, np.uint64), begin
    at = np.arange(len(words.hash) - ANCHOR + 1)
    runs = slice_hash(running_hash(words.hash), at, at + ANCHOR)
    least = runs
    for step in (1, 2, 4, 8):  # the smallest of 2, 4, 8 and 16 neighbouring runs
        least = np.minimum(least[:-step], least[step:])
    least = least[begin]
    new = np.ones(len(begin), bool)
    new[1:] = (least[1:] != least[:-1]) | (begin[1:] != begin[:-1] + 1)
    first = np.flatnonzero(new)
    nth = np.arange(len(begin)) - np.repeat(first, np.diff(first, append=len(begin)))
    first = np.flatnonzero(nth % LONGEST == 0)
    anchor = least[first]
    twice = np.isin(anchor, np.unique(runs[repeated(runs)]))
    return begin[first], np.diff(first, append=len(begin)), anchor, 1 + twice


def _anchor_counts(texts: DataFrame) -> DataFrame:
    """(anchor, n) of anchors that recur, with the number of their passages."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            _, _, anchor, times = _anchors(Words.of(batch.column("text")))
            own, of = np.unique(anchor, return_inverse=True)
            n = np.bincount(of, times, len(own)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(n)], ["anchor", "n"])

    return texts.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(
        F.sum("n").alias("n")).where("n > 1")


def _marks(anchors: DataFrame) -> np.ndarray:
    """A bitmap of 2**MARK_BITS places with those of the given anchors set; others may share their places."""
    place = F.col("anchor").bitwiseAND((1 << MARK_BITS) - 1)
    bit = F.expr("shiftleft(1L, CAST(anchor & 63 AS INT))")
    found = anchors.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << MARK_BITS - 6, np.int64)
    out[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return out.view(np.uint64)


def _marked(anchor: np.ndarray, marks: np.ndarray) -> np.ndarray:
    place = anchor & np.uint64((1 << MARK_BITS) - 1)
    return (marks[place >> np.uint64(6)] >> (anchor & np.uint64(63)) & np.uint64(1)).astype(bool)


def _passages(texts: DataFrame, recurring: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """The passages with marked anchors, cut out of their texts.

    An anchor that is marked by accident costs space only, as phrases are compared whole.
    """
    shared = texts.sparkSession.sparkContext.broadcast((recurring, frequent))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            words = Words.of(batch.column("text"))
            begin, phrases, anchor, _ = _anchors(words)
            chosen = _marked(anchor, shared.value[0])
            begin, phrases, anchor = begin[chosen], phrases[chosen], anchor[chosen]
            of, raw = words.text[begin], words.data.tobytes()
            a, b = words.start[begin].tolist(), words.end[begin + phrases + PHRASE - 2].tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("place").take(pa.array(of)), batch.column("row").take(pa.array(of)),
                 pa.array(anchor.view(np.int64)), pa.array(_marked(anchor, shared.value[1])),
                 pa.array((begin - words.first[of]).astype(np.int32)),
                 pa.array([raw[x:y] for x, y in zip(a, b, strict=True)], pa.binary())],
                ["place", "row", "anchor", "frequent", "start", "words"])

    return texts.select("place", "row", "text").mapInArrow(
        cut, "place long, row long, anchor long, frequent boolean, start int, words binary")


def locate_repeats(passages: pa.Table) -> pa.Table:
    """(row, start, end) of the words of one shard that an earlier equal phrase makes redundant.

    Each distinct word becomes one letter. Phrases that occur again by their hashes make up the automaton, which
    finds all their occurrences; of each, the first in the order of places is no repeat.
    """
    passages = passages.sort_by([(c, "ascending") for c in ("place", "start", "row")])
    words = Words.of(passages.column("words").combine_chunks().cast(pa.large_string()))
    letters = np.unique(words.hash, return_inverse=True)[1] + 1
    letters[letters >= 0xD800] += 0x800  # these are no characters
    text = letters.astype("<u4").tobytes().decode("utf-32-le")
    begin, phrase = words.windows(PHRASE)
    again = {text[i:i + PHRASE] for i in begin[repeated(phrase)].tolist()}
    found: list[list[int]] = []
    if again:
        automaton = ahocorasick.Automaton()
        for number, key in enumerate(again):
            automaton.add_word(key, number)
        automaton.make_automaton()
        origins: list[tuple[int, int] | None] = [None] * len(again)
        places = (passages.column(c).to_pylist() for c in ("place", "start", "row"))
        for place, start, row, a, b in zip(*places, words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            for end, number in automaton.iter(text[a:b]):
                at = start + end - PHRASE + 1
                origin = origins[number]
                if origin is None:
                    origins[number] = (place, at)
                elif (place, at) > origin:
                    if found and found[-1][0] == row and found[-1][1] <= at <= found[-1][2]:
                        found[-1][2] = at + PHRASE
                    else:
                        found.append([row, at, at + PHRASE])
    columns = list(zip(*found, strict=True)) or [(), (), ()]
    return pa.table([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.int32()) for c in columns[1:])],
                    ["row", "start", "end"])


def _frequent_repeats(passages: DataFrame) -> DataFrame:
    """As ``locate_repeats``, for anchors that too many passages share, one row for each phrase."""
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "words"):
            words = Words.of(batch.column("words"))
            begin, one = words.windows(PHRASE)
            two = slice_hash(running_hash(mix(words.hash ^ np.uint64(0xABCDEF))), begin, begin + PHRASE)
            of = words.text[begin]
            start = batch.column("start").to_numpy()[of] + begin - words.first[of]
            yield pa.RecordBatch.from_arrays(
                [batch.column("place").take(pa.array(of)), batch.column("row").take(pa.array(of)),
                 pa.array(start.astype(np.int32)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                ["place", "row", "start", "one", "two"])

    rows = passages.select("place", "row", "start", F.col("words").cast("string").alias("words")).mapInArrow(
        phrases, "place long, row long, start int, one long, two long")
    first = rows.groupBy("one", "two").agg(F.min(F.struct("place", "start")).alias("first"), F.count("*").alias("n"))
    later = rows.join(first.where("n > 1"), ["one", "two"]).where(F.struct("place", "start") > F.col("first"))
    return later.select("row", "start", (F.col("start") + PHRASE).alias("end"))


def remove_repeats(df: DataFrame, id: str, text: str = "text", digests: bool = False) -> DataFrame:
    """One row (id, n_words, n_removed, kept) for each row of ``df``; ``kept`` has the kept words joined by blanks.

    A word goes if a run of twenty words around it also starts earlier: in a row with a smaller id, or further up in
    the same one. Rows with one id count as one document, null ids come last. Null texts have no words. With
    ``digests`` the SHA-256 of the kept words stands for them, as ``kept_sha256``.
    """
    place = F.coalesce(F.col(id).cast("long"), F.lit((1 << 63) - 1))
    texts = df.select(F.col(id).alias("id"), place.alias("place"), F.xxhash64(id, text).alias("row"),
                      F.col(text).alias("text"))
    anchors = materialize(_anchor_counts(texts))
    total = anchors.where(F.col("n") < FREQUENT).agg(F.sum("n")).first()[0] or 0
    path = scratch_path(df.sparkSession, "passages")  # as Parquet, for it takes less space than a checkpoint
    _passages(texts, _marks(anchors), _marks(anchors.where(F.col("n") >= FREQUENT))).write.parquet(path)
    cut = df.sparkSession.read.parquet(path)
    shards = -(-total // SHARD_PASSAGES) + 1
    found = cut.where("not frequent").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(
        locate_repeats, "row long, start int, end int")
    ranges = found.union(_frequent_repeats(cut.where("frequent"))).groupBy("row").agg(
        F.collect_list(F.struct("start", "end")).alias("gone"))

    def keep(batch: pa.RecordBatch) -> list[pa.Array]:
        words = Words.of(batch.column("text"))
        raw, counts, kept = words.data.tobytes(), [], []
        for n, gone in enumerate(batch.column("gone")):
            own = raw[words.bounds[n]:words.bounds[n + 1]].split()
            stay = np.ones(len(own), bool)
            for span in gone.as_py() or ():
                stay[span["start"]:span["end"]] = False
            counts.append((len(own), int((~stay).sum())))
            joined = b" ".join(own if stay.all() else compress(own, stay.tolist()))
            kept.append(sha256(joined).hexdigest() if digests else joined.decode())
        return [pa.array([c[0] for c in counts], pa.int64()), pa.array([c[1] for c in counts], pa.int64()),
                pa.array(kept, pa.string())]

    name = "kept_sha256" if digests else "kept"
    out = add_columns(texts.join(ranges, "row", "left").select("id", "text", "gone"), keep,
                      f"n_words long, n_removed long, {name} string", drop=("text", "gone"))
    return out.withColumnRenamed("id", id)
