"""Classes of near-duplicate texts by order-sensitive MinHash sketches, confirmed by banded alignment.

A sketch takes the two smallest of a text's five-word runs under one hash order, each labelled with its occurrence
number, and keeps them in text order. Texts that agree in several of ten sketches are candidates. Texts with the same
words are one text throughout. In a group of texts with a common sketch, each is compared with the group's hubs,
the texts that share sketches with the most others, so work grows with the number of texts and not of pairs. Where
a large group still holds several classes, as pages of one template do, its texts are searched again by their rarest
runs, which loses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickyard.llm.components import root_links
from tickyard.llm.words import Words, add_columns, mix, running_hash, slice_hash, text_chunks
from tickyard.session import materialize

RUN = 5
SIMILAR = 0.8
SKETCHES = 10
SHARED = 2  # sketches that candidates have in common; texts at the limit share six or seven of ten
HUBS = 8
BUCKETS = 1 << 20  # counts of runs, by their hashes
TOGETHER = 5000  # texts with a common run that one task compares others with

_ORDERS = np.random.default_rng(7).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)
_NONE = np.uint64((1 << 64) - 1)


def labelled_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every five-word run; the n-th equal run of a text has a hash of its own."""
    at, runs = words.windows(RUN)
    text = words.text[at]
    order = np.argsort(runs ^ mix(text.astype(np.uint64) + np.uint64(1)), kind="stable")
    same = np.zeros(len(runs), bool)
    same[1:] = (runs[order][1:] == runs[order][:-1]) & (text[order][1:] == text[order][:-1])
    begin = np.maximum.accumulate(np.where(same, 0, np.arange(len(runs))))
    nth = np.zeros(len(runs), np.uint64)
    nth[order] = np.arange(len(runs)) - begin
    return text, mix(runs + nth * np.uint64(0x9E3779B97F4A7C15))


def _sketch(batch: pa.RecordBatch, column: str) -> list[pa.Array]:
    """Two hashes of each text's words, and its sketches; texts without words have neither."""
    words = Words.of(batch.column(column))
    n = batch.num_rows
    filled = np.diff(words.first) > 0
    keys = [slice_hash(running_hash(h), words.first[:-1], words.first[1:]).view(np.int64)
            for h in (words.hash, mix(words.hash ^ np.uint64(0xABCDEF)))]
    text, runs = labelled_runs(words)
    first = np.searchsorted(text, np.arange(n + 1))
    own = np.flatnonzero(np.diff(first))
    out = np.zeros((len(own), SKETCHES), np.uint64)
    if len(own):
        starts, sizes = first[own], np.diff(first)[own]
        for j, factor in enumerate(_ORDERS):
            value = runs * factor
            low = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), sizes))
            rest = value.copy()
            rest[low] = _NONE
            second = np.minimum.reduceat(rest, starts)
            where = np.flatnonzero(rest == np.repeat(second, sizes))
            where = where[np.unique(text[where], return_index=True)[1]]  # one run only: it stands for both
            out[:, j] = mix(runs[np.minimum(low, where)] * np.uint64(3) + runs[np.maximum(low, where)] + np.uint64(j))
    ends = np.zeros(n + 1, np.int32)
    ends[own + 1] = SKETCHES
    return [*(pa.array(k, mask=~filled) for k in keys),
            pa.ListArray.from_arrays(pa.array(np.cumsum(ends).astype(np.int32)), pa.array(out.ravel().view(np.int64)))]


def aligned_share(left: np.ndarray, right: np.ndarray) -> float:
    """Runs aligned in order, as a share of all runs of both texts.

    Texts as similar as required differ in at most a ninth of their runs together, so only matches in that band
    around the diagonal count; among these the longest common subsequence is found.
    """
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= (len(left) + len(right)) * (1 - SIMILAR) / (1 + SIMILAR) + 1
    j = j[near][np.argsort(i[near])]
    if len(j) and not (np.diff(j) > 0).all():
        tails = np.full(len(j) + 1, len(right) + 1)
        size = 0
        for x in j.tolist():
            at = int(np.searchsorted(tails[:size], x))
            tails[at] = x
            size = max(size, at + 1)
    else:
        size = len(j)
    return size / max(1, len(left) + len(right) - size)


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The candidate pairs (a, b) whose texts align well enough."""
    joined = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b").select("a", "b", "left", "right")

    def align(batch: pa.RecordBatch) -> list[pa.Array]:
        sides = []
        for name in ("left", "right"):
            text, runs = labelled_runs(Words.of(batch.column(name)))
            sides.append(np.split(runs, np.searchsorted(text, np.arange(1, batch.num_rows))))
        return [pa.array([aligned_share(x, y) >= SIMILAR for x, y in zip(*sides, strict=True)], pa.bool_())]

    return add_columns(joined, align, "similar boolean", "left", drop=("left", "right")).where("similar").select("a", "b")


def _groups(sketched: DataFrame) -> DataFrame:
    """Rows (band, sketch, id, size) of the texts that have a sketch in common with others."""
    rows = sketched.select("id", F.posexplode("sketches").alias("band", "sketch"))
    groups = rows.groupBy("band", "sketch").agg(F.count("*").alias("size")).where("size > 1")
    return materialize(rows.join(groups, ["band", "sketch"]))


def _candidates(sketched: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs (a, b, shared) of each text and the hubs of its groups, with the number of sketches in common."""
    weights = rows.groupBy("id").agg(F.sum("size").alias("weight"))
    # Partial lists of at most HUBS texts are merged, so a large group is never in one task.
    heavy = rows.join(weights, "id").withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / 5000)))
    rank = F.row_number().over(Window.partitionBy("band", "sketch", "part").orderBy(F.desc("weight"), "id"))
    heavy = heavy.withColumn("rank", rank).where(F.col("rank") <= HUBS)
    rank = F.row_number().over(Window.partitionBy("band", "sketch").orderBy(F.desc("weight"), "id"))
    hubs = heavy.withColumn("rank", rank).where(F.col("rank") <= HUBS).select("band", "sketch", F.col("id").alias("hub"))
    pairs = rows.join(hubs, ["band", "sketch"]).where("id != hub").select(
        F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct()
    sides = sketched.select("id", "sketches")
    joined = pairs.join(sides.toDF("a", "x"), "a").join(sides.toDF("b", "y"), "b")
    same = F.aggregate(F.zip_with("x", "y", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return joined.select("a", "b", same.alias("shared")).where(F.col("shared") >= SHARED)


def _unsettled(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """(id, root) of the texts in groups that have more texts than are all compared, and more than one class."""
    large = rows.where(F.col("size") > HUBS + 1).join(roots.toDF("id", "root"), "id", "left").select(
        "band", "sketch", "id", F.coalesce("root", "id").alias("root"))
    mixed = large.groupBy("band", "sketch").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return large.join(mixed, ["band", "sketch"]).select("id", "root").distinct()


def _run_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of the texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in text_chunks(batches):
            runs = labelled_runs(Words.of(batch.column("text")))[1]
            total += np.bincount((runs % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def _by_rare_runs(texts: DataFrame) -> DataFrame:
    """All pairs (a, b) of texts (id, root, text) with different roots that can be similar enough.

    With the runs of every text in one order, rarest first, similar texts have a run in common among the first fifth
    of each, and after the first such run enough others are left in both. In the shorter text it is even among the
    first ninth, so what a template repeats is compared only if the template alone makes texts similar.
    """
    counts = texts.sparkSession.sparkContext.broadcast(_run_counts(texts))

    def rarest(batch: pa.RecordBatch) -> list[pa.Array]:
        text, runs = labelled_runs(Words.of(batch.column("text")))
        seen = counts.value[(runs % np.uint64(BUCKETS)).astype(np.int64)]
        order = np.lexsort((runs, seen, text))
        sizes = np.bincount(text, minlength=batch.num_rows)
        rest = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(runs))
        use = (rest >= SIMILAR * sizes[text] - 1e-6) & (seen[order] > 1)
        ends = np.append(0, np.cumsum(np.bincount(text[use], minlength=batch.num_rows))).astype(np.int32)
        return [pa.array(sizes), *(pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in
                                   (runs[order][use].view(np.int64), rest[use]))]

    rows = add_columns(texts, rarest, "runs long, run array<long>, rest array<long>", drop=("text",))
    rows = rows.select("id", "root", "runs", F.inline(F.arrays_zip("run", "rest")))
    enough = SIMILAR / (1 + SIMILAR)  # part of both texts' runs together that similar texts have in common
    rows = materialize(rows.withColumn("short", F.col("rest") >= 2 * enough * F.col("runs") - 1e-6))
    groups = rows.groupBy("run").agg(F.count_if("short").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    groups = groups.where("n > 0 and low != high").select("run", F.ceil(F.col("n") / TOGETHER).alias("parts"))
    rows = rows.join(groups, "run")
    short = rows.where("short").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).alias("x")
    other = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("y")
    able = F.least("x.rest", "y.rest") >= enough * (F.col("x.runs") + F.col("y.runs")) - 1e-6
    ordered = F.struct("x.runs", "x.id") < F.struct("y.runs", "y.id")
    same = (F.col("x.run") == F.col("y.run")) & (F.col("x.part") == F.col("y.part"))
    return short.join(other, same & ordered & able & (F.col("x.root") != F.col("y.root"))).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def near_duplicate_classes(df: DataFrame, id: str, text: str = "text") -> DataFrame:
    """One row (id, class) for each row of ``df``; ``class`` is the smallest id of the near-duplicates.

    Two texts are near-duplicates if their five-word runs, aligned in order, agree in at least 0.8 of all; classes
    are the connected groups. Texts with under five words are duplicates only of texts with the same words; null
    texts and texts without words are alone. Rows with one id and different texts are joined through that id.
    """
    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    sketched = materialize(add_columns(rows, lambda b: _sketch(b, "text"),
                                       "key1 long, key2 long, sketches array<long>", drop=("text",)))
    firsts = materialize(sketched.where("key1 is not null and id is not null").groupBy("key1", "key2").agg(
        F.min("id").alias("id"), F.first("sketches").alias("sketches")))
    long = firsts.where("size(sketches) > 0")
    groups = _groups(long)
    found = materialize(_candidates(long, groups))
    involved = found.select("a").union(found.select("b")).distinct().toDF("id")
    wanted = firsts.join(involved, "id").select("key1", "key2", "id")
    texts = materialize(rows.join(wanted.select("id").distinct(), "id").groupBy("id").agg(F.first("text").alias("text")))

    # Most texts are settled by the candidate they share most with; others are compared only across classes.
    best = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("shared"), "b"))
    ranked = materialize(found.withColumn("rank", best))
    links = materialize(_confirmed(ranked.where("rank = 1").select("a", "b"), texts))
    roots = root_links(links)
    sides = ranked.where("rank > 1").join(roots.toDF("a", "x"), "a", "left").join(roots.toDF("b", "y"), "b", "left")
    apart = sides.where(F.coalesce("x", "a") != F.coalesce("y", "b")).select("a", "b")
    roots = root_links(links.union(_confirmed(apart, texts)).union(
        sketched.join(firsts.select("key1", "key2", F.col("id").alias("b")), ["key1", "key2"]).where("id != b").select(
            F.col("id").alias("a"), "b")))
    unsettled = materialize(_unsettled(groups, roots))
    if not unsettled.isEmpty():
        texts = materialize(rows.join(unsettled, "id").groupBy("id").agg(F.first("root").alias("root"), F.first("text").alias("text")))
        more = _confirmed(_by_rare_runs(texts), texts.select("id", "text"))
        roots = root_links(roots.union(more))
    return sketched.select("id").join(roots.toDF("id", "root"), "id", "left").select(
        F.col("id").alias(id), F.coalesce("root", "id").alias("class"))
