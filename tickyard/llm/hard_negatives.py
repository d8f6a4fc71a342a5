"""Mine hard negatives: rows of another label that an anchor resembles almost as much as a row of its own.

The rows are dealt into blocks, and anchors into blocks as well; each pair of blocks is one task's work, whatever the
labels' sizes. In a block, Fagin's threshold algorithm searches the rows: they are sorted once by each dimension, an
anchor reads every list from the end that its sign favours, scores the rows that it meets, and stops when no row
further down can still belong to its results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tickyard.llm.vectors import SCALE, filled_up, matrix, usable, whole_numbers

BLOCK = 8_192  # rows
ANCHOR_BLOCK = 2_048
POSITIVES = 5
NEGATIVES = 3
BETWEEN = (50, 95)  # percent of the positive's score


class SortedLists:
    """Rows of whole numbers, sorted by each dimension."""

    def __init__(self, ids: np.ndarray, x: np.ndarray) -> None:
        self.ids, self.x = ids, x
        self.order = np.argsort(x, axis=0, kind="stable")

    def search(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int | None]]:
        """The rows met at growing depth with their scores, and the most that a row not met yet can score.

        The last bound is None, as every row has been met.
        """
        n, down = len(self.x), np.flatnonzero(anchor >= 0)
        up = np.flatnonzero(anchor < 0)
        unmet, depth = np.ones(n, bool), 0
        while depth < n:
            to = min(n, max(16, 4 * depth))
            met = np.zeros(n, bool)
            met[self.order[n - to:n - depth, down]] = True
            met[self.order[depth:to, up]] = True
            new = np.flatnonzero(met & unmet)
            unmet[new] = False
            edge = np.empty(len(anchor), np.int64)
            edge[down] = self.x[self.order[n - to, down], down]
            edge[up] = self.x[self.order[to - 1, up], up]
            yield new, self.x[new] @ anchor, int(edge @ anchor) if to < n else None
            depth = to


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, of equal ones the smallest ids."""
    at = np.arange(len(scores))
    if len(scores) > most:
        at = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return at[np.lexsort((ids[at], -scores[at]))][:most]


def _positives(lists: SortedLists, own: int, anchor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best rows other than the anchor itself."""
    ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for new, found, bound in lists.search(anchor):
        other = lists.ids[new] != own
        ids, scores = np.append(ids, lists.ids[new][other]), np.append(scores, found[other])
        at = _best(scores, ids, most)
        ids, scores = ids[at], scores[at]
        if bound is not None and len(ids) == most and bound < scores[-1]:
            break
    return ids, scores


def _negatives(lists: SortedLists, other: np.ndarray, anchor: np.ndarray, goals: np.ndarray, most: int,
               between: tuple[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each positive's score in ``goals``, ids and scores of the best rows in its window."""
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in goals]
    for new, found, bound in lists.search(anchor):
        new, found = new[other[new]], found[other[new]]
        ids, done = lists.ids[new], bound is not None
        for i, goal in enumerate(goals.tolist()):
            fits = np.flatnonzero((100 * found >= between[0] * goal) & (100 * found <= between[1] * goal))
            own, scores = np.append(out[i][0], ids[fits]), np.append(out[i][1], found[fits])
            at = _best(scores, own, most)
            out[i] = own[at], scores[at]
            # No row further down can be in the window, or each scores less than the last of a full one.
            done = done and (100 * bound < between[0] * goal or len(at) == most and bound < out[i][1][-1])
        if done:
            break
    return out


@dataclass
class Block:
    """The rows of one task and the anchors that search them, each with its goals, (score, id) of its positives."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    anchors: list[tuple[int, int, np.ndarray, list[dict[str, int]]]]

    @classmethod
    def of(cls, group: pa.Table, size: int) -> Block:
        group = group.sort_by([(c, "ascending") for c in ("id", "label", "code")]).combine_chunks()
        ids, labels = group.column("id").to_numpy(), group.column("label").to_numpy()
        x = matrix(group.column("x").combine_chunks(), size)
        searching = group.column("goals").is_valid().to_numpy()
        rows, anchors = (np.flatnonzero(m)[np.unique(ids[m], return_index=True)[1]] for m in (~searching, searching))
        goals = group.column("goals").take(anchors).to_pylist()
        return cls(ids[rows], labels[rows], x[rows], [
            (int(ids[a]), int(labels[a]), x[a], g) for a, g in zip(anchors.tolist(), goals, strict=True)])


def _table(found: list[tuple], names: str) -> pa.Table:
    """Arrays and single numbers, row group by row group, as columns of longs."""
    parts = [np.stack(np.broadcast_arrays(*f)) for f in found]
    columns = np.concatenate([np.zeros((len(names.split()), 0), np.int64), *parts], 1)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names.split())


def _dealt(rows: DataFrame, anchors: DataFrame, blocks: int, anchor_blocks: int) -> GroupedData:
    """Each block of rows together with each block of anchors."""
    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    columns = ["id", "label", "x", F.xxhash64("x").alias("code")]
    left = rows.select(block(blocks).alias("i"), every(anchor_blocks).alias("j"), *columns,
                       F.lit(None).cast(anchors.schema["goals"].dataType).alias("goals"))
    right = anchors.select(every(blocks).alias("i"), block(anchor_blocks).alias("j"), *columns, "goals")
    return left.union(right).repartition(blocks * anchor_blocks, "i", "j").groupBy("i", "j")


def mine_hard_negatives(df: DataFrame, id: str, anchors: Column, label: str = "label", vector: str = "embedding",
                        positives: int = POSITIVES, negatives: int = NEGATIVES, between: tuple[int, int] = BETWEEN,
                        scale: int = SCALE) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of the vectors times ``scale``, rounded down; higher ones come first, then smaller ids.
    Each row for which ``anchors`` holds has as positives its best rows of the same label, ``positives`` at most. For
    each of them the result has the best ``negatives`` rows of other labels whose score is ``between`` two
    percentages of the positive's, ranked from 1; a positive without such rows is left out.

    Rows with a null id or label, or a null vector or one with null or non-finite entries, take no part. Shorter
    vectors count as filled up with zeros. Of rows with the same id only one counts, that with the smallest label.
    The work grows with the number of rows times that of anchors; no task holds more than a block of each.
    """
    rows = df.where(usable(vector) & F.col(id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole_numbers(vector, scale).alias("x"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"))
    size, n, n_anchors = rows.agg(F.max(F.size("x")), F.count("*"), F.count_if("anchor")).first()
    size, blocks, anchor_blocks = size or 0, n // BLOCK + 1, n_anchors // ANCHOR_BLOCK + 1
    rows = rows.withColumn("x", filled_up("x", size))
    chosen = rows.where("anchor")

    def search_own(group: pa.Table) -> pa.Table:
        block, lists, found = Block.of(group, size), {}, []
        for anchor, kind, x, _ in block.anchors:
            if kind not in lists:
                same = block.labels == kind
                lists[kind] = SortedLists(block.ids[same], block.x[same])
            found.append((anchor, *_positives(lists[kind], anchor, x, positives)))
        return _table(found, "anchor_id id score")

    def search_others(group: pa.Table) -> pa.Table:
        block, found = Block.of(group, size), []
        lists = SortedLists(block.ids, block.x)
        for anchor, kind, x, goals in block.anchors:
            scores = np.array([g["score"] for g in goals], np.int64)
            own = _negatives(lists, block.labels != kind, x, scores, negatives, between)
            found += [(anchor, g["id"], g["score"], *f) for g, f in zip(goals, own, strict=True)]
        return _table(found, "anchor_id positive_id positive_score negative_id negative_score")

    none = F.array().cast("array<struct<score: long, id: long>>")
    near = _dealt(rows, chosen.withColumn("goals", none), blocks, anchor_blocks).applyInArrow(
        search_own, "anchor_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    goals = near.withColumn("place", place).where(F.col("place") <= positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("score", "id")).alias("goals"))
    aimed = chosen.join(goals, F.col("id") == F.col("anchor_id")).select("id", "label", "x", "goals")
    hard = _dealt(rows, aimed, blocks, anchor_blocks).applyInArrow(
        search_others, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return hard.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
