"""Find benchmark items in documents, word for word or slightly reworded, by latent semantic retrieval.

Texts are cut into overlapping passages and weighed by TF-IDF on the benchmark's terms. A randomised singular value
decomposition over all texts, with the benchmark's own passages given equal weight, yields the latent space in which
all passages and items are compared by cosine. Each candidate must then share most of an item's words in order, and if
it does not share nearly all, hold the item's answer too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.llm.words import Words, sums, text_chunks

PASSAGE = 24
STRIDE = 12
RANK = 160
COSINE = 0.4
SAME = 0.8  # share of an item's words, in order, that is a leak by itself
REWORDED = 0.6  # share that is a leak if the item's answer is there too
LEAST = 8  # words of an item that is looked for
KNOWN = 5  # words of the benchmark that a passage needs: the shortest item's share if reworded
ANSWER = 3  # closing words of an item that count as its answer if none is given
FOLDS = 512  # random directions that terms share, with a sign of their own, while their products are added up


@dataclass
class LatentSpace:
    """Term weights and the projection of the benchmark's terms, with its projected passages."""

    terms: np.ndarray  # sorted hashes of the benchmark's words
    idf: np.ndarray  # weight of each term, and last that of all other words
    basis: np.ndarray  # one row for each term
    items: np.ndarray  # projected passages of the items, each of length one
    item_of: np.ndarray  # the item of each passage


def _terms(words: Words, terms: np.ndarray) -> np.ndarray:
    """The index of each word among the terms, or their number if it is none of them."""
    at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
    return np.where(terms[at] == words.hash, at, len(terms))


def _passages(words: Words, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of passages: every ``stride`` words, the last one ending with its text."""
    sizes = np.diff(words.first)
    n = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - PASSAGE) // stride)), 0)
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    begin = np.repeat(words.first[:-1], n) + nth * stride
    return begin, np.minimum(begin + PASSAGE, np.repeat(words.first[1:], n))


def _project(index: np.ndarray, weight: np.ndarray, begin: np.ndarray, end: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """The weighted sum of the matrix's rows over each passage of length one."""
    sizes = end - begin
    at = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    passage = np.repeat(np.arange(len(begin)), sizes)
    norm = np.sqrt(np.add.reduceat(weight[at] ** 2, np.cumsum(sizes) - sizes)) if len(begin) else np.zeros(0)
    known = index[at] < len(matrix)
    at, passage = at[known], passage[known]
    out = np.zeros((len(begin), matrix.shape[1]), np.float32)
    if len(at):
        cuts = np.flatnonzero(np.diff(passage, prepend=-1))
        out[passage[cuts]] = np.add.reduceat(matrix[index[at]] * weight[at, None], cuts)
    return out / np.maximum(norm, 1e-9)[:, None].astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _add_products(words: Words, index: np.ndarray, idf: np.ndarray, signs: np.ndarray, out: np.ndarray) -> None:
    """Add the passages' part of (transposed term matrix) x (term matrix), its columns folded with signs, to ``out``."""
    begin = _passages(words, PASSAGE)[0]
    passage = np.repeat(np.arange(len(begin)), np.diff(begin, append=len(index)))
    norm = np.bincount(passage, idf[index].astype(np.float64) ** 2, len(begin)) ** 0.25  # once for both factors
    known = np.flatnonzero(index < len(signs))
    term, passage = index[known], passage[known]
    weight = idf[term] / np.maximum(norm[passage], 1e-9)
    row, column, signed = term * FOLDS, term % FOLDS, weight * signs[term]
    np.add.at(out, row + column, weight * signed)
    for step in range(1, PASSAGE):
        left = np.flatnonzero(passage[step:] == passage[:-step])
        if not len(left):
            break
        right = left + step
        np.add.at(out, row[left] + column[right], weight[left] * signed[right])
        np.add.at(out, row[right] + column[left], weight[right] * signed[left])


def latent_space(texts: DataFrame, items: list[str], text: str = "text", rank: int = RANK) -> LatentSpace:
    """Fit the space on all of the texts and items; the items' words bound its size."""
    own = Words.of(pa.array(items, pa.string()))
    terms = np.unique(own.hash)
    size = len(terms)
    context = texts.sparkSession.sparkContext

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in text_chunks(batches, text):
            words = Words.of(batch.column(text))
            begin, end = _passages(words, PASSAGE)
            index = _terms(words, terms)
            passage = np.repeat(np.arange(len(begin)), end - begin)
            known = index < size
            total[:size] += np.bincount(np.unique(passage[known] * size + index[known]) % max(1, size), minlength=size)
            total[size] += len(begin)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(total)], ["term", "n"])

    found = texts.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size + 1)
    counts[found.column("term").to_numpy()] = found.column("n").to_numpy()
    idf = np.log((counts[size] + 2) / (np.append(counts[:size], 0) + 1)).astype(np.float32)

    random = np.random.default_rng(3)
    signs, directions = random.choice([-1.0, 1.0], size), random.standard_normal((FOLDS, rank))
    test = directions[np.arange(size) % FOLDS] * signs[:, None]
    shared = context.broadcast((terms, idf, signs, directions))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, idf, signs, directions = shared.value
        total = np.zeros(len(terms) * FOLDS)
        for batch in text_chunks(batches, text):
            words = Words.of(batch.column(text))
            _add_products(words, _terms(words, terms), idf, signs, total)
        part = (total.reshape(-1, FOLDS) @ directions).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary())], ["part"])

    parts = texts.select(text).mapInArrow(products, "part binary").rdd.map(lambda r: np.frombuffer(r.part, np.float32))
    whole = parts.treeReduce(np.add) if parts.getNumPartitions() else np.zeros(test.size, np.float32)
    index = _terms(own, terms)
    mine = np.zeros(size * FOLDS)
    _add_products(own, index, idf, signs, mine)
    mine = mine.reshape(-1, FOLDS) @ directions
    whole = whole.reshape(test.shape).astype(np.float64)
    images = mine / max(1e-9, np.linalg.norm(mine)) + whole / max(1e-9, np.linalg.norm(whole))
    # Nystroem's form of the decomposition: one pass gives the leading right singular vectors.
    core = test.T @ images
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    use = values > values.max() * 1e-7
    basis = np.linalg.svd(images @ (vectors[:, use] / np.sqrt(values[use])), full_matrices=False)[0].astype(np.float32)
    begin, end = _passages(own, STRIDE)
    return LatentSpace(terms, idf, basis, _unit(_project(index, idf[index], begin, end, basis)), own.text[begin])


class ItemTerms:
    """Counts how many words of a stretch of text an item has.

    The pairs of items and terms are marked in a table of fixed size. Pairs that share a place by accident make a
    count too high, never too low.
    """

    BITS = 24

    def __init__(self, space: LatentSpace, lists: list[list[int]]) -> None:
        self.marks = np.zeros(1 << self.BITS, bool)
        item = np.repeat(np.arange(len(lists)), [len(own) for own in lists])
        term = np.searchsorted(space.terms, np.array([w for own in lists for w in own], np.uint64))
        self.marks[self.place(item, term)] = True
        self.terms = len(space.terms)

    def place(self, item: np.ndarray, term: np.ndarray) -> np.ndarray:
        return (item * 0x9E3779B1 + term * 0x85EBCA6B >> 7) & (1 << self.BITS) - 1

    def count(self, index: np.ndarray, begin: np.ndarray, end: np.ndarray, item: np.ndarray) -> np.ndarray:
        sizes = end - begin
        first = np.cumsum(sizes) - sizes
        terms = index[np.repeat(begin - first, sizes) + np.arange(sizes.sum())]
        return np.add.reduceat(self.marks[self.place(np.repeat(item, sizes), terms)] & (terms < self.terms), first, dtype=np.int64)


def common_words(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    masks: dict[int, int] = {}
    for i, w in enumerate(item):
        masks[w] = masks.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words:
        match = row & masks.get(w, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


def find_leaks(df: DataFrame, benchmark: DataFrame, id: str, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", answer: str | None = None, rank: int = RANK) -> DataFrame:
    """Rows (id, item_id, share, first_word, last_word) for each text and benchmark item that it leaks.

    ``share`` is the part of the item's words found in order near the best passage. The benchmark is the query set:
    it is held whole on the driver and by each task. Items of under eight words are too short to tell and are
    not looked for; null texts leak nothing. ``answer`` names the benchmark's column of answers, if it has one.
    """
    chosen = benchmark.select(F.col(item_id), F.col(item_text), F.col(answer) if answer else F.lit(None).cast("string"))
    items = [r for r in chosen.distinct().collect() if len((r[1] or "").split()) >= LEAST]
    kind = benchmark.schema[item_id].dataType.simpleString()
    fields = f"`{id}` {df.schema[id].dataType.simpleString()}, `{item_id}` {kind}, share double, first_word int, last_word int"
    if not items:
        return df.sparkSession.createDataFrame([], fields)
    words = Words.of(pa.array([r[1] for r in items]))
    lists = [words.hash[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    answers = Words.of(pa.array([r[2] for r in items], pa.string()))
    keys = [answers.hash[a:b].tolist() or own[-ANSWER:] for a, b, own in
            zip(answers.first[:-1], answers.first[1:], lists, strict=True)]
    space = latent_space(df.select(id, text), [r[1] for r in items], text, rank)
    shared = df.sparkSession.sparkContext.broadcast((space, lists, keys, [r[0] for r in items]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, lists, keys, names = shared.value
        sets, sizes, shared_terms = [set(own) for own in lists], np.array([len(own) for own in lists]), ItemTerms(space, lists)

        def compare(words: Words, of: int, item: int, a: int, b: int, best: dict) -> None:
            own, near = lists[item], words.hash[a:b].tolist()
            share = common_words(own, near) / len(own)
            if share < SAME and (share < REWORDED or common_words(keys[item], near) < len(keys[item])):
                return
            if share > best.get((of, item), (0.0,))[0]:
                hits = [i for i, w in enumerate(near) if w in sets[item]]
                start = a - int(words.first[of])
                best[of, item] = (share, start + hits[0], start + hits[-1])

        for batch in text_chunks(batches, text):
            words = Words.of(batch.column(text))
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            index = _terms(words, space.terms)
            for passage, item in _near(words, index, space):
                of, lead = words.text[passage], sizes[item] + 4
                a = np.maximum(words.first[of], passage - lead)
                b = np.minimum(words.first[of + 1], passage + PASSAGE + lead)
                enough = shared_terms.count(index, a, b, item) >= REWORDED * sizes[item]  # of its words, in any order
                for of, item, a, b in zip(*(x[enough].tolist() for x in (of, item, a, b)), strict=True):
                    compare(words, of, item, a, b, best)
            rows = [(of, names[item], *x) for (of, item), x in sorted(best.items())]
            if rows:
                found = [pa.array(c) for c in list(zip(*rows, strict=True))[1:]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id).take(pa.array([r[0] for r in rows])), found[0], found[1],
                     found[2].cast(pa.int32()), found[3].cast(pa.int32())],
                    [id, item_id, "share", "first_word", "last_word"])

    return df.select(id, text).mapInArrow(search, fields)


def _near(words: Words, index: np.ndarray, space: LatentSpace) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First words of passages and the items near them in the latent space, some pairs at a time.

    A passage is two blocks of STRIDE words, or a text's only one; each block is projected once for both passages.
    """
    known = np.append(0, np.cumsum(index < len(space.terms)))
    squares = np.append(0, np.cumsum(space.idf[index].astype(np.float64) ** 2))
    begin, end = _passages(words, STRIDE)
    able = known[end] - known[begin] >= KNOWN
    begin, end = begin[able], end[able]
    rows = np.vstack([space.basis * space.idf[:-1, None], np.zeros((1, space.basis.shape[1]), np.float32)])
    for at in range(0, len(begin), 4096):
        a, b = begin[at:at + 4096], end[at:at + 4096]
        blocks = np.unique(np.concatenate([a, np.minimum(a + STRIDE, b)]))
        stop = np.minimum(blocks + STRIDE, words.first[1:][words.text[np.minimum(blocks, len(index) - 1)]])
        sums = np.zeros((len(blocks), rows.shape[1]), np.float32)
        for step in range(STRIDE):
            live = blocks + step < stop
            sums += rows[np.where(live, index[np.minimum(blocks + step, len(index) - 1)], len(rows) - 1)]
        second = np.where(b > a + STRIDE, 1.0, 0.0).astype(np.float32)[:, None]
        whole = sums[np.searchsorted(blocks, a)] + second * sums[np.searchsorted(blocks, np.minimum(a + STRIDE, b))]
        near = _unit(whole / np.maximum(np.sqrt(squares[b] - squares[a]), 1e-9)[:, None].astype(np.float32))
        found, passages = np.nonzero(near @ space.items.T >= COSINE)
        pairs = np.unique(found << 32 | space.item_of[passages])
        for some in range(0, len(pairs), 4096):
            yield a[pairs[some:some + 4096] >> 32], pairs[some:some + 4096] & (1 << 32) - 1
