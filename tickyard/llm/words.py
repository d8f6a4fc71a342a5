"""Words, windows and their 64-bit hashes of whole Arrow batches of texts, computed with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage return; these are
single bytes in UTF-8, so texts are never decoded. Hashes are sums of powers modulo 2**64, taken from running sums,
so that the hash of any slice costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20250106).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_step_caches: list[Any] = []
_step = ""


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, up to the exponent n."""
    if len(_powers[0]) <= n:
        size = 1 << int(n).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    out = values ^ (values >> np.uint64(33))
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Running sums from which ``slice_hash`` takes the hash of any slice of ``codes``."""
    power = _power_tables(len(codes))[0]
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[:len(codes)], out=out[1:])
    return out


def slice_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the slices [start, end)."""
    inverse = _power_tables(len(running))[1]
    return mix((running[end] - running[start]) * inverse[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each text starts (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def byte_runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each longest run of marked bytes; no run goes on from one text to the next."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(inside))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


@dataclass
class Words:
    """The words of several texts, in order."""

    data: np.ndarray  # bytes of all texts
    bounds: np.ndarray  # first byte of each text, and the end
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # first word of each text, and the number of words
    text: np.ndarray  # the text that each word is in
    running: np.ndarray  # running hash of the bytes
    hash: np.ndarray  # hash of each word

    @classmethod
    def of(cls, texts: pa.Array, fold: np.ndarray | None = None) -> Words:
        """``fold`` replaces each byte by another one before words are told apart."""
        data, bounds = text_bytes(texts)
        data = data if fold is None else fold[data]
        start, end = byte_runs(_IS_WORD[data], bounds)
        first = np.searchsorted(start, bounds)
        running = running_hash(_BYTE_CODES[data])
        return cls(data, bounds, start, end, first, np.repeat(np.arange(len(bounds) - 1), np.diff(first)), running,
                   slice_hash(running, start, end))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``size`` words that lies in one text."""
        n = len(self.start)
        if n < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        begin = np.flatnonzero(self.text[size - 1:] == self.text[:n - size + 1])
        return begin, slice_hash(running_hash(self.hash), begin, begin + size)

    def per_text(self, of_words: np.ndarray) -> np.ndarray:
        """Sum of a number of each word over each text."""
        return sums(of_words, self.first)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive entries of ``first``."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    running = np.zeros(len(values) + 1, kind)
    np.cumsum(values, out=running[1:], dtype=kind)
    return running[first[1:]] - running[first[:-1]]


def covered(begin: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``size`` words that starts at one of ``begin``."""
    steps = np.zeros(n + size + 1, np.int32)
    np.add.at(steps, begin, 1)
    np.subtract.at(steps, begin + size, 1)
    return np.cumsum(steps[:n]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    out = np.zeros(len(keys), bool)
    if len(twice):
        maybe = np.zeros(1 << 20, bool)
        maybe[twice & np.uint64((1 << 20) - 1)] = True
        at = np.flatnonzero(maybe[keys & np.uint64((1 << 20) - 1)])
        out[at] = np.isin(keys[at], twice)
    return out


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = text_bytes(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def cached_for_step(make: Callable) -> Callable:
    """Keep the latest result of ``make`` for the tasks that a worker runs of one step of ``add_columns``.

    Workers outlive a step, so what it kept would take memory from all later ones; the next step lets it go.
    """
    cached = lru_cache(maxsize=1)(make)
    _step_caches.append(cached)
    return cached


def begin_step(step: str) -> None:
    """Free what this worker has kept for another step than ``step``."""
    global _step
    if step != _step:
        _step = step
        for cached in _step_caches:
            cached.cache_clear()
        pa.default_memory_pool().release_unused()


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], fields: str, text: str = "text",
                drop: tuple[str, ...] = (), limit: int = CHUNK_BYTES) -> DataFrame:
    """Add columns computed from whole texts, a few megabytes of text at a time.

    ``fields`` lists them as in a DDL schema. Input columns keep their values, except those named in ``drop`` and
    those that share a name with a new column, which are replaced.
    """
    new = StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names and f.name not in drop]
    step = uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_step(step)
        for batch in text_chunks(batches, text, limit):
            columns = [batch.column(f.name) for f in kept] + compute(batch)
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + [f.name for f in new])

    return df.mapInArrow(run, StructType([*kept, *new]))
