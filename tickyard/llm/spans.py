"""Marked spans of a text, (kind, start, end) in characters, and their digests."""

from __future__ import annotations

from bisect import bisect_left
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa

Span = tuple[str, int, int]
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
SPAN_FIELD = "array<struct<kind: string, start: int, end: int>>"


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """By start, then by the kinds' order."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def digest_columns(found: list[tuple[list[Span], list[Span]]], base: tuple[str, ...]) -> list[pa.Array]:
    """Counts of each base kind, the digest of the base spans, and all spans, for (base, all) spans of each text."""
    counts = [pa.array([sum(s[0] == kind for s in own) for own, _ in found], pa.int64()) for kind in base]
    return [*counts, pa.array([sha256(written(own).encode()).hexdigest() for own, _ in found], pa.string()),
            pa.array([written(every) for _, every in found], pa.string())]


def span_column(found: list[tuple[list[Span], list[Span]]]) -> pa.Array:
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in every] for _, every in found], SPANS)


def add_apart(own: list[Span], more: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """``own`` with those of ``more`` that overlap none of them."""
    starts = [a for _, a, _ in own]  # ``own`` is in order, so the furthest end so far decides
    ends = list(accumulate((b for _, _, b in own), max, initial=0))
    return in_order(own + [m for m in more if ends[bisect_left(starts, m[2])] <= m[1]], kinds)
