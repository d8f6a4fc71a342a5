"""Linear-chain conditional random fields over many padded chains at once."""

from __future__ import annotations

import numpy as np


def _sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def marginals(scores: np.ndarray, moves: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each tag at each place, and the expected number of each move from tag to tag.

    ``scores`` is (chain, place, tag), ``moves`` (from, to); places from a chain's size on are padding.
    """
    n, length, tags = scores.shape
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, length):
        step = _sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        ahead[:, t] = np.where((t < sizes)[:, None], step, ahead[:, t - 1])
    whole = _sum(ahead[:, -1], 1)[:, None]
    expected = np.zeros_like(moves)
    for t in range(length - 2, -1, -1):
        after = scores[:, t + 1] + behind[:, t + 1]
        live = (t + 1 < sizes)[:, None]
        behind[:, t] = np.where(live, _sum(moves + after[:, None, :], 2), 0)
        joint = np.exp(np.minimum(ahead[:, t, :, None] + moves + after[:, None, :] - whole[:, :, None], 0))
        expected += (joint * live[:, :, None]).sum(0)
    inside = (np.arange(length) < sizes[:, None])[:, :, None]
    return np.exp(np.minimum(ahead + behind - whole[:, :, None], 0)) * inside, expected


def token_marginals(scores: np.ndarray, moves: np.ndarray, sizes: np.ndarray, together: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """As ``marginals``, for chains that follow each other without padding: ``scores`` is (token, tag).

    Chains of like size are padded together, a block at a time, so memory hardly grows with their number.
    """
    chance, expected = np.zeros(scores.shape), np.zeros_like(moves)
    first, order = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")
    for chains in (order[i:i + together] for i in range(0, len(order), together)):
        place = np.arange(sizes[chains].max())
        inside = place < sizes[chains][:, None]
        tokens = (first[chains][:, None] + place)[inside]
        padded = np.zeros((*inside.shape, scores.shape[1]))
        padded[inside] = scores[tokens]
        found, moved = marginals(padded, moves, sizes[chains])
        chance[tokens] = found[inside]
        expected += moved
    return chance, expected


def best_tags(scores: np.ndarray, moves: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The most probable tags of each chain (Viterbi); 0 in the padding."""
    n, length, tags = scores.shape
    back = np.zeros((length, n, tags), np.int8)
    best = scores[:, 0].copy()
    for t in range(1, length):
        steps = best[:, :, None] + moves
        came = steps.argmax(1)
        live = (t < sizes)[:, None]
        back[t] = np.where(live, came, np.arange(tags))
        best = np.where(live, steps.max(1) + scores[:, t], best)
    out = np.zeros((n, length), np.int8)
    tag = best.argmax(1)
    for t in range(length - 1, -1, -1):
        out[:, t] = np.where(t < sizes, tag, 0)
        tag = back[t, np.arange(n), tag]
    return out


def token_tags(scores: np.ndarray, moves: np.ndarray, sizes: np.ndarray, cells: int = 1 << 18) -> np.ndarray:
    """As ``best_tags``, for chains that follow each other without padding: ``scores`` is (token, tag).

    Chains within a factor of two in size are padded together, in blocks of at most ``cells`` places.
    """
    out, first = np.zeros(len(scores), np.int8), np.cumsum(sizes) - sizes
    widths = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    for width in np.unique(widths).tolist():
        alike = np.flatnonzero(widths == width)
        for at in range(0, len(alike), max(1, cells // width)):
            chains = alike[at:at + max(1, cells // width)]
            inside = np.arange(width) < sizes[chains][:, None]
            tokens = (first[chains][:, None] + np.arange(width))[inside]
            padded = np.zeros((*inside.shape, scores.shape[1]), np.float32)
            padded[inside] = scores[tokens]
            out[tokens] = best_tags(padded, moves, sizes[chains])[inside]
    return out


def gold_moves(tags: np.ndarray, sizes: np.ndarray, n_tags: int) -> np.ndarray:
    """How often each move occurs in given tags."""
    live = np.arange(1, tags.shape[1]) < sizes[:, None]
    pairs = tags[:, :-1].astype(np.int64) * n_tags + tags[:, 1:]
    return np.bincount(pairs[live], minlength=n_tags * n_tags).reshape(n_tags, n_tags).astype(float)
