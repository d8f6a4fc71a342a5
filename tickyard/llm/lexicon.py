"""A minimal acyclic transducer from words to token ids, kept in one flat array that can be memory-mapped.

Words share prefixes and suffixes. Each transition holds how many words sort before those behind it, so the sum along
a path numbers the word, and the number leads to its token ids.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]]) -> np.ndarray:
    """Compile (word, token ids) pairs with distinct words into one array of 32-bit integers."""
    entries = sorted(entries)
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def close(node: list) -> int:
        """The number of the state that accepts what ``node`` accepts."""
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(states)
            states.append(key)
        return known[key]

    path: list[list] = [[False, []]]  # of the word added last: each state's end mark and closed transitions
    last = b""
    for word, _ in entries:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        for at in range(len(last), shared, -1):
            path[at - 1][1].append((last[at - 1], close(path.pop())))
        path.extend([False, []] for _ in range(len(word) - shared))
        path[-1][0] = True
        last = word
    for at in range(len(last), 0, -1):
        path[at - 1][1].append((last[at - 1], close(path.pop())))
    start = close(path[0])

    keys, targets, before, below = [], [], [], []
    for number, (ends, moves) in enumerate(states):  # a state's targets are numbered before it
        words = int(ends)
        for byte, target in moves:
            keys.append(number << 8 | byte)
            targets.append(target)
            before.append(words)
            words += below[target]
        below.append(words)
    ids = [i for _, tokens in entries for i in tokens]
    ends = np.cumsum([0, *(len(tokens) for _, tokens in entries)])
    parts = [np.array(x, np.int32) for x in (keys, targets, before, [s[0] for s in states], ends, ids)]
    return np.concatenate([np.array([start, *map(len, parts)], np.int32), *parts])


class Lexicon:
    """Looks words up in an array made by ``compile_lexicon``."""

    def __init__(self, array: np.ndarray) -> None:
        self.start = int(array[0])
        self.keys, self.targets, self.before, self.final, self.ends, self.ids = np.split(
            array[7:], np.cumsum(array[1:6]))

    def find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each word data[start:end], or -1 for those not in the lexicon."""
        out = np.full(len(start), -1, np.int64)
        lane, state = np.arange(len(start)), np.full(len(start), self.start, np.int64)
        number, at = np.zeros(len(start), np.int64), start.copy()
        while len(lane) and len(self.keys):
            over = at == end[lane]
            ended = over & (self.final[state] == 1)
            out[lane[ended]] = number[ended]
            lane, state, number, at = lane[~over], state[~over], number[~over], at[~over]
            key = (state << 8 | data[at]).astype(np.int32)
            move = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            live = self.keys[move] == key
            move = move[live]
            lane, state, at = lane[live], self.targets[move].astype(np.int64), at[live] + 1
            number = number[live] + self.before[move]
        return out

    def tokens(self, number: int) -> list[int]:
        return self.ids[self.ends[number]:self.ends[number + 1]].tolist()
