"""Count the tokens that a byte-pair vocabulary of pieces gives, without making them.

The vocabulary is compiled into a deterministic transducer that reads characters. Its state holds what the best
tokenization of the text so far may still become, and each transition carries the change in the number of tokens.
States and transitions are made when a text first needs them. Texts are cut into chunks that all advance at once; what
a chunk does to each state it may be entered in is its state map, and a parallel prefix scan composes the maps.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tickyard.llm.words import add_columns, cached_for_step, text_bytes

VOCABULARY = "piece_bpe_32k.model"
LIMIT = 4096
CHUNK = 256  # characters
SLOTS = 22  # bits of a transition's place in the table
MOST_STATES = 200_000  # kept from one batch of texts to the next
_BLANK = "▁"

State = tuple[tuple[str, str, int], ...]
_BEGIN: State = (("", "", 0),)


class TokenCounter:
    """The transducer of one vocabulary.

    The last token of a prefix's tokenization is settled by the token before it: the two must be what their joined
    text is merged to. A state lists the places at which a later token may begin. Each has the characters read since,
    the token before, if it can matter, and the tokens up to there, less those of the whole prefix.
    """

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte)
        plain = [i for i in range(len(self.library)) if not any(f(i) for f in special)]
        if not any(map(self.library.is_byte, range(len(self.library)))):
            raise ValueError("the vocabulary must write unknown characters as bytes")
        self.scores = {self.library.id_to_piece(i): self.library.get_score(i) for i in plain}
        self.prefixes = {p[:n] for p in self.scores for n in range(1, len(p))}
        self.joined = {p[n:n + 2] for p in self.scores for n in range(len(p) - 1)}
        self.letters = sorted({c for p in self.scores for c in p})
        # Characters that no piece has are told apart by their number of bytes only.
        self.symbol = np.repeat(np.arange(4, dtype=np.int64), [1 << 7, (1 << 11) - (1 << 7), (1 << 16) - (1 << 11), 1 << 20])
        self.symbol[[ord(c) for c in self.letters]] = np.arange(4, len(self.letters) + 4)
        self.follows = cache(self._follows)
        self.clear()

    def clear(self) -> None:
        self.states: list[State] = []
        self.numbers: dict[State, int] = {}
        self.keys = np.full(1 << SLOTS, -1, np.int64)
        self.targets = np.zeros(1 << SLOTS, np.int64)
        self.moves: dict[int, int] = {}
        self.follows.cache_clear()
        self.number(_BEGIN)
        self.after_blank = self.number(self.step(_BEGIN, _BLANK)[0])

    def merge(self, text: str) -> list[str]:
        """The vocabulary's merges in full: the best pair first, of equal ones the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: str, piece: str) -> bool:
        return self.merge(before + piece) == ([before, piece] if before else [piece])

    def step(self, state: State, letter: str) -> tuple[State, int]:
        """The state after one more character that some piece has, and the change in the number of tokens."""
        held, last, change = [], "", 0
        for text, before, n in state:
            if not text and before[-1:] + letter not in self.joined:
                before = ""  # no merge reaches across
            piece = text + letter
            if not last and (piece in self.scores or not text) and self.follows(before, piece):
                last, change = piece, n + (1 if piece in self.scores else len(piece.encode()))
            if piece in self.prefixes:
                held.append((piece, before, n))
        return (*((piece, before, n - change) for piece, before, n in held), ("", last, 0)), change

    def number(self, state: State) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def move(self, key: int) -> int:
        """Where the transition ``key``, state * 2**16 + symbol, leads: the target * 256 + the change + 128."""
        if key not in self.moves:
            state, symbol = divmod(key, 1 << 16)
            target, change = 0, symbol + 1
            if symbol >= 4:
                after, change = self.step(self.states[state], self.letters[symbol - 4])
                target = self.number(after)
            self.moves[key] = target << 8 | change + 128
        return self.moves[key]

    def run(self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read each slice of ``symbols`` from its own state, all at once; returns the last states and the tokens."""
        order = np.argsort(start - end, kind="stable")  # the longest first
        at, state, tokens = start[order], state[order].astype(np.int64), np.zeros(len(order), np.int64)
        live = np.searchsorted(at - end[order], -np.arange((end - start).max(initial=0)), "left")
        for n in live.tolist():
            key = state[:n] << 16 | symbols[at[:n]]
            slot = (key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOTS)).view(np.int64)
            target = self.targets[slot]
            other = np.flatnonzero(self.keys[slot] != key)  # never met, or another transition took the place
            if len(other):
                target[other] = [self.move(k) for k in key[other].tolist()]
                self.keys[slot[other]], self.targets[slot[other]] = key[other], target[other]
            state[:n] = target >> 8
            tokens[:n] += (target & 255) - 128
            at[:n] += 1
        back = np.argsort(order)
        return state[back], tokens[back]

    def chunks(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where chunks begin: with texts and, about every CHUNK characters, with a word or, in long words, anywhere."""
        blank = symbols == self.symbol[ord(_BLANK)]
        words = np.flatnonzero(blank[1:-1] & ~blank[:-2]) + 2
        grid = np.arange(0, len(symbols), CHUNK)
        chosen = np.searchsorted(words, grid)
        near = np.append(words, len(symbols))[chosen]
        return np.unique(np.concatenate([first, np.where(near < grid + CHUNK, near, grid)]))

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        if len(self.states) > MOST_STATES:
            self.clear()
        texts = [self.library.normalize(t) for t in texts]
        full = np.array([len(t) for t in texts], np.int64)
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(codes):
            return full
        symbols, bounds = self.symbol[codes], np.append(0, np.cumsum(full))
        first = bounds[:-1][full > 0]
        start = self.chunks(symbols, first)
        end = np.append(start[1:], len(symbols))
        opens = np.isin(start, first)
        goes_on = np.append(~opens[1:], False)  # whether a chunk's text goes on in the next one

        # State maps, as rows (chunk and state entered, chunk and state that follow, tokens). A word's begin forgets
        # what was before it; only chunks within long words turn out to be entered in other states.
        keys = todo = np.arange(len(start)) << 32 | np.where(opens, 0, self.after_blank)
        onward, tokens = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(todo):
            chunk = todo >> 32
            after, n = self.run(symbols, start[chunk], end[chunk], todo & (1 << 32) - 1)
            onward = np.append(onward, np.where(goes_on[chunk], chunk + 1 << 32 | after, -1))
            tokens = np.append(tokens, n)
            todo = np.setdiff1d(onward[onward >= 0], keys)
            keys = np.append(keys, todo)

        # Composed by doubling: each row takes in the tokens of the rows after it.
        order = np.argsort(keys)
        following = np.append(np.where(onward < 0, len(keys), np.searchsorted(keys, onward, sorter=order))[order], len(keys))
        tokens = np.append(tokens[order], 0)
        while (following < len(keys)).any():
            tokens, following = tokens + tokens[following], following[following]
        out = np.zeros(len(texts), np.int64)
        out[full > 0] = tokens[np.searchsorted(keys, np.flatnonzero(opens) << 32, sorter=order)]
        return out


@cached_for_step
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(df: DataFrame, text: str = "text", folder: str | None = None, limit: int = LIMIT,
                 drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, whether there are more than ``limit`` tokens.

    Begin and end marks are not counted, and special tokens spelled in a text are ordinary text. A null or empty text
    has no bytes and no tokens. The vocabulary file lies in ``folder`` or the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        model = file.read()

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        tokens = _counter(model).count([t or "" for t in batch.column(text).to_pylist()])
        return [pa.array(np.diff(text_bytes(batch.column(text))[1])), pa.array(tokens), pa.array(tokens > limit)]

    return add_columns(df, compute, "n_bytes long, n_tokens long, over_limit boolean", text, drop)
