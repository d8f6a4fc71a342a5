"""Find secrets in texts: fixed patterns, and a linear-chain conditional random field for what they miss.

The field tags each token as the begin of a secret, inside one or outside. It sees the token's shape, the words
around it, what separates them and the kind of file, and is decoded by Viterbi. It learns from lines on which the
patterns mark the secrets.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.llm.chains import token_marginals, token_tags
from tickyard.llm.samples import sample_values
from tickyard.llm.spans import SPAN_FIELD, Span, add_apart, digest_columns, in_order, span_column
from tickyard.llm.words import CHUNK_BYTES, add_columns, byte_runs, running_hash, slice_hash, text_bytes

BASE = ("assign", "access", "hex")
KINDS = (*BASE, "tagged")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")

TRAINING_LINES = 1500  # lines with a secret, and as many without
LONGEST_LINE = 2000  # characters of a training line
CHAIN = 128  # tokens of a line that are tagged together
WORD_BITS = 12


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_DIGIT, _UPPER = _table(b"0123456789"), _table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER, _QUOTE, _SETS = _table(b"abcdefghijklmnopqrstuvwxyz"), _table(b"\"'`"), _table(b"=:")
_HEX = _table(b"0123456789abcdef")
_TOKEN = _DIGIT | _UPPER | _LOWER | _table(b"+/_-") | (np.arange(256) >= 128)
_FOLD = np.where(_UPPER, np.arange(256) + 32, np.arange(256)).astype(np.uint64)


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns mark: whole matches, leftmost first, without those too short."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 16]
    return in_order(found, KINDS)


@dataclass
class Tokens:
    """Tokens of several texts with the indices of their features, in chains of at most CHAIN tokens of a line."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    features: np.ndarray  # (feature kind, token)
    sizes: np.ndarray  # of the chains

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        data, bounds = text_bytes(texts)
        start, end = byte_runs(_TOKEN[data], bounds)
        n = len(start)
        text = np.searchsorted(bounds, start, "right") - 1

        def within(table: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
            running = np.zeros(len(data) + 1, np.int32)
            np.cumsum(table[data], out=running[1:])
            return running[b] - running[a]

        size = end - start
        digits, upper, hexes = (within(t, start, end) for t in (_DIGIT, _UPPER, _HEX))
        before = np.append(bounds[:1], end[:-1]) if n else start
        before = np.maximum(before, bounds[text])
        sets, quotes = within(_SETS, before, start) > 0, within(_QUOTE, before, start) > 0
        shape = np.searchsorted([2, 4, 8, 12, 16, 20, 32, 40], size, "right")
        share = np.where(digits == 0, 0, 1 + np.minimum(2, 3 * digits // np.maximum(1, size)))
        case = np.where(upper == 0, 0, np.where(upper == size, 1, 2))
        form = ((shape * 4 + share) * 3 + case) * 2 + (hexes == size)
        words = slice_hash(running_hash(_FOLD[data]), start, end) >> np.uint64(64 - WORD_BITS)
        words = words.astype(np.int64)

        def beside(values: np.ndarray, step: int, none: int) -> np.ndarray:
            """The value of the token ``step`` places on, or ``none`` where that is in another text."""
            out, at = np.full(n, none, np.int64), np.arange(max(0, -step), min(n, n - step))
            same = at[text[at] == text[at + step]]
            out[same] = values[same + step]
            return out

        joint = sets * 2 + quotes
        file = np.minimum(7, 40 * within(_SETS | _DIGIT, bounds[:-1], bounds[1:]) // np.maximum(1, np.diff(bounds)))
        columns = [(form, 256), (joint, 4), (beside(words, -1, 0), 1 << WORD_BITS),
                   (beside(words, -2, 0), 1 << WORD_BITS), (form * 4 + joint, 1024),
                   (beside(form, -1, 255), 256), (beside(form, 1, 255), 256), (file[text], 8)]
        offsets = np.cumsum([0, *(c[1] for c in columns)])
        features = np.stack([c[0] + o for c, o in zip(columns, offsets, strict=False)])

        line = within(_table(b"\n"), np.zeros(n, np.int64), start) + text
        first = np.flatnonzero(np.diff(line, prepend=-1))
        nth = np.arange(n) - np.repeat(first, np.diff(first, append=n))
        heads = np.flatnonzero(nth % CHAIN == 0)
        sizes = np.diff(heads, append=n)
        return cls(data, bounds, start, end, text, features, sizes)


N_FEATURES = 256 + 4 + 2 * (1 << WORD_BITS) + 1024 + 256 + 256 + 8


@dataclass
class SecretTagger:
    """Weights of features and of moves between the tags outside, begin and inside."""

    weights: np.ndarray
    moves: np.ndarray

    def token_scores(self, features: np.ndarray) -> np.ndarray:
        out = self.weights[features[0]]
        for column in features[1:]:
            out = out + self.weights[column]
        return out

    def tagged(self, tokens: Tokens) -> dict[int, list[tuple[int, int]]]:
        """Byte ranges of the secrets of each text that has any."""
        found: dict[int, list[tuple[int, int]]] = {}
        if not len(tokens.sizes):
            return found
        tags = token_tags(self.token_scores(tokens.features), self.moves, tokens.sizes)
        open_end = -1
        for i in np.flatnonzero(tags).tolist():
            own = found.setdefault(int(tokens.text[i]), [])
            shift = int(tokens.bounds[tokens.text[i]])
            if tags[i] == 2 and own and open_end == i - 1:
                own[-1] = (own[-1][0], int(tokens.end[i]) - shift)
            else:
                own.append((int(tokens.start[i]) - shift, int(tokens.end[i]) - shift))
            open_end = i
        return found


def _labelled(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and tags of the lines' tokens by the patterns, and the sizes of their chains."""
    tokens = Tokens.of(pa.array(lines, pa.string()))
    gold = np.zeros(len(tokens.start), np.int64)
    for n, line in enumerate(lines):
        for kind, a, b in pattern_spans(line):
            if kind == "assign":
                a = b - len(ASSIGN.match(line[a:b])[2])
            a, b = (len(line[:x].encode()) + int(tokens.bounds[n]) for x in (a, b))
            i, j = np.searchsorted(tokens.end, a, "right"), np.searchsorted(tokens.start, b)
            gold[i:j], gold[i:i + 1] = 2, 1
    return tokens.features.astype(np.int32), gold, tokens.sizes


def train_secret_tagger(df: DataFrame, text: str = "text", lines: int = TRAINING_LINES, steps: int = 60) -> SecretTagger:
    """Train on lines of the texts, at most ``lines`` with a secret by the patterns and as many without.

    A hash decides which lines; those over LONGEST_LINE characters are not used. Without lines nothing is tagged.
    """
    marks = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[a-z0-9+/_.=-]{12}|(?-i)AKIA[A-Z0-9]{14}|[0-9a-f]{16}"""
    every = df.select(F.explode(F.split(text, "\n")).alias("line")).where(F.length("line").between(1, LONGEST_LINE))
    sampled = sample_values(every.withColumn("marked", F.col("line").rlike(marks)), "line", "marked", lines)
    chosen = sampled.get(True, []) + sampled.get(False, [])
    weights, moves = np.zeros((N_FEATURES, 3), np.float32), np.zeros((3, 3))
    moves[0, 2] = -1e4  # a secret has a begin
    if not chosen:
        weights[:, 0] = 1
        return SecretTagger(weights, moves)
    # A few lines at a time, so that the driver holds little more than the features.
    parts = [_labelled(chosen[i:i + 200]) for i in range(0, len(chosen), 200)]
    features, gold, sizes = (np.concatenate(x, axis=-1) for x in zip(*parts, strict=True))
    same = np.ones(len(gold), bool)  # whether the token before is of the same chain
    same[np.cumsum(sizes) - sizes] = False
    given = np.bincount((gold[:-1] * 3 + gold[1:])[same[1:]], minlength=9).reshape(3, 3)
    model = SecretTagger(weights, moves)
    squares, move_squares = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(steps):
        error, expected = token_marginals(model.token_scores(features), model.moves, sizes)
        error[np.arange(len(gold)), gold] -= 1
        gradient = np.stack([sum(np.bincount(f, error[:, k], N_FEATURES) for f in features)
                             for k in range(3)], 1) + 0.05 * weights
        squares += gradient**2
        weights -= (0.4 * gradient / np.sqrt(squares)).astype(np.float32)
        change = expected - given + 0.05 * moves * (moves > -100)
        move_squares += change**2
        moves -= np.where(moves > -100, 0.4 * change / np.sqrt(move_squares), 0)
    return model


def _found(batch: pa.RecordBatch, text: str, model: SecretTagger) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans, and all spans, of each text."""
    tokens = Tokens.of(batch.column(text))
    tagged = model.tagged(tokens)
    hexes = byte_runs(_HEX[tokens.data], tokens.bounds)
    at = [hexes[0][hexes[1] - hexes[0] >= 16], np.flatnonzero(_SETS[tokens.data]),
          np.array([m.start() for m in re.finditer(b"AKIA", tokens.data.tobytes())], np.int64)]
    able = set((np.searchsorted(tokens.bounds, np.concatenate(at), "right") - 1).tolist())
    out = []
    for n, value in enumerate(batch.column(text)):
        if n not in able and n not in tagged:
            out.append(([], []))
            continue
        whole = value.as_py() or ""
        own = pattern_spans(whole) if n in able else []
        raw = whole.encode() if n in tagged else b""
        more = [("tagged", len(raw[:a].decode()), len(raw[:b].decode())) for a, b in tagged.get(n, ())]
        out.append((own, add_apart(own, more, KINDS)))
    return out


def find_secrets(df: DataFrame, model: SecretTagger, text: str = "text", digests: bool = False,
                 drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``secrets``, the spans of each text with their kinds; with ``digests`` counts and digests of them instead.

    Spans of the patterns stay as they are; the tagger adds those that overlap none of them, as ``tagged``. Null
    and empty texts have no secrets.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    if digests:
        fields = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
        return add_columns(df, lambda b: digest_columns(_found(b, text, shared.value), BASE), fields, text, drop)
    return add_columns(df, lambda b: [span_column(_found(b, text, shared.value))], f"secrets {SPAN_FIELD}", text, drop)


def mask_secrets(df: DataFrame, model: SecretTagger, text: str = "text", mask: str = "<secret>",
                 limit: int = CHUNK_BYTES) -> DataFrame:
    """Replace each secret of ``text`` by ``mask``; other columns and texts without secrets stay."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def replace(batch: pa.RecordBatch) -> list[pa.Array]:
        out = batch.column(text).to_pylist()
        for n, (_, spans) in enumerate(_found(batch, text, shared.value)):
            at, parts = 0, []
            for _, a, b in spans:
                if b > at:
                    parts += [out[n][at:max(at, a)], mask if a >= at else ""]
                    at = b
            if parts:
                out[n] = "".join(parts) + out[n][at:]
        return [pa.array(out, pa.string())]

    names = df.columns
    return add_columns(df, replace, f"`{text}` string", text, limit=limit).select(*(f"`{c}`" for c in names))
