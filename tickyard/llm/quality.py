"""Keep documents of good quality: fixed rules on word counts, then a classifier trained on labelled documents.

The classifier is a logistic regression on hashed single words, word pairs and runs of four bytes. Its margins are
calibrated to probabilities on labelled documents held back from training, and compared with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.llm.words import Words, add_columns, covered, mix, repeated, slice_hash, sums, text_chunks

BITS = 16
SLOTS = 1 << BITS
TRAINING_ROWS = 2500
KEEP_FROM = 0.5
RULE_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def rule_counts(words: Words) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines and repeated words of each text.

    A repeated line has a word and equals an earlier line of its text. A repeated word lies in a run of eight words
    that its text holds at least twice.
    """
    n = len(words.start)
    letters = np.zeros(len(words.data) + 1, np.int64)  # bytes that begin a character
    np.cumsum((words.data & 0xC0) != 0x80, out=letters[1:])

    breaks = np.flatnonzero(words.data == 10)
    begin = np.unique(np.concatenate([words.bounds[:-1], breaks + 1]))
    begin = begin[begin < len(words.data)]
    end = np.append(begin[1:], len(words.data))
    end = end - ((end > begin) & (words.data[end - 1] == 10)) if len(begin) else end
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    begin, end = begin[filled], end[filled]
    of = np.searchsorted(words.bounds, begin, "right") - 1
    keys = slice_hash(words.running, begin, end) ^ mix(of.astype(np.uint64) + np.uint64(1))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False

    at, runs = words.windows(8)
    twice = repeated(runs ^ mix(words.text[at].astype(np.uint64) + np.uint64(1)))
    return [np.diff(words.first), words.per_text(letters[words.end] - letters[words.start]),
            sums(_SYMBOL[words.data], words.bounds), np.bincount(of[again], minlength=len(words.bounds) - 1),
            words.per_text(covered(at[twice], 8, n))]


def _slots(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words, word pairs and four-byte runs: the text and the hashed slot of each."""
    shift = np.uint64(64 - BITS)
    at, pairs = words.windows(2)
    n = max(0, len(words.data) - 3)
    runs = np.zeros(n, np.uint32)
    for i in range(4):
        runs |= words.data[i:n + i].astype(np.uint32) << np.uint32(8 * i)
    of = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    whole = of[:n] == of[3:] if n else np.zeros(0, bool)
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    return [(words.text, words.hash >> shift), (words.text[at], pairs >> shift), (of[:n][whole], runs[whole])]


@dataclass
class QualityModel:
    """Weights of the hashed features and the calibration of their sum."""

    weights: np.ndarray  # one row for words, pairs and byte runs each
    slope: float
    offset: float

    def margins(self, words: Words) -> np.ndarray:
        n = len(words.bounds) - 1
        out = np.zeros(n)
        for weights, (text, slot) in zip(self.weights, _slots(words), strict=True):
            total = np.bincount(text, weights[slot.astype(np.int64)], n)
            out += total / np.maximum(1, np.bincount(text, minlength=n))
        return out

    def probabilities(self, words: Words) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(words) + self.offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slots and shares of each labelled text's features; at most three times SLOTS a text."""
    for batch in text_chunks(batches, "text"):
        n = batch.num_rows
        slots, shares = [[] for _ in range(n)], [[] for _ in range(n)]
        for kind, (text, slot) in enumerate(_slots(Words.of(batch.column("text")))):
            keys, times = np.unique(text.astype(np.int64) * SLOTS + slot.astype(np.int64), return_counts=True)
            cuts = np.searchsorted(keys, np.arange(1, n) * SLOTS)
            for i, (k, t) in enumerate(zip(np.split(keys, cuts), np.split(times, cuts), strict=True)):
                slots[i].append(k % SLOTS + kind * SLOTS)
                shares[i].append(t / max(1, t.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("label").cast(pa.int32()), pa.array([np.concatenate(s) for s in slots], pa.list_(pa.int64())),
             pa.array([np.concatenate(s) for s in shares], pa.list_(pa.float64()))], ["label", "slots", "shares"])


def train_quality(labelled: DataFrame, rows: int = TRAINING_ROWS, steps: int = 150) -> QualityModel:
    """Train on (id, text, label) rows with label 1 for good and 0 for bad.

    ``rows`` bounds the rows used; which ones follows from a hash of the id. One in four is held back for the
    calibration. Without rows of both labels every text counts as good.
    """
    chosen = labelled.where("label in (0, 1)").orderBy(F.xxhash64("id"), "id", "label").limit(rows)
    found = chosen.select("text", "label").mapInArrow(
        _features, "label int, slots array<bigint>, shares array<double>").toArrow()
    label = found.column("label").to_numpy().astype(float)
    if len(set(label)) < 2:
        return QualityModel(np.zeros((3, SLOTS)), 0.0, 40.0)
    sizes = np.array([len(x) for x in found.column("slots")])
    slot = np.concatenate([x.values.to_numpy() for x in found.column("slots")])
    share = np.concatenate([x.values.to_numpy() for x in found.column("shares")])
    row = np.repeat(np.arange(len(label)), sizes)
    held = np.arange(len(label)) % 4 == 3
    weight = np.where(label == 1, 0.5 / max(1, (label[~held] == 1).sum()), 0.5 / max(1, (label[~held] == 0).sum()))
    weight[held] = 0

    w, offset = np.zeros(3 * SLOTS), 0.0
    first, second = np.zeros(3 * SLOTS), np.zeros(3 * SLOTS)  # moments of the gradient
    for step in range(1, steps + 1):
        margin = np.bincount(row, w[slot] * share, len(label))
        error = (_sigmoid(margin + offset) - label) * weight
        gradient = np.bincount(slot, error[row] * share, 3 * SLOTS) + 1e-7 * w
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        w -= 0.5 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        offset -= 2.0 * error.sum()

    margin = np.bincount(row, w[slot] * share, len(label))
    use = held if len(set(label[held])) == 2 else np.ones(len(label), bool)
    slope, offset = _calibrate(margin[use], label[use], offset)
    return QualityModel(w.reshape(3, SLOTS), slope, offset)


def _calibrate(margin: np.ndarray, label: np.ndarray, offset: float) -> tuple[float, float]:
    """Slope and offset that make the margins' probabilities fit the labels (Platt's smoothed targets)."""
    good, bad = label.sum(), (1 - label).sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x, beta = np.stack([margin, np.ones_like(margin)], 1), np.array([1.0, offset])
    for _ in range(50):
        p = _sigmoid(x @ beta)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(curve, x.T @ (p - target) + 1e-4 * (beta - [1, offset])), -2, 2)
    return float(beta[0]), float(beta[1])


def rate_quality(df: DataFrame, model: QualityModel, text: str = "text", keep_from: float = KEEP_FROM,
                 drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the rule counts, ``base_failed``, the probability of good quality and ``kept``.

    A text fails the rules with under 20 words, or if over 30 % of its words are repeated; it is then not kept
    whatever its probability. A null text has no words and fails.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        words = Words.of(batch.column(text))
        counts = rule_counts(words)
        failed = (counts[0] < 20) | (100 * counts[4] > 30 * counts[0])
        p = shared.value.probabilities(words)
        return [*(pa.array(c.astype(np.int64)) for c in counts), pa.array(failed), pa.array(~failed & (p >= keep_from)),
                pa.array(p)]

    return add_columns(df, compute, RULE_FIELDS + ", base_failed boolean, kept boolean, p_good double", text, drop)
