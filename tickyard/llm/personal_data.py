"""Find personal data in texts: fixed patterns, and a character-level network for what they miss.

A bidirectional LSTM scores the characters of a window, and a conditional random field picks the tags. Every kind of
personal data looked for holds a digit or an at sign, so windows lie around all of these characters. Windows overlap
by half; each character takes the tag of the window in whose middle half it lies, and runs of one tag across
windows are one span.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.llm.chains import best_tags, gold_moves, marginals
from tickyard.llm.samples import sample_values
from tickyard.llm.spans import SPAN_FIELD, Span, add_apart, digest_columns, in_order, span_column
from tickyard.llm.words import add_columns, text_bytes

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "email_like", "ip_like", "card_like", "phone_like")
WINDOW = 64
HIDDEN = 16
LETTERS = 130  # ASCII, other letters, padding
TRAINING_TEXTS = 600
TRAINING_WINDOWS = 3000

LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def _emails(text: str) -> list[Span]:
    """As one pattern from the left would find them, without trying each start of a long run anew."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            out.append(("email", start, match.end()))
            last = match.end()
        else:
            last = at
        at = text.find("@", max(at + 1, last))
    return out


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns mark, without those that fail their check."""
    found = _emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255
                                                               for p in (q.lstrip("0") for q in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() < 40 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return in_order(found, KINDS)


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows around digits and at signs, half a window apart, and the text's letters as numbers."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where(codes < 128, codes, 128).astype(np.int16)
    marks = np.flatnonzero(((codes >= 48) & (codes < 58)) | (codes == 64))
    half = WINDOW // 2
    middle = np.unique(np.concatenate([(marks - 12) // half, marks // half, (marks + 12) // half]))
    return middle[middle >= 0] * half - half // 2, letters


def _cut(letters: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The letters in each window, with padding outside the text."""
    at = start[:, None] + np.arange(WINDOW)
    inside = (at >= 0) & (at < len(letters))
    return np.where(inside, letters[np.clip(at, 0, max(0, len(letters) - 1))] if len(letters) else 129, 129)


def _gates(x: np.ndarray) -> tuple[np.ndarray, ...]:
    """Input, forget and output gates and the candidate."""
    both = np.tanh(x)  # the sigmoid's inputs are halved by the weights' meaning
    return *(0.5 + 0.5 * both[:, i * HIDDEN:(i + 1) * HIDDEN] for i in range(3)), both[:, 3 * HIDDEN:]


@dataclass
class PersonalDataTagger:
    """Weights of the network and of the moves between tags."""

    letters: np.ndarray  # (direction, letter, 4 x hidden)
    hidden: np.ndarray  # (direction, hidden, 4 x hidden)
    out: np.ndarray  # (2 x hidden + 1, tags)
    moves: np.ndarray

    @classmethod
    def fresh(cls) -> PersonalDataTagger:
        rng, tags = np.random.default_rng(5), len(BASE) + 1
        letters = rng.normal(0, 0.3, (2, LETTERS, 4 * HIDDEN))
        letters[:, :, HIDDEN:2 * HIDDEN] += 0.5  # remember at first
        arrays = (letters, rng.normal(0, 0.2, (2, HIDDEN, 4 * HIDDEN)), rng.normal(0, 0.2, (2 * HIDDEN + 1, tags)),
                  np.zeros((tags, tags)))
        return cls(*(a.astype(np.float32) for a in arrays))

    def run(self, windows: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Tag scores of each letter, and the hidden states; ``keep`` collects what training needs."""
        n = len(windows)
        states = np.ones((n, WINDOW, 2 * HIDDEN + 1), np.float32)
        for way in range(2):
            h, c = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
            for t in (range(WINDOW) if way == 0 else range(WINDOW - 1, -1, -1)):
                i, f, o, g = _gates(self.letters[way][windows[:, t]] + h @ self.hidden[way])
                old, before = c, h
                c = f * c + i * g
                squashed = np.tanh(c)
                h = o * squashed
                states[:, t, way * HIDDEN:(way + 1) * HIDDEN] = h
                if keep is not None:
                    keep.append((way, t, i, f, o, g, old, before, squashed))
        return states @ self.out, states

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int, batch: int = 192) -> None:
        """Gradient steps (Adam) on the negative log-likelihood of the tags."""
        rng = np.random.default_rng(9)
        arrays = [self.letters, self.hidden, self.out, self.moves]
        first, second = [np.zeros_like(a) for a in arrays], [np.zeros_like(a) for a in arrays]
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(windows), min(batch, len(windows)))
            for a, grad, m, v in zip(arrays, self._gradients(windows[chosen], tags[chosen]), first, second, strict=True):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                a -= 0.02 * min(1, 3 - 2.8 * step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)

    def _gradients(self, windows: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        kept: list = []
        scores, states = self.run(windows, kept)
        n = len(windows)
        sizes = np.full(n, WINDOW)
        error, expected = marginals(scores, self.moves, sizes)
        error = error - np.eye(scores.shape[2], dtype=np.float32)[tags]
        error /= n
        letters, hidden = np.zeros_like(self.letters), np.zeros_like(self.hidden)
        out = np.einsum("nth,ntk->hk", states, error)
        into = error @ self.out.T
        h_grad = c_grad = np.zeros((n, HIDDEN), np.float32)
        way = None
        for w, t, i, f, o, g, old, before, squashed in reversed(kept):
            if w != way:
                way, h_grad, c_grad = w, np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
            h = h_grad + into[:, t, w * HIDDEN:(w + 1) * HIDDEN]
            c = c_grad + h * o * (1 - squashed**2)
            # The gates are 0.5 + 0.5 tanh(x), with slope 2 s (1 - s).
            x = np.concatenate([2 * c * g * i * (1 - i), 2 * c * old * f * (1 - f), 2 * h * squashed * o * (1 - o),
                                c * i * (1 - g**2)], 1)
            np.add.at(letters[w], windows[:, t], x)
            hidden[w] += before.T @ x
            h_grad, c_grad = x @ self.hidden[w].T, c * f
        return [letters, hidden, out, (expected - gold_moves(tags, sizes, scores.shape[2])) / n]

    def tag(self, windows: np.ndarray) -> np.ndarray:
        parts = [best_tags(self.run(w)[0], self.moves, np.full(len(w), WINDOW))
                 for w in np.array_split(windows, max(1, len(windows) // 2048))]
        return np.concatenate(parts)


def train_personal_data_tagger(df: DataFrame, text: str = "text", texts: int = TRAINING_TEXTS,
                               steps: int = 250) -> PersonalDataTagger | None:
    """Train on windows of at most ``texts`` texts with digits or at signs, labelled by the patterns' spans.

    A hash decides which texts; at most TRAINING_WINDOWS windows are used, spread evenly. None without such texts.
    """
    able = df.select(F.col(text).alias("text")).where("text rlike '[0-9@]' and length(text) <= 20000")
    chosen = sample_values(able.withColumn("able", F.lit(True)), "text", "able", texts).get(True, [])
    windows, tags = [], []
    for whole in chosen:
        start, letters = _windows(whole)
        own = np.zeros(len(letters), np.int16)
        for kind, a, b in pattern_spans(whole):
            own[a:b] = 1 + BASE.index(kind)
        windows.append(_cut(letters, start))
        cut = _cut(own, start)
        tags.append(np.where(cut == 129, 0, cut))
    if not windows:
        return None
    model, windows, tags = PersonalDataTagger.fresh(), np.concatenate(windows), np.concatenate(tags)
    step = -(-len(windows) // TRAINING_WINDOWS)
    model.train(windows[::step], tags[::step], steps)
    return model


def _tagged(texts: dict[int, str], model: PersonalDataTagger | None) -> dict[int, list[Span]]:
    """Spans that the network finds in each text, reconciled over its windows."""
    cuts, places, found = [], [], {}
    if model is None:
        return found
    for n, whole in texts.items():
        start, letters = _windows(whole)
        cuts.append(_cut(letters, start))
        places += [(n, s) for s in start.tolist()]
    if not places:
        return found
    quarter = WINDOW // 4
    tags = model.tag(np.concatenate(cuts))[:, quarter:-quarter]  # middle halves of neighbours adjoin
    for row in np.flatnonzero(tags.any(1)).tolist():
        n, start = places[row]
        own, line = found.setdefault(n, []), tags[row]
        edges = np.flatnonzero(np.diff(line, prepend=0, append=0))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            kind, a, b = int(line[a]), start + quarter + a, start + quarter + b
            if kind and own and own[-1][0] == KINDS[len(BASE) + kind - 1] and own[-1][2] == a:
                own[-1] = (own[-1][0], own[-1][1], b)
            elif kind:
                own.append((KINDS[len(BASE) + kind - 1], a, b))
    return found


def _found(batch: pa.RecordBatch, text: str, model: PersonalDataTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans, and all spans, of each text."""
    data, bounds = text_bytes(batch.column(text))
    marks = np.flatnonzero(((data >= 48) & (data < 58)) | (data == 64))
    column = batch.column(text)
    texts = {n: column[n].as_py() for n in np.unique(np.searchsorted(bounds, marks, "right") - 1).tolist()}
    tagged = _tagged(texts, model)
    out = []
    for n in range(batch.num_rows):
        own = pattern_spans(texts[n]) if n in texts else []
        # A stretch under six characters, or past the text's end, is no more than a stray tag.
        more = [(k, max(0, a), min(b, len(texts[n]))) for k, a, b in tagged.get(n, ())]
        out.append((own, add_apart(own, [m for m in more if m[2] - m[1] >= 6], KINDS)))
    return out


def find_personal_data(df: DataFrame, model: PersonalDataTagger | None, text: str = "text", digests: bool = False,
                       drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``personal_data``, the spans of each text with their kinds; with ``digests`` counts and digests instead.

    Spans of the patterns stay as they are; the network adds those that overlap none of them, with kinds that end in
    ``_like``. Null and empty texts have none.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    if digests:
        fields = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
        return add_columns(df, lambda b: digest_columns(_found(b, text, shared.value), BASE), fields, text, drop)
    return add_columns(df, lambda b: [span_column(_found(b, text, shared.value))], f"personal_data {SPAN_FIELD}", text, drop)
