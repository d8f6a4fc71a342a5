"""Identify the language of texts from several kinds of evidence, fused by Bayes' rule.

The text's likelihood comes from byte trigrams of each language; the language that the markup declares and the
address's suffix are weighed by how well they have agreed with the texts; each host has a prior of its own, smoothed
towards that of its domain, and that towards the prior of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.llm.words import add_columns, sums, text_bytes, text_chunks
from tickyard.session import materialize

TOGETHER = 100  # languages of one chunk that are counted in full tables
RARE = 0.01  # part of all trigrams below which a language counts for less in what other languages are like
FEW = 10_000  # values of a kind of evidence that are sent to every task
OTHER = "other"
BITS = 15
NO_SLOT = 1 << BITS
UNLIKE = 0.6  # from 0, as likely as a language's own texts, to 1, where none of its trigrams was seen in it
TEXT_WEIGHT = 0.3  # trigrams overlap, so each counts for less than independent evidence would
HOST_WEIGHT = 20.0  # texts that the wider prior counts for
KEEP_FROM = 0.5

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _trigrams(batch: pa.RecordBatch, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed slot of the trigram at each byte of all texts, NO_SLOT at a text's last two, and where texts start."""
    data, bounds = text_bytes(batch.column(text))
    codes = np.append(_LOWER[data], np.zeros(2, np.uint32))
    joined = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    slots = ((joined * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int64)
    for last in (1, 2):
        at = bounds[1:] - last
        slots[at[at >= bounds[:-1]]] = NO_SLOT
    return slots, bounds


def train_trigrams(df: DataFrame, languages: tuple[str, ...], text: str = "text", declared: str = "declared") -> np.ndarray:
    """Log-probabilities of trigram slots in each language, counted over all texts that declare it.

    The last row stands for any other language: all trigrams are alike in it, and so likely that a text falls to it
    when it is further than UNLIKE from the languages' own texts.
    """
    size = NO_SLOT + 1
    number = {x: i for i, x in enumerate(languages)}

    def rows(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for kind, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(kind * size + at), pa.array(total[at])], ["slot", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in text_chunks(batches, text):
            slots, bounds = _trigrams(batch, text)
            kinds = np.array([number.get(x, -1) for x in batch.column(declared).to_pylist()])
            own, kinds = np.unique(kinds, return_inverse=True)
            keys = np.repeat(kinds, np.diff(bounds)) * size + slots
            if len(own) > TOGETHER:
                keys, n = np.unique(keys, return_counts=True)
                keys += (own[keys // size] - keys // size) * size
                yield pa.RecordBatch.from_arrays([pa.array(keys[keys >= 0]), pa.array(n[keys >= 0])], ["slot", "n"])
                continue
            for kind, total in zip(own.tolist(), np.bincount(keys, minlength=len(own) * size).reshape(-1, size), strict=True):
                if kind >= 0:
                    totals[kind] = totals.get(kind, 0) + total
            if len(totals) > TOGETHER:
                yield from rows(totals)
                totals = {}
        yield from rows(totals)

    found = df.select(text, declared).mapInArrow(count, "slot long, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()  # at most one row for each language and slot
    slot, n = found.column("slot").to_numpy(), found.column("n").to_numpy()
    order = np.argsort(slot)
    slot, n = slot[order], n[order]
    cuts = np.searchsorted(slot, np.arange(len(languages) + 1) * size)
    out = np.zeros((len(languages) + 1, size), np.float32)
    far, seen = np.zeros(len(languages)), np.zeros(len(languages))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        counts = np.full(size, 0.5)
        counts[slot[a:b] - i * size] += n[a:b]
        counts = counts[:NO_SLOT]
        shares = counts / counts.sum()
        out[i, :NO_SLOT] = np.log(shares)
        far[i] = (1 - UNLIKE) * (shares * np.log(shares)).sum() + UNLIKE * np.log(0.5 / counts.sum())
        seen[i] = counts.sum() - NO_SLOT / 2
    if languages:
        weights = np.minimum(1, seen / max(1, seen.sum()) / RARE)
        out[-1, :NO_SLOT] = np.average(far, weights=weights if weights.any() else None)
    return out


def declared_languages(rows: DataFrame, declared: str = "declared") -> tuple[str, ...]:
    """All languages that texts declare, however few they are."""
    return tuple(sorted(r[0] for r in rows.where(F.col(declared).isNotNull()).select(declared).distinct().collect()))


def _verdicts(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """(keys, n, sums): the number of rows with each value of the keys, and the sum of their texts' own verdicts."""
    each = rows.select(*keys, F.posexplode(F.concat("by_text", F.array(F.lit(1.0)))).alias("at", "p")).where("p > 0")
    each = each.groupBy(*keys, "at").agg(F.sum("p").alias("p"))
    found = each.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("at", "p"))).alias("by"))
    sums = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.try_element_at("by", i), F.lit(0.0)))
    return found.select(*keys, F.try_element_at("by", F.lit(size)).alias("n"), sums.alias("sums"))


def _with_small(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``table``, a stored one that most often is small enough for every task."""
    return rows.join(F.broadcast(table) if table.count() <= FEW else table, key, "left")


def _with_agreement(rows: DataFrame, seen: DataFrame, value: str, name: str, size: int) -> DataFrame:
    """Add the log-likelihood of each row's value of a column in each language, from the texts' own verdicts."""
    found = materialize(_verdicts(seen.where(F.col(value).isNotNull()), [value], size))
    whole = found.select(F.posexplode("sums").alias("at", "p")).groupBy("at").agg(F.sum("p").alias("p")).collect()
    values, totals = found.count(), dict(map(tuple, whole))
    all_of = F.lit([totals.get(i, 0.0) + values + 1 for i in range(size)])
    logs = F.zip_with("sums", all_of, lambda n, total: F.log((n + 1) / total))
    return _with_small(rows, found.select(value, logs.alias(name)), value)


def identify_languages(df: DataFrame, id: str, text: str = "text", declared: str = "declared", host: str = "host",
                       languages: tuple[str, ...] | None = None, keep_from: float = KEEP_FROM) -> DataFrame:
    """One row (id, language, probability, declared, kept) for each row of ``df``.

    ``declared`` and ``host`` may be null and then say nothing. A host's domain is its last two labels, its suffix
    the last one if it has two or more. ``languages`` are those that the texts declare, unless given; a text like none
    of them is of the language ``other``. A text is kept if its language has a probability of at least ``keep_from``
    and is not ``other``; null texts and those without a character other than blanks have no language and are not
    kept. Other texts have no part in a text's own likelihood.
    """
    rows = df.select(F.col(id).alias("_id"), F.col(text).alias("_text"), F.lower(declared).alias("declared"),
                     F.lower(host).alias("host"))
    languages = declared_languages(rows) if languages is None else languages
    table = rows.sparkSession.sparkContext.broadcast(train_trigrams(rows, languages, "_text", "declared"))
    languages = (*languages, OTHER)
    size = len(languages)

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        slots, bounds = _trigrams(batch, "_text")
        logs = np.stack([sums(t[slots], bounds) for t in table.value], 1) * TEXT_WEIGHT
        logs -= logs.max(1, keepdims=True)
        likely = np.exp(logs)
        likely /= likely.sum(1, keepdims=True)
        blank = [not (x or "").strip() for x in batch.column("_text").to_pylist()]
        return [*(pa.array(list(x), pa.list_(pa.float64())) for x in (logs, likely)), pa.array(blank)]

    scored = add_columns(rows, score, "logs array<double>, by_text array<double>, blank boolean", "_text", drop=("_text",))
    parts = F.split("host", r"\.")
    scored = scored.withColumns({
        "domain": F.array_join(F.slice(parts, F.greatest(F.lit(1), F.size(parts) - 1), 2), "."),
        "suffix": F.when(F.size(parts) > 1, F.element_at(parts, -1))})
    scored = materialize(scored)  # narrow rows, read by each of the counts below

    seen = scored.where("not blank")
    whole = _verdicts(seen, [], size).first()
    common = [(p + 1) / ((whole.n or 0) + size) for p in whole.sums]
    hosts = _verdicts(seen.where("host is not null"), ["host", "domain"], size)
    domains = _verdicts(seen.where("host is not null"), ["domain"], size).toDF("domain", "all", "wider")
    wider = F.zip_with("wider", F.lit(common), lambda n, p: (n + HOST_WEIGHT * p) / (F.col("all") + HOST_WEIGHT))
    prior = F.zip_with("sums", wider, lambda n, p: F.log((n + HOST_WEIGHT * p) / (F.col("n") + HOST_WEIGHT)))
    joined = _with_small(scored, materialize(hosts.join(domains, "domain").select("host", prior.alias("prior"))), "host")
    joined = _with_agreement(joined, seen, "declared", "says", size)
    joined = _with_agreement(joined, seen, "suffix", "ending", size)

    fused = F.col("logs")
    for name, unknown in (("prior", np.log(common).tolist()), ("says", [0.0] * size), ("ending", [0.0] * size)):
        fused = F.zip_with(fused, F.coalesce(name, F.lit(unknown)), lambda x, y: x + y)
    best = joined.withColumn("fused", fused).withColumn("top", F.array_max("fused"))
    total = F.aggregate("fused", F.struct(F.lit(0.0).alias("sum"), F.col("top")),
                        lambda a, x: F.struct((a["sum"] + F.exp(x - a["top"])).alias("sum"), a["top"].alias("top")),
                        lambda a: a["sum"])
    best = best.withColumn("probability", 1 / total)
    language = F.element_at(F.lit(list(languages)), F.array_position("fused", F.col("top")).cast("int"))
    return best.select(F.col("_id").alias(id), F.when(~F.col("blank"), language).alias("language"),
                       F.when(~F.col("blank"), F.col("probability")).alias("probability"), "declared",
                       (~F.col("blank") & (F.col("probability") >= keep_from) & (language != OTHER)).alias("kept"))
