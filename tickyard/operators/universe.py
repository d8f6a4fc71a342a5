"""Exchange listings, the symbol master and the polling universe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tickyard.functions.json_codec import JSON_READ_OPTIONS
from tickyard.functions.symbols import clean_symbol
from tickyard.functions.timeparts import utc_day
from tickyard.operators.latest import latest_rows
from tickyard.operators.ordering import small_ranked, with_global_position
from tickyard.schemas import LISTING_COLUMNS, LISTING_ELEMENT_SCHEMA, TICK_TABLE_COLUMNS
from tickyard.session import materialize

# Array positions stay below this, so exchange order and position fit one long.
ORD_STRIDE = 1_000_000_000
# A full US listing has tens of thousands of instruments; above this the
# master is joined by the planner instead of being broadcast.
MASTER_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def listing_failures(responses: DataFrame) -> DataFrame:
    """Exchanges whose symbol-list download did not answer 200."""
    return responses.where(F.col("status").isNull() | (F.col("status") != 200)) \
        .select("exch_ord", "exchange", "status")


def listing_elements(responses: DataFrame) -> DataFrame:
    """One row per listing element of every successful download, in fetch order.

    Non-200 responses and bodies that are not a JSON array give nothing;
    elements that are not objects are skipped. ``ord`` = exchange position
    times ``ORD_STRIDE`` plus the 0-based array position.
    """
    ok = responses.where(F.col("status") == 200)
    # In brackets and with its length behind it, one array is two elements; text after the array breaks that.
    size = F.length("body").cast("string")
    around = F.from_json(F.concat(F.lit("["), "body", F.lit(","), size, F.lit("]")), T.ArrayType(T.StringType()), JSON_READ_OPTIONS)
    whole = F.when((F.size(around) == F.lit(2)) & (F.try_element_at(around, F.lit(2)) == size), F.col("body"))
    items = ok.select(
        "exch_ord",
        F.posexplode(F.arrays_zip(
            F.from_json(whole, T.ArrayType(T.StringType()), JSON_READ_OPTIONS).alias("item"),
            F.from_json(whole, T.ArrayType(T.VariantType()), JSON_READ_OPTIONS).alias("typed"))).alias("pos", "e"),
    ).select("exch_ord", "pos", "e.*")
    # The text of a string may look like an object, its type does not.
    objects = items.where(F.schema_of_variant("typed").startswith("OBJECT"))
    parsed = objects.select(
        (F.col("exch_ord").cast("long") * F.lit(ORD_STRIDE) + F.col("pos")).alias("ord"),
        F.from_json("item", LISTING_ELEMENT_SCHEMA, JSON_READ_OPTIONS).alias("e"),
    )
    return parsed.select("ord", *[F.col("e." + c).alias(c) for c in LISTING_COLUMNS])


def symbol_master(responses: DataFrame) -> DataFrame:
    """The six-column master: listing elements distinct on all six, first occurrence kept."""
    elements = listing_elements(responses)
    firsts = elements.groupBy(*LISTING_COLUMNS).agg(F.min("ord").alias("ord"))
    return firsts.select("ord", *LISTING_COLUMNS)


def master_by_symbol(master: DataFrame) -> DataFrame:
    """The lowest-ord master row per non-null symbol."""
    rows = master.where(F.col("symbol").isNotNull())
    return latest_rows(rows, ["symbol"], [-F.col("ord")], ["symbol", "ord"] + LISTING_COLUMNS[1:])


def listing_conflicts(master: DataFrame) -> DataFrame:
    """Symbols the master holds more than once, with their distinct mics and descriptions."""
    grouped = master.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("mic")).alias("mics"),
        F.countDistinct("description").alias("descriptions"),
    )
    return grouped.where(F.col("rows") >= 2)


def universe_symbols(universe: DataFrame) -> DataFrame:
    """Distinct non-null universe symbols in first-seen file order, positioned 1..N."""
    firsts = universe.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.min("ord").alias("ord"))
    return with_global_position(firsts, [F.col("ord")]).select("symbol", "ord", "position")


def stock_order(universe: DataFrame) -> DataFrame:
    """Every universe row numbered 1..N by file position: (symbol, rank)."""
    ranked = with_global_position(universe.select("ord", "symbol"), [F.col("ord")], "rank")
    return ranked.select("symbol", "rank")


def universe_master_gaps(universe: DataFrame, master: DataFrame) -> DataFrame:
    """Universe rows with an issue: null symbol, repeated symbol, or not in the master."""
    firsts = universe.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.min("ord").alias("_first"))
    listed = master.where(F.col("symbol").isNotNull()).select("symbol").distinct() \
        .withColumn("_listed", F.lit(True))
    rows = universe.select("ord", "symbol").join(firsts, "symbol", "left").join(listed, "symbol", "left")
    issue = (F.when(F.col("symbol").isNull(), F.lit("null_symbol"))
             .when(F.col("ord") > F.col("_first"), F.lit("repeated"))
             .when(F.col("_listed").isNull(), F.lit("not_listed")))
    return rows.select("ord", "symbol", issue.alias("issue")).where(F.col("issue").isNotNull())


def _per_symbol_ticks(staged: DataFrame) -> DataFrame:
    # Pre-aggregate the tick history per exact symbol before meeting the universe.
    return staged.groupBy("symbol").agg(F.count(F.lit(1)).alias("_rows"), F.max("timestamp").alias("_last"))


def universe_coverage(universe: DataFrame, staged: DataFrame) -> DataFrame:
    """Per universe symbol: exact ticks, case/blank variant ticks, and the last exact tick."""
    symbols = universe.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    per = _per_symbol_ticks(staged)
    exact = symbols.join(per, "symbol", "left")
    variants = (per.where(F.col("symbol").isNotNull())
                .select(clean_symbol(F.col("symbol")).alias("_clean"), F.col("symbol").alias("_raw"), "_rows"))
    var = symbols.join(variants, (F.col("_clean") == F.col("symbol")) & (F.col("_raw") != F.col("symbol")))
    var_counts = var.groupBy("symbol").agg(F.sum("_rows").alias("_variant"))
    out = exact.join(var_counts, "symbol", "left")
    return out.select(
        "symbol",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("ticks"),
        F.coalesce(F.col("_variant"), F.lit(0)).cast("long").alias("variant_ticks"),
        F.col("_last").alias("last_ms"),
    )


def symbol_text_variants(staged: DataFrame, universe: DataFrame) -> DataFrame:
    """Staged symbols not in clean form, their cleaned text, counts and universe membership."""
    per = staged.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    cleaned = per.withColumn("cleaned", clean_symbol(F.col("symbol")))
    odd = cleaned.where((F.col("symbol") != F.col("cleaned")) | (F.col("cleaned") == F.lit("")))
    known = universe.where(F.col("symbol").isNotNull()).select(F.col("symbol").alias("cleaned")).distinct() \
        .withColumn("known", F.lit(True))
    out = odd.join(known, "cleaned", "left")
    return out.select("symbol", "cleaned", "rows", F.coalesce(F.col("known"), F.lit(False)).alias("known"))


def with_listing(ticks: DataFrame, master: DataFrame) -> DataFrame:
    """Add to every tick, of a table or a stream, the listing attributes of its exact symbol's lowest-ord master row.

    For a stream these rows are worked out once, here, and not again in every micro-batch.
    """
    dim = master_by_symbol(master).select("symbol", *LISTING_COLUMNS[1:])
    if ticks.isStreaming:
        dim = materialize(dim)
    return ticks.join(bounded_broadcast(dim, MASTER_BROADCAST_ROWS), "symbol", "left")


def enrich_with_master(ticks: DataFrame, master: DataFrame) -> DataFrame:
    """Staged or served ticks with their listing attributes."""
    return with_listing(ticks, master).select(*TICK_TABLE_COLUMNS, *LISTING_COLUMNS[1:])


def finite_volume() -> Column:
    return F.when(F.col("volume").isNotNull() & ~F.isnan(F.col("volume")), F.col("volume"))


def most_traded(staged: DataFrame, master: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` listed symbols with the largest total of daily volumes, ranked."""
    day_volume = (staged.withColumn("_day", utc_day(F.col("timestamp")))
                  .groupBy("symbol", "_day").agg(F.max(finite_volume()).alias("_vol")))
    traded = day_volume.groupBy("symbol").agg(F.sum("_vol").alias("traded"))
    dim = master_by_symbol(master).select("symbol", *LISTING_COLUMNS[1:])
    listed = traded.join(dim, "symbol", "inner")
    order = [F.col("traded").desc_nulls_last(), F.col("symbol").asc()]
    top = listed.orderBy(*order).limit(int(n))
    ranked = small_ranked(top, order, "rank")
    return ranked.select("rank", "symbol", "traded", *LISTING_COLUMNS[1:])


def stale_symbols(universe: DataFrame, serving: DataFrame, max_age_ms: int = 86_400_000) -> DataFrame:
    """Universe symbols whose newest serving tick lags the newest tick overall by over a day."""
    per = serving.where(F.col("timestamp").isNotNull()).groupBy("symbol").agg(F.max("timestamp").alias("last_ms"))
    reference = per.agg(F.max("last_ms")).first()[0]
    symbols = universe.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    rows = symbols.join(per, "symbol", "left")
    ref = F.lit(reference).cast("long")
    age = ref - F.col("last_ms")
    return rows.where(F.col("last_ms").isNull() | (age > F.lit(max_age_ms))) \
        .select("symbol", "last_ms", age.alias("age_ms"))


def universe_turnover(volumes: DataFrame, from_date: str, to_date: str, n: int = 1000) -> DataFrame:
    """Symbols that are among the ``n`` most traded on only one of two dates, with their ranks on both.

    A date stands for the newest month reported by then; a symbol's shares are summed over all venues.
    """
    month = F.col("month_end")
    latest = volumes.agg(*(F.max(F.when(month <= F.lit(d).cast("date"), month)) for d in (from_date, to_date))).first()
    ranks = []
    for name, day in zip(("from_rank", "to_rank"), latest, strict=True):
        lines = volumes.where((month == F.lit(day).cast("date")) & F.col("symbol").isNotNull() & F.col("shares").isNotNull())
        traded = lines.groupBy("symbol").agg(F.sum("shares").alias("traded"))
        ranks.append(with_global_position(traded, [F.desc("traded"), F.asc("symbol")])
                     .select("symbol", F.col("position").cast("long").alias(name)))
    before, after = (F.coalesce(F.col(name) <= n, F.lit(False)) for name in ("from_rank", "to_rank"))
    both = ranks[0].join(ranks[1], "symbol", "full").where(before != after)
    return both.select("symbol", F.when(after, "entered").otherwise("left").alias("change"), "from_rank", "to_rank")
