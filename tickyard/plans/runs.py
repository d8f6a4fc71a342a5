"""Batch jobs over a folder of landed tables, one function per job.

Every function takes a session and the folder holding the tables (one
Parquet dataset per table) and returns the job's result as a DataFrame.
Jobs that write (a master file, a rank table, the serving table, an index, a
day-partitioned history) write under a fresh folder of the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickyard.operators import approx, asof, bars, clusters, correlation, indicators, monitoring, profiles, \
    responses, snapshot, ticks, universe, volume
from tickyard.plans import produce, reporting, serving, universe_jobs
from tickyard.session import scratch_path
from tickyard.sources.jdbc import derby_memory_url, derby_properties
from tickyard.sources.search_index import SearchIndex
from tickyard.sources.tables import read_table, table_path

SNAPSHOT_AS_OF_MS = 1_760_000_000_000


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- ticks and topics ---------------------------------------------------------------

def latest_valid_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid quote per symbol from the wide tick topic."""
    return ticks.latest_valid_quotes(_t(spark, root, "tick_messages"))


def decode_wide_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every wide message decoded into the 20 typed fields (junk as all-null rows)."""
    return ticks.decode_wide_ticks(_t(spark, root, "tick_messages"))


def decode_slim_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every slim message decoded into its four typed fields."""
    return ticks.decode_slim_ticks(_t(spark, root, "slim_messages"))


def republish_staged_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Staged ticks re-encoded as wide messages and published to a landing topic."""
    staged = _t(spark, root, "staged_ticks")
    messages = ticks.encode_ticks(staged, keep=["seq", "timestamp"])
    topic = scratch_path(spark, "republished-topic")
    produce.landing_publisher(topic)(messages)
    landed = spark.read.parquet(topic)
    return landed.selectExpr("msg_id AS seq", "value")


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Wide message values landed more than once, byte for byte: first id, copies, distinct ids."""
    return monitoring.duplicate_messages(_t(spark, root, "tick_messages"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Valid wide ticks stamped over 10 minutes before the newest time already received."""
    return monitoring.late_arrivals(_t(spark, root, "tick_messages"))


def hourly_tick_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid wide ticks per symbol and UTC event hour, and how many arrived over 10 minutes late."""
    return monitoring.hourly_tick_counts(_t(spark, root, "tick_messages"))


def price_jump_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Ticks whose price moved more than 10% from the symbol's previous tick in event-time order."""
    return monitoring.price_jump_alerts(_t(spark, root, "tick_messages"))


def poll_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, sessions of ticks separated by gaps over 30 minutes."""
    return monitoring.poll_sessions(_t(spark, root, "tick_messages"))


def arrival_lag_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Delivery lag of valid wide ticks (arrival minus poll time) per UTC arrival hour."""
    return monitoring.arrival_lag_hourly(_t(spark, root, "tick_messages"))


def approx_distinct_symbols_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct symbols ticking per UTC day (HyperLogLog)."""
    return approx.approx_distinct_symbols_daily(_t(spark, root, "tick_messages"))


def approx_heavy_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols carrying at least 1% of valid wide ticks, from bounded-memory summaries."""
    return approx.approx_heavy_symbols(_t(spark, root, "tick_messages"))


def slim_asof_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Slim ticks with name and industry of the latest staged wide tick at or before them."""
    slim = ticks.decode_slim_ticks(_t(spark, root, "slim_messages"))
    return asof.slim_asof_enrich(slim, _t(spark, root, "staged_ticks"))


# --- responses -------------------------------------------------------------------------

def assemble_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One wide tick per poll from its quote, profile, metric and indicator answers."""
    return responses.assemble_ticks(_t(spark, root, "api_responses"))


def skipped_polls(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: polls, polls the price gate drops, and the last dropped poll time."""
    return responses.skipped_polls(responses.assemble_ticks(_t(spark, root, "api_responses")))


def produce_ticks_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Assemble, gate, report skipped polls and publish the kept ticks to a landing topic."""
    topic = scratch_path(spark, "tick-topic")
    report = produce.skipped_poll_writer(scratch_path(spark, "skipped-polls"))
    return produce.produce_ticks(_t(spark, root, "api_responses"), produce.landing_publisher(topic), report)


def response_health(spark: SparkSession, root: str) -> DataFrame:
    """API answers per endpoint and UTC day by outcome, and polls missing the endpoint."""
    return responses.response_health(_t(spark, root, "api_responses"))


def poll_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: polls, first and last poll time and the longest gap between polls."""
    return responses.poll_gaps(_t(spark, root, "api_responses"))


def company_profile_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable company profile per symbol from the profile answers."""
    return responses.company_profile_latest(_t(spark, root, "api_responses"))


# --- universe --------------------------------------------------------------------------

def _master(spark: SparkSession, root: str) -> DataFrame:
    return universe.symbol_master(_t(spark, root, "listing_responses"))


def build_symbol_master(spark: SparkSession, root: str) -> DataFrame:
    """Parse the listing downloads and overwrite the master file with the result."""
    return universe_jobs.build_symbol_master(_t(spark, root, "listing_responses"),
                                             scratch_path(spark, "symbol-master"))


def universe_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null universe symbols in first-seen file order, positioned 1..N."""
    return universe.universe_symbols(_t(spark, root, "symbol_universe"))


def load_stock_order(spark: SparkSession, root: str) -> DataFrame:
    """Rank the universe by file position and replace the stock_order table (JDBC)."""
    return universe_jobs.load_stock_order(_t(spark, root, "symbol_universe"), derby_memory_url(),
                                          "stock_order", derby_properties())


def listing_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Symbols the master holds more than once, with their mics and description count."""
    return universe.listing_conflicts(_master(spark, root))


def universe_master_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Universe rows with a null symbol, a repeated symbol, or a symbol missing from the master."""
    return universe.universe_master_gaps(_t(spark, root, "symbol_universe"), _master(spark, root))


def universe_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per universe symbol: exact and variant staged ticks and the last exact tick."""
    return universe.universe_coverage(_t(spark, root, "symbol_universe"), _t(spark, root, "staged_ticks"))


def symbol_text_variants(spark: SparkSession, root: str) -> DataFrame:
    """Staged symbols not in clean form, their cleaned text, counts and universe membership."""
    return universe.symbol_text_variants(_t(spark, root, "staged_ticks"), _t(spark, root, "symbol_universe"))


def enrich_ticks_with_master(spark: SparkSession, root: str) -> DataFrame:
    """Every staged tick with the listing attributes of its symbol's lowest-ord master row."""
    return universe.enrich_with_master(_t(spark, root, "staged_ticks"), _master(spark, root))


def most_traded_universe(spark: SparkSession, root: str) -> DataFrame:
    """The 1,000 listed symbols with the largest sum of daily volumes, ranked."""
    return universe.most_traded(_t(spark, root, "staged_ticks"), _master(spark, root), 1000)


def stale_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Universe symbols without a serving tick within a day of the newest tick overall."""
    return universe.stale_symbols(_t(spark, root, "symbol_universe"), _t(spark, root, "serving_ticks"))


# --- serving and index -----------------------------------------------------------------

def newest_first_export(spark: SparkSession, root: str) -> DataFrame:
    """Serving rows with a symbol in export order, with explicit positions."""
    return snapshot.newest_first(_t(spark, root, "serving_ticks"))


def promote_staging(spark: SparkSession, root: str) -> DataFrame:
    """Append unseen staged ticks to the serving table; return the table."""
    path = scratch_path(spark, "serving")
    serving.load_serving(_t(spark, root, "serving_ticks"), path)
    return serving.promote(path, _t(spark, root, "staged_ticks"))


def export_snapshot_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the serving snapshot into the search index; return the index."""
    index = SearchIndex("stocks", scratch_path(spark, "index"), existing=table_path(root, "index_documents"))
    serving.export_snapshot(_t(spark, root, "serving_ticks"), index)
    return index.read(spark)


def write_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the serving snapshot into a new index kept as JSON files; return what it received."""
    index = SearchIndex("stocks", scratch_path(spark, "index"), format="json", options={"compression": "gzip"})
    serving.export_snapshot(_t(spark, root, "serving_ticks"), index)
    return index.read(spark)


def clean_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Clean the search index against the symbol master; return what was done with each document."""
    index = SearchIndex("stocks", scratch_path(spark, "index"), existing=table_path(root, "index_documents"))
    master = universe.symbol_master(_t(spark, root, "listing_responses"))
    return serving.clean_index(index, index.read(spark), master, scratch_path(spark, "quarantine"))


def index_change_set(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot document classified against the index as new, changed or unchanged."""
    docs = snapshot.snapshot_documents(snapshot.newest_per_symbol(_t(spark, root, "serving_ticks")))
    return snapshot.index_change_set(_t(spark, root, "index_documents"), docs)


def latest_n_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The export snapshot cut to the 1,000 most recently updated symbols."""
    return snapshot.latest_n_symbols(_t(spark, root, "serving_ticks"), 1000)


def dedup_staged_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The staging table compacted to one row per (symbol, timestamp), highest seq kept."""
    return snapshot.dedup_ticks(_t(spark, root, "staged_ticks"))


def snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The latest staged tick per symbol as of 1760000000000 ms."""
    return snapshot.snapshot_as_of(_t(spark, root, "staged_ticks"), SNAPSHOT_AS_OF_MS)


def promotion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: staged pairs, pairs already served, pairs to add and serving rows."""
    return serving.promotion_audit(_t(spark, root, "staged_ticks"), _t(spark, root, "serving_ticks"))


def partition_history_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The staged history written partitioned by UTC trade day, read back."""
    return serving.write_history_by_day(_t(spark, root, "staged_ticks"), scratch_path(spark, "history"))


def industry_snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per industry of the latest snapshot: symbols, market cap and median positive P/E."""
    return snapshot.industry_summary(_t(spark, root, "staged_ticks"))


def top_market_cap_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """The five largest companies by market capitalisation per industry."""
    return snapshot.top_market_cap_by_industry(_t(spark, root, "staged_ticks"))


def profile_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each symbol's company profile."""
    return profiles.profile_history(_t(spark, root, "staged_ticks"))


# --- daily bars and indicators ---------------------------------------------------------

def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low, close, volume and tick count per symbol."""
    return bars.daily_bars(_t(spark, root, "staged_ticks"))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close return per symbol between consecutive close days."""
    return bars.daily_returns(_t(spark, root, "staged_ticks"))


def daily_close_filled(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-complete daily closes per symbol, carried forward over days without ticks."""
    return bars.daily_close_filled(_t(spark, root, "staged_ticks"))


def range_52week(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest traded price per symbol over the trailing 364 days."""
    return indicators.range_52week(_t(spark, root, "staged_ticks"))


def rsi_daily(spark: SparkSession, root: str) -> DataFrame:
    """14-change daily RSI from simple sums of gains and losses."""
    return indicators.rsi_daily(_t(spark, root, "staged_ticks"))


def rsi_wilder(spark: SparkSession, root: str) -> DataFrame:
    """14-change daily RSI with Wilder smoothing."""
    return indicators.rsi_wilder(_t(spark, root, "staged_ticks"))


def macd_daily(spark: SparkSession, root: str) -> DataFrame:
    """MACD (12, 26, 9) per symbol from daily closes."""
    return indicators.macd_daily(_t(spark, root, "staged_ticks"))


def moving_averages_daily(spark: SparkSession, root: str) -> DataFrame:
    """20, 50 and 200 close-day simple moving averages."""
    return indicators.moving_averages(_t(spark, root, "staged_ticks"))


def volatility_30d(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of the last 30 daily log returns."""
    return indicators.volatility(_t(spark, root, "staged_ticks"), 30)


def beta_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Beta against the equal-weight market return, beside the feed's latest beta."""
    return indicators.beta_estimate(_t(spark, root, "staged_ticks"))


def near_52week_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Symbols whose latest close is within 5% of the computed 52-week high or low."""
    return indicators.near_52week_extremes(_t(spark, root, "staged_ticks"))


def rsi_signal_crossings(spark: SparkSession, root: str) -> DataFrame:
    """Close days where the daily RSI crosses into overbought or oversold."""
    return indicators.rsi_signal_crossings(_t(spark, root, "staged_ticks"))


def ma_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """Golden and death crosses of the 50- and 200-day moving averages."""
    return indicators.ma_crossovers(_t(spark, root, "staged_ticks"))


def rsi_feed_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The feed's RSI at each day's closing tick against the Wilder RSI from closes."""
    return indicators.rsi_feed_comparison(_t(spark, root, "staged_ticks"))


def top_movers_daily(spark: SparkSession, root: str) -> DataFrame:
    """The five largest gainers and losers per UTC day."""
    return indicators.top_movers(_t(spark, root, "staged_ticks"))


def market_breadth_daily(spark: SparkSession, root: str) -> DataFrame:
    """Symbols closing up, down and unchanged per UTC day."""
    return indicators.market_breadth(_t(spark, root, "staged_ticks"))


def signal_bands(spark: SparkSession, root: str) -> DataFrame:
    """Screening labels for every staged tick."""
    return indicators.signal_bands(_t(spark, root, "staged_ticks"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily price quartiles per symbol."""
    return approx.approx_price_quantiles(_t(spark, root, "staged_ticks"))


def pairwise_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily returns for every symbol pair sharing 60 return days."""
    return correlation.pairwise_return_correlation(_t(spark, root, "staged_ticks"))


def ratio_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Peer clusters of symbols by their latest valuation ratios."""
    return clusters.ratio_clusters(_t(spark, root, "staged_ticks"))


def volume_increments(spark: SparkSession, root: str) -> DataFrame:
    """Shares traded between consecutive volume reports of each symbol and UTC day."""
    return volume.volume_increments(_t(spark, root, "staged_ticks"))


def vwap_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume-weighted average price from tick prices and volume increments."""
    return volume.vwap_daily(_t(spark, root, "staged_ticks"))


def rsi_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Trades that follow the RSI: each symbol bought when oversold and sold when overbought."""
    return indicators.rsi_trades(_t(spark, root, "staged_ticks"))


def industry_index_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily price index per industry, weighted by market capitalisation."""
    return indicators.industry_index(_t(spark, root, "staged_ticks"))


# --- reporting ---------------------------------------------------------------------------

def universe_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Symbols that entered or left the 1,000 most traded in the second half of 2025."""
    return universe.universe_turnover(_t(spark, root, "exchange_volumes"), "2025-06-30", "2025-12-31")


def index_stream_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents that the slim index sink, which writes without ids, holds more than once."""
    return monitoring.repeated_slim_documents(_t(spark, root, "slim_messages"))


def build_reporting_mart(spark: SparkSession, root: str) -> DataFrame:
    """Daily price facts of the serving table, each with the company profile valid then."""
    return reporting.build_reporting_mart(_t(spark, root, "serving_ticks"), scratch_path(spark, "companies"),
                                          scratch_path(spark, "daily-facts"))
