"""Jobs checked against plain-Python versions on the sf0.01 tables and the odd tables."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

import brute as B
from compare import assert_same_rows, canon, values_equal
from tickyard.plans import runs as R


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, tables_root):
    return str(tables_root / request.param)


def collect(df):
    return df.columns, [tuple(r) for r in df.collect()]


def test_decode_wide_ticks(spark, root):
    cols, got = collect(R.decode_wide_ticks(spark, root))
    want = [(d["msg_id"], *[d[k] for k in B.WIDE]) for d in B.decoded_messages(root)]
    assert_same_rows(got, want, cols, rel=0, abs_=0)


def test_decode_slim_ticks(spark, root):
    cols, got = collect(R.decode_slim_ticks(spark, root))
    want = []
    for r in B.rows(root, "slim_messages"):
        d = B.decode_slim(r["value"])
        want.append((r["msg_id"], d["symbol"], d["price"], d["volume"], d["timestamp"]))
    assert_same_rows(got, want, cols, rel=0, abs_=0)


def test_latest_valid_quotes(spark, root):
    cols, got = collect(R.latest_valid_quotes(spark, root))
    want = [(d["symbol"], d["msg_id"], *[d[k] for k in B.WIDE if k != "symbol"]) for d in B.latest_valid_quotes(root)]
    assert_same_rows(got, want, cols, rel=0, abs_=0)


def test_assemble_ticks(spark, root):
    cols, got = collect(R.assemble_ticks(spark, root))
    want = [(t["seq"], *[t[k] for k in B.WIDE]) for t in B.assemble(root)]
    assert_same_rows(got, want, cols, rel=0, abs_=0)


def test_produce_ticks_is_gated_assembly(spark, root):
    cols, got = collect(R.produce_ticks_from_responses(spark, root))
    want = [(t["seq"], *[t[k] for k in B.WIDE]) for t in B.assemble(root)
            if t["price"] is not None and t["price"] != 0]
    assert_same_rows(got, want, cols, rel=0, abs_=0)


def test_skipped_polls(spark, root):
    cols, got = collect(R.skipped_polls(spark, root))
    assert_same_rows(got, B.skipped_polls(root), cols)


def test_company_profile_latest(spark, root):
    cols, got = collect(R.company_profile_latest(spark, root))
    want = [(s, seq, ts, *[vals[c] for c in cols[3:]]) for s, (_, seq, ts, vals) in B.company_profile_latest(root).items()]
    assert_same_rows(got, want, cols, rel=0, abs_=0)


def test_late_arrivals(spark, root):
    cols, got = collect(R.late_arrivals(spark, root))
    assert_same_rows(got, B.late_arrivals(root), cols)


def test_price_jump_alerts(spark, root):
    cols, got = collect(R.price_jump_alerts(spark, root))
    assert_same_rows(got, B.price_jumps(root), cols)


def test_poll_sessions(spark, root):
    cols, got = collect(R.poll_sessions(spark, root))
    assert_same_rows(got, B.poll_sessions(root), cols)


def test_hourly_tick_counts(spark, root):
    cols, got = collect(R.hourly_tick_counts(spark, root))
    want = []
    import datetime as dt
    for (s, hour), (n, late) in B.hourly_tick_counts(root).items():
        want.append((s, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=hour), n, late))
    assert_same_rows(got, want, cols)


def test_slim_asof_enrich(spark, root):
    cols, got = collect(R.slim_asof_enrich(spark, root))
    assert_same_rows(got, B.slim_asof(root), cols)


def test_profile_history_scd2(spark, root):
    cols, got = collect(R.profile_history_scd2(spark, root))
    assert_same_rows(got, B.profile_history(root), cols)


def test_rsi_wilder_and_macd(spark, root):
    per = B.daily_closes(root)
    want_rsi, want_macd = [], []
    for s, series in per.items():
        closes = [p for _, p in series]
        rsi = B.wilder(closes)
        e12, e26 = B.ema(closes, 12), B.ema(closes, 26)
        macd = [a - b for a, b in zip(e12, e26)]
        sig = B.ema(macd, 9)
        for i, (day, close) in enumerate(series):
            want_rsi.append((s, day, close, rsi[i]))
            want_macd.append((s, day, close, e12[i], e26[i], macd[i], sig[i], macd[i] - sig[i]))
    import datetime as dt

    def as_date(rows):
        return [(r[0], dt.date(1970, 1, 1) + dt.timedelta(days=r[1]), *r[2:]) for r in rows]
    cols, got = collect(R.rsi_wilder(spark, root))
    assert_same_rows(got, as_date(want_rsi), cols)
    cols, got = collect(R.macd_daily(spark, root))
    assert_same_rows(got, as_date(want_macd), cols, abs_=1e-7)


def test_pairwise_return_correlation(spark, root):
    per = B.daily_closes(root)
    rets = {}
    for s, series in per.items():
        rets[s] = {d2: p2 / p1 - 1 for (d1, p1), (d2, p2) in zip(series, series[1:])}
    want = []
    symbols = sorted(rets, key=lambda s: s.encode())
    for i, a in enumerate(symbols):
        for b in symbols[i + 1:]:
            days = sorted(set(rets[a]) & set(rets[b]))
            if len(days) < 60:
                continue
            x = np.array([rets[a][d] for d in days])
            y = np.array([rets[b][d] for d in days])
            if np.all(x == x[0]) or np.all(y == y[0]):
                continue
            want.append((a, b, len(days), float(np.corrcoef(x, y)[0, 1])))
    cols, got = collect(R.pairwise_return_correlation(spark, root))
    assert_same_rows(got, want, cols, rel=1e-7, abs_=1e-9)


def _staged_expected(root):
    return [tuple(d[k] for k in B.WIDE) for d in B.decoded_messages(root) if B.valid(d)]


def _slim_expected(root):
    out = []
    for r in B.rows(root, "slim_messages"):
        d = B.decode_slim(r["value"])
        row = (d["symbol"], d["price"], d["volume"], d["timestamp"])
        out.append(("index",) + row)
        out.append(("table",) + row)
    return out


def _documents(df):
    return {r.doc_id: json.loads(r.document) for r in df.collect()}


def _assert_index(got, want):
    assert set(got) == set(want)
    for k in want:
        a, b = got[k], want[k]
        assert set(a) == set(b), k
        for key in b:
            assert values_equal(canon(a[key]), canon(b[key])), (k, key, a[key], b[key])


def test_export_snapshot_index(spark, root):
    existing = {r["doc_id"]: r["document"] for r in B.rows(root, "index_documents")}
    want = B.export_index(B.rows(root, "serving_ticks"), existing)
    _assert_index(_documents(R.export_snapshot_index(spark, root)), want)


def test_index_change_set_applies_to_export(spark, root):
    changes = R.index_change_set(spark, root).collect()
    existing = {r["doc_id"]: json.loads(r["document"]) for r in B.rows(root, "index_documents")}
    for c in changes:
        new = json.loads(c.document)
        if c.change == "new":
            assert c.doc_id not in existing
        elif c.change == "unchanged":
            assert existing[c.doc_id] == new
        else:
            assert existing[c.doc_id] != new
    applied = dict((k, v) for k, v in existing.items())
    for c in changes:
        if c.change != "unchanged":
            applied[c.doc_id] = json.loads(c.document)
    _assert_index(_documents(R.export_snapshot_index(spark, root)), applied)


def test_republish_round_trip(spark, root):
    got = {r.seq: B.decode_wide(bytes(r.value)) for r in R.republish_staged_ticks(spark, root).collect()}
    staged = B.rows(root, "staged_ticks")
    assert len(got) == len({r["seq"] for r in staged})
    for r in staged:
        d = got[r["seq"]]
        for k in B.WIDE:
            assert values_equal(canon(d[k]), canon(r[k]), 0, 0), (r["seq"], k, d[k], r[k])
    value = R.republish_staged_ticks(spark, root).first().value
    assert set(json.loads(bytes(value).decode())) == set(B.WIDE)


def test_partition_history_round_trip(spark, root):
    df = R.partition_history_by_day(spark, root)
    cols = [c for c in df.columns if c != "day"]
    got = [tuple(r) for r in df.select(*cols).collect()]
    want = [tuple(r[c] for c in cols) for r in B.rows(root, "staged_ticks")]
    assert_same_rows(got, want, cols, rel=0, abs_=0)
    bad = df.where("day <> date_from_unix_date(CAST(floor(timestamp / 86400000) AS INT))").count()
    assert bad == 0


def test_approx_distinct_symbols_within_bound(spark, root):
    exact = defaultdict(set)
    for d in B.decoded_messages(root):
        if B.valid(d):
            exact[d["timestamp"] // 86_400_000].add(d["symbol"])
    got = R.approx_distinct_symbols_daily(spark, root).collect()
    assert len(got) == len(exact)
    import datetime as dt
    for r in got:
        n = len(exact[(r.day - dt.date(1970, 1, 1)).days])
        assert abs(r.distinct_symbols - n) <= 0.05 * n


def test_approx_heavy_symbols_within_bound(spark, root):
    counts = Counter(d["symbol"] for d in B.valid_once(root))
    total = sum(counts.values())
    got = {r.symbol: r.est_ticks for r in R.approx_heavy_symbols(spark, root).collect()}
    for s, c in counts.items():
        if c >= 0.01 * total:
            assert s in got
        if c < 0.009 * total:
            assert s not in got
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.001 * total


def test_approx_price_quantiles_within_rank_bound(spark, root):
    prices = defaultdict(list)
    for r in B.staged(root):
        p = r["price"]
        if p is not None and math.isfinite(p) and p > 0:
            prices[(r["symbol"], r["timestamp"] // 86_400_000)].append(p)
    import datetime as dt
    got = R.approx_price_quantiles(spark, root).collect()
    assert len(got) == len(prices)
    for r in got:
        ps = sorted(prices[(r.symbol, (r.day - dt.date(1970, 1, 1)).days)])
        n = len(ps)
        assert r.n == n
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            target = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, p in enumerate(ps) if p == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_ratio_clusters_cover_every_symbol(spark, root):
    got = R.ratio_clusters(spark, root).collect()
    symbols = {r["symbol"] for r in B.staged(root)}
    assert {r.symbol for r in got} == symbols
    assert len(got) == len(symbols)


def test_volume_increments_and_vwap(spark, root):
    import datetime as dt
    rows = B.volume_increments(root)
    want = [(seq, s, ts, dt.date(1970, 1, 1) + dt.timedelta(days=day), p, v, inc)
            for seq, s, ts, day, p, v, inc in rows]
    cols, got = collect(R.volume_increments(spark, root))
    assert_same_rows(got, want, cols)
    agg = defaultdict(lambda: [0.0, 0.0, 0])
    for seq, s, ts, day, p, v, inc in want:
        if inc is not None and inc > 0 and p is not None and math.isfinite(p) and p > 0:
            a = agg[(s, day)]
            a[0] += inc
            a[1] += p * inc
            a[2] += 1
    want_vwap = [(s, d, a[0], a[1] / a[0], a[2]) for (s, d), a in agg.items()]
    cols, got = collect(R.vwap_daily(spark, root))
    assert_same_rows(got, want_vwap, cols)


def test_arrival_lag_hourly(spark, root):
    import datetime as dt
    lags = defaultdict(list)
    for d in B.valid_once(root):
        arrived = B.epoch_ms(d["arrived_at"])
        lags[arrived - arrived % 3_600_000].append(arrived - d["timestamp"])
    got = R.arrival_lag_hourly(spark, root).collect()
    assert len(got) == len(lags)
    for r in got:
        hour_ms = int((r.hour - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        xs = sorted(lags[hour_ms])
        assert r.ticks == len(xs) and r.max_lag_ms == xs[-1]
        for q, v in [(0.5, r.p50_lag_ms), (0.95, r.p95_lag_ms)]:
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - math.ceil(q * len(xs))) for k in ranks) <= max(1, math.ceil(0.01 * len(xs)))
