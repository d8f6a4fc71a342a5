"""Plain-Python reference versions of the jobs, row by row, for small tables.

They follow the written rules directly (json.loads, loops, sorting) and share
no code with the Spark jobs, so agreement between the two is evidence.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

WIDE = ["symbol", "timestamp", "price", "high_52week", "low_52week", "volume", "name", "country", "exchange",
        "finnhubIndustry", "marketCapitalization", "weburl", "logo", "peRatio", "pbRatio", "dividendYield", "beta",
        "eps", "debtToEquity", "rsi"]
STRINGS = {"symbol", "name", "country", "exchange", "finnhubIndustry", "weburl", "logo"}
LONGS = {"timestamp"}
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def rows(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def parse_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def field(obj, key, kind):
    if obj is None or key not in obj:
        return None
    x = obj[key]
    if x is None:
        return None
    if kind in ("string", "symbol"):
        if isinstance(x, str):
            return x
        if kind == "symbol" and isinstance(x, int) and not isinstance(x, bool):
            return str(x)
        return None
    if kind == "long":
        if isinstance(x, int) and not isinstance(x, bool) and LONG_MIN <= x <= LONG_MAX:
            return x
        return None
    return float(x) if _is_num(x) else None


def decode_wide(value: bytes | None) -> dict:
    obj = parse_object(value.decode("utf-8", errors="replace") if value is not None else None)
    return {k: field(obj, k, "symbol" if k == "symbol" else "string" if k in STRINGS else "long" if k in LONGS
                     else "double") for k in WIDE}


def decode_slim(value: bytes | None) -> dict:
    obj = parse_object(value.decode("utf-8", errors="replace") if value is not None else None)
    price = field(obj, "price", "double")
    return {"symbol": field(obj, "symbol", "symbol"),
            "price": float(np.float32(price)) if price is not None else None,
            "volume": field(obj, "volume", "long"), "timestamp": field(obj, "timestamp", "long")}


def valid(d) -> bool:
    p = d["price"]
    return d["symbol"] is not None and d["timestamp"] is not None and p is not None and not math.isnan(p)


def decoded_messages(root, once=False):
    out, seen = [], set()
    for r in rows(root, "tick_messages"):
        if once:
            if r["msg_id"] in seen:
                continue
            seen.add(r["msg_id"])
        d = decode_wide(r["value"])
        d["msg_id"] = r["msg_id"]
        d["arrived_at"] = r["arrived_at"]
        d["kafka_partition"] = r["kafka_partition"]
        d["kafka_offset"] = r["kafka_offset"]
        d["raw"] = r["value"].decode("utf-8", errors="replace") if r["value"] is not None else None
        out.append(d)
    return out


def latest_valid_quotes(root):
    best = {}
    for d in decoded_messages(root):
        if not valid(d) or d["price"] == 0:
            continue
        key = (d["timestamp"], d["msg_id"])
        if d["symbol"] not in best or key > best[d["symbol"]][0]:
            best[d["symbol"]] = (key, d)
    return [d for _, d in best.values()]


# --- responses --------------------------------------------------------------------------

RATIOS = [("peBasicExclExtraTTM", "peRatio"), ("pbAnnual", "pbRatio"), ("dividendYieldIndicatedAnnual", "dividendYield"),
          ("beta", "beta"), ("epsInclExtraItemsTTM", "eps"), ("totalDebt/totalEquity", "debtToEquity")]
PROFILE = ["name", "country", "exchange", "finnhubIndustry", "marketCapitalization", "weburl", "logo"]


def epoch_ms(ts):
    return int(ts.timestamp() * 1_000_000) // 1000


def assemble(root):
    polls = {}
    for r in rows(root, "api_responses"):
        p = polls.setdefault(r["seq"], {"symbol": r["symbol"], "requested_at": r["requested_at"], "bodies": {}})
        p["bodies"][r["endpoint"]] = r["body"]
    out = []
    for seq, p in polls.items():
        t = {k: None for k in WIDE}
        t["seq"] = seq
        t["symbol"] = p["symbol"]
        t["timestamp"] = epoch_ms(p["requested_at"])
        b = p["bodies"]
        q = parse_object(b.get("quote"))
        if q is not None:
            for key, name in [("c", "price"), ("h", "high_52week"), ("l", "low_52week"), ("v", "volume")]:
                t[name] = field(q, key, "double")
            pr = parse_object(b.get("profile"))
            if pr is not None:
                for name in PROFILE:
                    t[name] = field(pr, name, "double" if name == "marketCapitalization" else "string")
                m = parse_object(b.get("metric"))
                metric_ok = m is not None and (("metric" not in m) or isinstance(m["metric"], dict))
                if metric_ok:
                    inner = m.get("metric") or {}
                    for key, name in RATIOS:
                        t[name] = field(inner, key, "double")
                    ind = parse_object(b.get("indicator"))
                    if ind is not None:
                        rsi = ind.get("rsi")
                        vals = rsi.get("value") if isinstance(rsi, dict) else None
                        if isinstance(vals, list) and vals and _is_num(vals[-1]):
                            t["rsi"] = float(vals[-1])
        out.append(t)
    return out


def skipped_polls(root):
    agg = {}
    for t in assemble(root):
        a = agg.setdefault(t["symbol"], [0, 0, None])
        a[0] += 1
        if t["price"] is None or t["price"] == 0:
            a[1] += 1
            a[2] = t["timestamp"] if a[2] is None else max(a[2], t["timestamp"])
    return [(s, a[0], a[1], a[2]) for s, a in agg.items()]


def company_profile_latest(root):
    best = {}
    for r in rows(root, "api_responses"):
        if r["endpoint"] != "profile" or r["status"] != 200:
            continue
        obj = parse_object(r["body"])
        if obj is None or field(obj, "name", "string") is None:
            continue
        key = (r["requested_at"], r["seq"])
        if r["symbol"] not in best or key > best[r["symbol"]][0]:
            vals = {n: field(obj, n, "double" if n in ("marketCapitalization", "shareOutstanding") else "string")
                    for n in PROFILE + ["shareOutstanding"]}
            best[r["symbol"]] = (key, r["seq"], r["requested_at"], vals)
    return best


# --- monitoring -------------------------------------------------------------------------

def valid_once(root):
    return [d for d in decoded_messages(root, once=True) if valid(d)]


def late_arrivals(root, late_ms=600_000):
    out, seen_max = [], None
    for d in sorted(valid_once(root), key=lambda d: d["msg_id"]):
        if seen_max is not None and d["timestamp"] < seen_max - late_ms:
            out.append((d["msg_id"], d["symbol"], d["timestamp"], seen_max, seen_max - d["timestamp"]))
        seen_max = d["timestamp"] if seen_max is None else max(seen_max, d["timestamp"])
    return out


def price_jumps(root, threshold=0.10):
    per = defaultdict(list)
    for d in valid_once(root):
        if math.isfinite(d["price"]) and d["price"] > 0:
            per[d["symbol"]].append(d)
    out = []
    for s, ts in per.items():
        ts.sort(key=lambda d: (d["timestamp"], d["msg_id"]))
        for prev, cur in zip(ts, ts[1:]):
            change = cur["price"] / prev["price"] - 1
            if abs(change) > threshold:
                out.append((cur["msg_id"], s, cur["timestamp"], prev["price"], cur["price"], change))
    return out


def poll_sessions(root, gap=1_800_000):
    per = defaultdict(list)
    for d in valid_once(root):
        per[d["symbol"]].append(d["timestamp"])
    out = []
    for s, ts in per.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if t - last > gap:
                out.append((s, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        out.append((s, start, last, n))
    return out


def hourly_tick_counts(root, late_ms=600_000):
    agg = defaultdict(lambda: [0, 0])
    for d in valid_once(root):
        hour = d["timestamp"] - d["timestamp"] % 3_600_000
        a = agg[(d["symbol"], hour)]
        a[0] += 1
        if epoch_ms(d["arrived_at"]) - d["timestamp"] > late_ms:
            a[1] += 1
    return agg


# --- staged history ---------------------------------------------------------------------

def staged(root):
    return rows(root, "staged_ticks")


def daily_closes(root):
    best = {}
    for r in staged(root):
        p = r["price"]
        if p is None or not math.isfinite(p) or p <= 0:
            continue
        day = r["timestamp"] // 86_400_000
        key = (r["timestamp"], r["seq"])
        k = (r["symbol"], day)
        if k not in best or key > best[k][0]:
            best[k] = (key, p)
    per = defaultdict(list)
    for (s, day), (_, p) in best.items():
        per[s].append((day, p))
    for s in per:
        per[s].sort()
    return per


def wilder(closes, period=14):
    out = [None] * len(closes)
    if len(closes) <= period:
        return out
    ch = [b - a for a, b in zip(closes, closes[1:])]
    g = [max(c, 0.0) for c in ch]
    lo = [max(-c, 0.0) for c in ch]
    ag, al = sum(g[:period]) / period, sum(lo[:period]) / period
    for i in range(period, len(closes)):
        if i > period:
            ag = (13 * ag + g[i - 1]) / 14 if period == 14 else ((period - 1) * ag + g[i - 1]) / period
            al = (13 * al + lo[i - 1]) / 14 if period == 14 else ((period - 1) * al + lo[i - 1]) / period
        out[i] = 50.0 if ag + al == 0 else 100.0 * ag / (ag + al)
    return out


def ema(values, n):
    a, out, acc = 2.0 / (n + 1), [], None
    for v in values:
        acc = v if acc is None else a * v + (1 - a) * acc
        out.append(acc)
    return out


def profile_history(root):
    fields = ["name", "country", "exchange", "finnhubIndustry", "weburl"]
    per = defaultdict(list)
    for r in staged(root):
        if any(r[f] is not None for f in fields):
            per[r["symbol"]].append(r)
    out = []
    for s, rs in per.items():
        rs.sort(key=lambda r: (r["timestamp"], r["seq"]))
        versions, prev = [], None
        for r in rs:
            vals = tuple(r[f] for f in fields)
            if prev is None or vals != prev:
                versions.append((vals, r["timestamp"]))
            prev = vals
        for i, (vals, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            out.append((s, *vals, start, end, i + 1 == len(versions)))
    return out


def slim_asof(root):
    wide = defaultdict(list)
    for r in staged(root):
        wide[r["symbol"]].append((r["timestamp"], r["seq"], r["name"], r["finnhubIndustry"]))
    for s in wide:
        wide[s].sort()
    out, seen = [], set()
    for r in rows(root, "slim_messages"):
        if r["msg_id"] in seen:
            continue
        d = decode_slim(r["value"])
        if d["symbol"] is None or d["timestamp"] is None:
            continue
        seen.add(r["msg_id"])
        cands = [w for w in wide.get(d["symbol"], []) if w[0] <= d["timestamp"]]
        w = cands[-1] if cands else (None, None, None, None)
        out.append((r["msg_id"], d["symbol"], d["timestamp"], d["price"], d["volume"], w[2], w[3], w[0]))
    return out


def sparse_document(row) -> dict:
    doc = {}
    for k in WIDE:
        v = row[k]
        if v is None or (isinstance(v, float) and not math.isfinite(v)):
            continue
        doc[k] = v
    return doc


def export_index(snapshot_rows, existing):
    """``snapshot_rows``: tick rows; ``existing``: {doc_id: document text}. Returns {doc_id: dict}."""
    best = {}
    for r in snapshot_rows:
        if r["symbol"] is None:
            continue
        key = (r["timestamp"] is None, r["timestamp"] if r["timestamp"] is not None else 0, r["seq"])
        if r["symbol"] not in best or key > best[r["symbol"]][0]:
            best[r["symbol"]] = (key, r)
    out = {k: json.loads(v) for k, v in existing.items()}
    for s, (_, r) in best.items():
        out[s] = sparse_document(r)
    return out


def volume_increments(root):
    seen, per = set(), defaultdict(list)
    for r in staged(root):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        per[(r["symbol"], r["timestamp"] // 86_400_000)].append(r)
    out = []
    for (s, day), rs in per.items():
        rs.sort(key=lambda r: (r["timestamp"], r["seq"]))
        most = 0.0
        for r in rs:
            v = r["volume"]
            inc = max(v - most, 0.0) if v is not None and math.isfinite(v) else None
            if inc:
                most = v
            out.append((r["seq"], s, r["timestamp"], day, r["price"], v, inc))
    return out
