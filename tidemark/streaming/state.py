"""Per-key state functions for ``applyInPandasWithState``.

Spark rejects window functions (``OVER``) on streams, so the order-dependent rules keep a
small state per key and process each micro-batch's rows of that key in order. State
sizes are bounded per key: the previous payment and three running sums for the fraud
rules; running sums and the last 12 values for surges; item counts per user for
co-purchases; the version history and waiting trades for the as-of lookup.
Each function is vectorized over the key's rows in pandas.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Functions of this module run in Python workers; ship them with the task so workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERT_SCHEMA = ("user_id string, transaction_id string, alert_type string, reason string, "
                "alert_timestamp timestamp")

def _micros(ts: pd.Series) -> np.ndarray:
    return pd.to_datetime(ts, utc=True).astype("datetime64[us, UTC]").astype("int64").to_numpy()


def _amount_text(x: float) -> str:
    return repr(float(x))


def fraud_rules(z: float, travel_us: int = 600_000_000, switch_us: int = 60_000_000,
                min_training: int = 10, min_amount: float = 1000.0, pct: str = "95%"):
    """The three payment rules of one user, for :func:`tidemark.streaming.intake.in_order`.

    Carried on: the last payment's time, country and device, and count, sum, sum of squares,
    least and greatest of all earlier amounts.
    """

    def rule(pdf: pd.DataFrame, carried: list | None) -> tuple[pd.DataFrame, list]:
        last_us, last_country, last_device, n0, s10, s20, lo0, hi0 = carried or [None, None, None, 0, 0.0, 0.0, np.inf, -np.inf]
        pdf["_us"] = _micros(pdf["event_time"])
        us = pdf["_us"].to_numpy()
        prev_us = np.concatenate([[last_us if last_us is not None else np.iinfo(np.int64).min], us[:-1]])
        has_prev = np.ones(len(us), dtype=bool)
        if last_us is None:
            has_prev[0] = False
        gap = us - prev_us
        country = pdf["country"].astype(object).to_numpy()
        device = pdf["device_id"].astype(object).to_numpy()
        prev_country = np.concatenate([[last_country], country[:-1]])
        prev_device = np.concatenate([[last_device], device[:-1]])
        out = []

        def differs(a, b):
            sa, sb = pd.Series(a, dtype=object), pd.Series(b, dtype=object)
            return (sa.notna() & sb.notna() & (sa != sb)).to_numpy(dtype=bool)

        travel = has_prev & differs(country, prev_country) & (gap <= travel_us)
        for i in np.nonzero(travel)[0]:
            out.append((pdf["user_id"].iloc[i], pdf["transaction_id"].iloc[i], "IMPOSSIBLE_TRAVEL",
                        f"User traveled from {prev_country[i]} to {country[i]} in {gap[i] // 60_000_000} minutes.",
                        pdf["event_time"].iloc[i]))
        switch = has_prev & differs(device, prev_device) & (gap <= switch_us)
        for i in np.nonzero(switch)[0]:
            out.append((pdf["user_id"].iloc[i], pdf["transaction_id"].iloc[i], "FREQUENT_DEVICE_SWITCH",
                        f"Payment initiated from device_id {prev_device[i]} and device_id {device[i]} "
                        f"in {gap[i] // 1_000_000} seconds interval.", pdf["event_time"].iloc[i]))
        amt = pdf["amount"].astype(float).to_numpy()
        known = ~np.isnan(amt)
        a0 = np.where(known, amt, 0.0)
        n = n0 + np.concatenate([[0], np.cumsum(known)[:-1]])
        s1 = s10 + np.concatenate([[0.0], np.cumsum(a0)[:-1]])
        s2 = s20 + np.concatenate([[0.0], np.cumsum(a0 * a0)[:-1]])
        lo = np.minimum.accumulate(np.concatenate([[lo0], np.where(known, amt, np.inf)]))
        hi = np.maximum.accumulate(np.concatenate([[hi0], np.where(known, amt, -np.inf)]))
        constant = lo[:-1] == hi[:-1]  # sums round; a constant history is its own mean, without spread
        with np.errstate(divide="ignore", invalid="ignore"):
            m = np.where(constant, lo[:-1], s1 / n)
            sd = np.where(constant, 0.0, np.sqrt(np.maximum((s2 - s1 * s1 / n) / (n - 1), 0.0)))
            flagged = (n >= min_training) & known & ((amt < m - z * sd) | (amt > m + z * sd))
        for i in np.nonzero(flagged & (amt > min_amount))[0]:
            out.append((pdf["user_id"].iloc[i], pdf["transaction_id"].iloc[i], "AMOUNT_ANOMALY",
                        f"Transaction amount of {_amount_text(amt[i])} flagged as an anomaly with {pct} confidence.",
                        pdf["event_time"].iloc[i]))
        carried = [int(us[-1]), country[-1], device[-1], int(n0 + known.sum()), float(s10 + a0.sum()),
                   float(s20 + (a0 * a0).sum()), float(lo[-1]), float(hi[-1])]
        return pd.DataFrame(out, columns=["user_id", "transaction_id", "alert_type", "reason", "alert_timestamp"]), carried

    return rule


SURGE_SCHEMA = ("metro_line string, direction string, current_station string, agg_window_end timestamp, "
                "total_headcount bigint, active_trains bigint, baseline_avg double, arima_flagged boolean")


def surge_scoring(z: float, min_training: int = 5, n_baseline: int = 12, ratio: float = 2.0):
    """Anomaly band and surge baseline of one station series, for :func:`tidemark.streaming.intake.in_order`.

    Carried on: count, sum and sum of squares of all earlier headcounts, and the last ``n_baseline`` of them.
    """

    def rule(pdf: pd.DataFrame, carried: list | None) -> tuple[pd.DataFrame, list]:
        n0, s10, s20, recent = carried or [0, 0.0, 0.0, []]
        v = pdf["total_headcount"].astype(float).to_numpy()
        known = ~np.isnan(v)
        v0 = np.where(known, v, 0.0)
        n = n0 + np.concatenate([[0], np.cumsum(known)[:-1]])
        s1 = s10 + np.concatenate([[0.0], np.cumsum(v0)[:-1]])
        s2 = s20 + np.concatenate([[0.0], np.cumsum(v0 * v0)[:-1]])
        with np.errstate(divide="ignore", invalid="ignore"):
            m = s1 / n
            sd = np.sqrt(np.maximum((s2 - s1 * s1 / n) / (n - 1), 0.0))
            outside = (v < m - z * sd) | (v > m + z * sd)
        flag = [None if n[i] < min_training else bool(outside[i]) for i in range(len(v))]
        history = pd.Series(recent + list(v), dtype=float)
        base = history.shift(1).rolling(n_baseline, min_periods=1).mean().to_numpy()[len(recent):]
        keep = ~np.isnan(base) & (v >= ratio * base)
        out = pdf.assign(baseline_avg=base, arima_flagged=flag)[keep]
        tail = (recent + [None if np.isnan(x) else float(x) for x in v])[-n_baseline:]
        return out[SURGE_SCHEMA_COLUMNS], [int(n0 + known.sum()), float(s10 + v0.sum()), float(s20 + (v0 * v0).sum()), tail]

    return rule


SURGE_SCHEMA_COLUMNS = ["metro_line", "direction", "current_station", "agg_window_end", "total_headcount",
                        "active_trains", "baseline_avg", "arima_flagged"]

PAIR_DELTA_SCHEMA = "item_id_A string, item_id_B string, delta bigint"
BASKET_STATE = "counts string"


def co_purchase_deltas():
    """State function per user: pair-count changes that the user's new purchases create.

    With old counts ``o`` and new counts ``d`` per item, the pair (A, B) grows by
    ``(o_A + d_A)(o_B + d_B) - o_A o_B``; only pairs touching a new item change.
    """

    def fn(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        old = json.loads(state.get[0]) if state.exists else {}
        new = {str(k): int(v) for k, v in pdf.groupby("item_id").size().items()}
        after = dict(old)
        for item, c in new.items():
            after[item] = after.get(item, 0) + c
        keys = np.array(list(after), dtype=object)
        a = np.array([after[k] for k in keys], dtype=np.int64)
        o = np.array([old.get(k, 0) for k in keys], dtype=np.int64)
        is_new = np.array([k in new for k in keys], dtype=bool)
        new_idx = np.nonzero(is_new)[0]
        d = np.outer(a[new_idx], a) - np.outer(o[new_idx], o)
        d[np.arange(len(new_idx)), new_idx] = 0
        r, c = np.nonzero(d)
        vals = d[r, c]
        fwd = pd.DataFrame({"item_id_A": keys[new_idx[r]], "item_id_B": keys[c], "delta": vals})
        back_mask = ~is_new[c]
        back = pd.DataFrame({"item_id_A": keys[c[back_mask]], "item_id_B": keys[new_idx[r[back_mask]]],
                             "delta": vals[back_mask]})
        state.update((json.dumps(after),))
        yield pd.concat([fwd, back], ignore_index=True)

    return fn


ASOF_SCHEMA = ("trade_id bigint, userid string, symbol string, side string, quantity int, price int, "
               "event_time timestamp, user_seq bigint, regionid string, gender string")
ASOF_STATE = "versions string, pending string"
_TRADE_COLS = ["trade_id", "userid", "symbol", "side", "quantity", "price"]


def asof_lookup():
    """State function per user: version history plus trades waiting for the watermark.

    A trade is released once the watermark passes its time, with the newest version at
    or before it (greater seq first on ties); trades with no such version are dropped.
    """
    vcols = ["us", "seq", "regionid", "gender"]
    tcols = ["us"] + _TRADE_COLS
    out_cols = ["trade_id", "userid", "symbol", "side", "quantity", "price", "event_time", "user_seq",
                "regionid", "gender"]

    def plain(df: pd.DataFrame) -> list:
        return [[v.item() if hasattr(v, "item") else v for v in row]
                for row in df.astype(object).where(df.notna(), None).values.tolist()]

    def fn(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            vers_json, pend_json = state.get
            versions = pd.DataFrame(json.loads(vers_json), columns=vcols)
            pending = pd.DataFrame(json.loads(pend_json), columns=tcols)
        else:
            versions, pending = pd.DataFrame(columns=vcols), pd.DataFrame(columns=tcols)
        if not state.hasTimedOut:
            pdf = pd.concat(list(batches), ignore_index=True)
            pdf["us"] = _micros(pdf["event_time"])
            versions = pd.concat([versions, pdf.loc[pdf["kind"] == "version", vcols]], ignore_index=True)
            pending = pd.concat([pending, pdf.loc[pdf["kind"] == "trade", tcols]], ignore_index=True)
        versions = versions.astype({"us": "int64", "seq": "int64"}).sort_values(["us", "seq"], kind="mergesort")
        pending = pending.astype({"us": "int64"})
        wm_us = state.getCurrentWatermarkMs() * 1000
        ready = pending[pending["us"] <= wm_us]
        pending = pending[pending["us"] > wm_us]
        idx = np.searchsorted(versions["us"].to_numpy(), ready["us"].to_numpy(), side="right") - 1
        found = idx >= 0
        hits = ready[found].reset_index(drop=True)
        chosen = versions.iloc[idx[found]].reset_index(drop=True)
        out = hits.assign(event_time=pd.to_datetime(hits["us"], unit="us", utc=True),
                          user_seq=chosen["seq"], regionid=chosen["regionid"], gender=chosen["gender"])
        state.update((json.dumps(plain(versions)), json.dumps(plain(pending))))
        if len(pending):
            state.setTimeoutTimestamp(max(int(pending["us"].min()) // 1000, state.getCurrentWatermarkMs() + 1))
        yield out[out_cols]

    return fn


HISTORY_SCHEMA = ("event_id bigint, workorder_id string, product_category string, line_number string, "
                  "routing_stage string, yield_percent double, defect_rate double, ok_count bigint, "
                  "defect_count bigint, total_count bigint, temperature double, pressure double, "
                  "defect_reason string, item_id string, event_ts timestamp")
HISTORY_STATE = "ok long, bad long, total long, pending string"
_HISTORY_COLS = ["event_id", "product_category", "routing_stage", "temperature", "pressure", "defect_reason",
                 "item_id", "is_defective"]


def history_counts():
    """State function per (work order, line): running ok/defect/total counts.

    Readings wait until the watermark passes their capture time, so every reading of one
    instant is present and peers share their counts, as in the batch history. A reading
    without a capture time is released at once with zero counts.
    """
    out_cols = ["event_id", "workorder_id", "product_category", "line_number", "routing_stage",
                "yield_percent", "defect_rate", "ok_count", "defect_count", "total_count", "temperature",
                "pressure", "defect_reason", "item_id", "event_ts"]

    def fn(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            ok0, bad0, total0, pending = state.get
            waiting = pd.DataFrame(json.loads(pending), columns=["us"] + _HISTORY_COLS)
        else:
            ok0, bad0, total0 = 0, 0, 0
            waiting = pd.DataFrame(columns=["us"] + _HISTORY_COLS)
        untimed = pd.DataFrame(columns=["us"] + _HISTORY_COLS)
        if not state.hasTimedOut:
            pdf = pd.concat(list(batches), ignore_index=True)
            times = pd.to_datetime(pdf["event_time"], utc=True)
            rows = pdf[_HISTORY_COLS].astype(object).where(pdf[_HISTORY_COLS].notna(), None)
            rows.insert(0, "us", times.astype("datetime64[us, UTC]").astype("int64").where(times.notna(), None))
            untimed = rows[times.isna().to_numpy()]
            waiting = pd.concat([waiting, rows[times.notna().to_numpy()]], ignore_index=True)
        wm_us = state.getCurrentWatermarkMs() * 1000
        us = pd.to_numeric(waiting["us"])
        ready = waiting[(us <= wm_us).to_numpy()].assign(us=us[us <= wm_us]).sort_values("us", kind="mergesort")
        waiting = waiting[(us > wm_us).to_numpy()]
        flag = ready["is_defective"]
        ok = ok0 + flag.eq(False).astype("int64").cumsum()
        bad = bad0 + flag.eq(True).astype("int64").cumsum()
        total = total0 + pd.Series(1, index=ready.index, dtype="int64").cumsum()
        # Peers (one instant) share the counts reached after the last of them.
        ok = ok.groupby(ready["us"]).transform("max")
        bad = bad.groupby(ready["us"]).transform("max")
        total = total.groupby(ready["us"]).transform("max")
        released = ready.assign(ok_count=ok, defect_count=bad, total_count=total,
                                event_ts=pd.to_datetime(ready["us"], unit="us", utc=True))
        none = untimed.assign(ok_count=0, defect_count=0, total_count=0, event_ts=pd.NaT)
        both = pd.concat([released, none], ignore_index=True)
        t = both["total_count"].astype("float64")
        both = both.assign(
            workorder_id=key[0], line_number=key[1],
            yield_percent=(both["ok_count"] * 100.0 / t).where(t > 0),
            defect_rate=(both["defect_count"] * 100.0 / t).where(t > 0))
        if len(released):
            ok0, bad0, total0 = int(ok.iloc[-1]), int(bad.iloc[-1]), int(total.iloc[-1])
        plain = [[v.item() if hasattr(v, "item") else v for v in row] for row in waiting.values.tolist()]
        state.update((ok0, bad0, total0, json.dumps(plain)))
        if len(waiting):
            state.setTimeoutTimestamp(max(int(pd.to_numeric(waiting["us"]).min()) // 1000,
                                          state.getCurrentWatermarkMs() + 1))
        yield both[out_cols]

    return fn
