"""Feed reports checked against pandas over payloads decoded in plain Python."""


import numpy as np
import pandas as pd
import pytest

from compare import diff
from payload_rules import decode
from tickforge.plans import batch

FIELDS = ["reason", "timestamp", "symbol", "price", "volume", "exchange", "data_source"]


@pytest.fixture(scope="module")
def feed(spark, sf001):
    rows = batch.tick_messages(spark, sf001).collect()
    recs = []
    for r in rows:
        recs.append({"message_id": r["message_id"], "publish_time": r["publish_time"], **dict(zip(FIELDS, decode(bytes(r["payload"]))))})
    df = pd.DataFrame(recs)
    accepted = df[df["reason"].isna()].drop_duplicates("message_id").copy()
    return df, accepted


def _records(df):
    return [{k: (None if (isinstance(v, float) and np.isnan(v)) or v is pd.NaT else v) for k, v in r.items()} for r in df.to_dict("records")]


def _bars(used, keys, volume_name):
    out = []
    for key, g in used.groupby(keys, dropna=False, sort=False):
        first = g.sort_values(["timestamp", "price"]).iloc[0]
        last = g.sort_values(["timestamp", "price"]).iloc[-1]
        rec = dict(zip(keys, key if isinstance(key, tuple) else (key,)))
        rec.update(
            open_price=first["price"], high_price=g["price"].max(), low_price=g["price"].min(),
            close_price=last["price"], **{volume_name: int(g["volume"].sum())}, ticks=len(g),
        )
        out.append(rec)
    return pd.DataFrame(out)


def _used(accepted):
    u = accepted[accepted["timestamp"].notna() & (accepted["price"] > 0) & (accepted["volume"] >= 0)].copy()
    u["symbol"] = u["symbol"].astype(object).where(u["symbol"].notna(), None)
    u["exchange"] = u["exchange"].astype(object).where(u["exchange"].notna(), None)
    return u


def test_daily_bars_from_messages(spark, sf001, feed):
    u = _used(feed[1])
    u["date"] = u["timestamp"].dt.date
    want = _bars(u, ["date", "symbol"], "total_volume")
    got = batch.daily_bars_from_messages(spark, sf001)
    assert diff([r.asDict() for r in got.collect()], _records(want), got.columns) is None


def test_interval_bars_by_exchange(spark, sf001, feed):
    u = _used(feed[1])
    u["window_start"] = u["timestamp"].dt.floor("15min")
    want = _bars(u, ["symbol", "exchange", "window_start"], "volume")
    want["window_end"] = want["window_start"] + pd.Timedelta(minutes=15)
    got = batch.interval_bars_by_exchange(spark, sf001)
    assert diff([r.asDict() for r in got.collect()], _records(want), got.columns) is None


def _latency(accepted):
    t = accepted[accepted["timestamp"].notna()].copy()
    pub = pd.to_datetime(t["publish_time"]).dt.tz_localize(None) if getattr(t["publish_time"].dt, "tz", None) else pd.to_datetime(t["publish_time"])
    t["lat"] = (pub - pd.to_datetime(t["timestamp"])).dt.total_seconds()
    return t


def test_latency_reports(spark, sf001, feed):
    t = _latency(feed[1])
    t["date"] = pd.to_datetime(t["timestamp"]).dt.date
    g = t.groupby("date")["lat"]
    want = pd.DataFrame(
        {"messages": g.size(), "min_latency_s": g.min(), "avg_latency_s": g.mean(), "max_latency_s": g.max(),
         "late_messages": g.apply(lambda s: int((s > 60).sum()))}
    ).reset_index()
    got = batch.arrival_latency_stats(spark, sf001)
    assert diff([r.asDict() for r in got.collect()], _records(want), got.columns) is None
    late = batch.late_message_report(spark, sf001).collect()
    assert sorted(r["message_id"] for r in late) == sorted(t.loc[t["lat"] > 3600, "message_id"])


def test_data_freshness(spark, sf001, feed):
    everything, accepted = feed
    newest = max(everything["publish_time"])
    t = accepted[accepted["timestamp"].notna() & accepted["symbol"].notna()]
    got = {r["symbol"]: r for r in batch.data_freshness(spark, sf001).collect()}
    assert set(got) == set(t["symbol"])
    for sym, g in t.groupby("symbol"):
        r = got[sym]
        assert r["messages"] == len(g) and r["last_publish"] == max(g["publish_time"])
        assert r["staleness_s"] == pytest.approx((newest - max(g["publish_time"])).total_seconds(), abs=1e-6)


def test_schema_profile(spark, sf001):
    import json

    counts = {}
    seen = set()
    for r in batch.tick_messages(spark, sf001).collect():
        if r["message_id"] in seen:
            continue
        seen.add(r["message_id"])
        reason = decode(bytes(r["payload"]))[0]
        if reason == "bad_json":
            continue
        obj, _ = json.JSONDecoder().raw_decode(bytes(r["payload"]).decode("utf-8").lstrip(" \t\r\n"))
        for k, v in obj.items():
            c = counts.setdefault(k, [0, 0, 0, 0, 0, 0])
            c[0] += 1
            kind = 1 if v is None else 4 if isinstance(v, bool) else 2 if isinstance(v, str) else 3 if isinstance(v, (int, float)) else 5
            c[kind] += 1
    got = {r["key_name"]: [r["messages"], r["null_values"], r["string_values"], r["number_values"], r["boolean_values"], r["other_values"]]
           for r in batch.message_schema_profile(spark, sf001).collect()}
    assert got == counts
