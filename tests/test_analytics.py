"""Queries without a SQL equivalent, checked against brute-force versions on the tables."""

import datetime as dt
import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickforge.operators import bars as B
from tickforge.operators.messages import decoded_feed
from tickforge.operators.stats import pairwise_return_correlation
from tickforge.plans import analytics, batch
from tickforge.schemas import TICK_MESSAGES


@pytest.fixture(scope="module")
def feed_bars_pd(spark, sf001):
    return batch.feed_bars(spark, sf001).toPandas()


def test_ewma_matches_recursion(spark, sf001):
    got = analytics.ewma_close(spark, sf001).toPandas().sort_values(["symbol", "date"])
    alpha = 2 / 11
    for sym, g in got.groupby("symbol"):
        e = None
        for c, v in zip(g["close_price"], g["ewma"]):
            e = c if e is None else alpha * c + (1 - alpha) * e
            assert math.isclose(v, e, rel_tol=1e-12)


def test_sigma_clip_matches_brute_force(spark, sf001):
    got = analytics.sigma_clipped_bars(spark, sf001).toPandas()
    ticks = batch.silver_ticks(spark, sf001).where(B.usable()).select(B.trade_date().alias("date"), "symbol", "price").toPandas()
    want = {}
    for (d, s), g in ticks.groupby(["date", "symbol"], dropna=False):
        p = g["price"].to_numpy()
        keep = np.ones(len(p), bool)
        rounds = 0
        while True:
            m, sd = p[keep].mean(), p[keep].std()
            drop = keep & (np.abs(p - m) > 3 * sd)
            if not drop.any():
                break
            keep &= ~drop
            rounds += 1
        want[(d, None if pd.isna(s) else s)] = (int(keep.sum()), int((~keep).sum()), m, sd, rounds)
    assert len(got) == len(want)
    for r in got.itertuples():
        w = want[(r.date, None if pd.isna(r.symbol) else r.symbol)]
        assert (r.kept_ticks, r.removed_ticks, r.rounds) == (w[0], w[1], w[4])
        assert math.isclose(r.clean_mean, w[2], rel_tol=1e-9) and math.isclose(r.clean_std, w[3], rel_tol=1e-6, abs_tol=1e-9)


def test_top_movers_rank(spark, sf001, feed_bars_pd):
    got = analytics.top_movers_daily(spark, sf001).toPandas()
    b = feed_bars_pd.dropna(subset=["symbol"]).sort_values(["symbol", "date"])
    b["ret"] = b.groupby("symbol")["close_price"].transform(lambda c: c / c.shift(1) - 1)
    b = b.dropna(subset=["ret"])
    b["rank"] = b.groupby("date")["ret"].transform(lambda r: r.abs().rank(method="min", ascending=False))
    want = b[b["rank"] <= 3]
    assert set(zip(got["date"], got["symbol"], got["rank"])) == set(zip(want["date"], want["symbol"], want["rank"].astype(int)))


def test_top_volume_symbols(spark, sf001, feed_bars_pd):
    got = analytics.top_volume_symbols(spark, sf001).toPandas()
    tot = feed_bars_pd.dropna(subset=["symbol"]).groupby("symbol")["total_volume"].sum()
    rank = tot.rank(method="min", ascending=False)
    assert set(got["symbol"]) == set(rank[rank <= 10].index)


def test_correlation_groups_are_components(spark, sf001, feed_bars_pd):
    got = analytics.correlation_groups(spark, sf001).toPandas()
    b = feed_bars_pd.dropna(subset=["symbol"]).sort_values(["symbol", "date"])
    b["ret"] = b.groupby("symbol")["close_price"].transform(lambda c: c / c.shift(1) - 1)
    wide = b.pivot(index="date", columns="symbol", values="ret")
    syms = list(wide.columns)
    parent = {s: s for s in syms}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    linked = set()
    for i, a in enumerate(syms):
        for c in syms[i + 1 :]:
            pair = wide[[a, c]].dropna()
            if len(pair) >= 20 and pair[a].std() > 0 and pair[c].std() > 0 and pair[a].corr(pair[c]) >= 0.5:
                linked |= {a, c}
                ra, rc = find(a), find(c)
                parent[max(ra, rc)] = min(ra, rc)
    want = {s: find(s) for s in linked}
    assert dict(zip(got["symbol"], got["group_id"])) == want


def test_correlation_with_a_constant_return_is_null(spark):
    moves = {"UP": [0.1, 0.2, 0.4, 0.3], "DOWN": [-0.1, -0.2, -0.4, -0.3], "FLAT": [0.0] * 4}
    rows = [(dt.date(2025, 1, 6 + d), s, x) for s, series in moves.items() for d, x in enumerate(series)]
    found = pairwise_return_correlation(spark.createDataFrame(rows, "date date, symbol string, close_return double"))
    got = {(r.symbol_a, r.symbol_b): (r.n_days, r.correlation) for r in found.collect()}
    assert got == {("DOWN", "UP"): (4, pytest.approx(-1.0)), ("DOWN", "FLAT"): (4, None), ("FLAT", "UP"): (4, None)}


def test_correlation_groups_leave_out_a_symbol_without_moves(spark, tmp_path):
    # Made-up feed messages: one a day for three symbols, of which two move alike and one keeps its price.
    rows = []
    for d in range(25):
        at = dt.datetime(2025, 1, 6, 5, tzinfo=dt.timezone.utc) + dt.timedelta(d)
        for k, (symbol, price) in enumerate({"AA": 10 + d % 4, "BB": 20 + 2 * (d % 4), "FLAT": 7}.items()):
            tick = {"timestamp": f"{at:%Y-%m-%dT%H:%M:%SZ}", "symbol": symbol, "price": price, "volume": 5, "exchange": "NSE", "data_source": "x"}
            rows.append((3 * d + k, at, json.dumps(tick).encode()))
    spark.createDataFrame(rows, TICK_MESSAGES).write.parquet(f"{tmp_path}/tick_messages.parquet")
    got = analytics.correlation_groups(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [("AA", "AA", 2), ("BB", "AA", 2)]


def test_kmeans_matches_numpy(spark, sf001, feed_bars_pd):
    got = analytics.symbol_return_clusters(spark, sf001).toPandas().set_index("symbol")
    b = feed_bars_pd.dropna(subset=["symbol"]).sort_values(["symbol", "date"])
    b["ret"] = b.groupby("symbol")["close_price"].transform(lambda c: c / c.shift(1) - 1)
    g = b.groupby("symbol")
    f = pd.DataFrame({"n": g.size(), "m": g["ret"].mean(), "s": g["ret"].std(), "l": np.log1p(g["total_volume"].mean())})
    f = f[f["n"] >= 10].drop(columns="n").sort_index()
    x = ((f - f.mean()) / f.std(ddof=0)).to_numpy()
    c = x[:4].copy()
    assign = None
    for _ in range(100):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(4):
            if (assign == k).any():
                c[k] = x[assign == k].mean(axis=0)
    assert list(got.loc[f.index, "cluster"]) == list(assign)


def test_volume_forecast_beats_previous_day(spark, sf001, feed_bars_pd):
    got = analytics.volume_forecast_next_day(spark, sf001).toPandas()
    assert (got["predicted_volume"] >= 0).all()
    b = feed_bars_pd.dropna(subset=["symbol"]).sort_values(["symbol", "date"])
    b["prev"] = b.groupby("symbol")["total_volume"].shift(1)
    m = got.merge(b[["symbol", "date", "prev"]], on=["symbol", "date"])
    model = np.mean(np.abs(np.log1p(m["predicted_volume"]) - np.log1p(m["actual_volume"])))
    naive = np.mean(np.abs(np.log1p(m["prev"]) - np.log1p(m["actual_volume"])))
    assert model <= naive


def test_sketches_within_bounds(spark, sf001):
    feed = decoded_feed(batch.tick_messages(spark, sf001)).where(F.col("timestamp").isNotNull())
    exact = feed.where(F.col("symbol").isNotNull()).groupBy(F.to_date("timestamp").alias("date")).agg(
        F.countDistinct("symbol").alias("x")
    )
    est = batch.approx_distinct_symbols_daily(spark, sf001).join(exact, "date").collect()
    assert est and all(abs(r["est_symbols"] - r["x"]) <= 0.05 * r["x"] for r in est)
    lat = feed.withColumn("lat", (F.unix_micros("publish_time") - F.unix_micros("timestamp")) / 1e6).toPandas()
    lat["date"] = lat["timestamp"].dt.date
    for r in batch.approx_latency_percentiles(spark, sf001).collect():
        v = np.sort(lat.loc[lat["date"] == r["date"], "lat"].to_numpy())
        n = len(v)
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            ranks = np.nonzero(np.isclose(v, r[col], rtol=0, atol=1e-9))[0] + 1
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
    msgs = batch.tick_messages(spark, sf001)
    ex = msgs.groupBy(F.to_date("publish_time").alias("date")).agg(
        F.countDistinct("message_id").alias("i"), F.countDistinct("payload").alias("p")
    )
    for r in batch.approx_distinct_payloads(spark, sf001).join(ex, "date").collect():
        assert abs(r["est_ids"] - r["i"]) <= 0.02 * r["i"] and abs(r["est_payloads"] - r["p"]) <= 0.02 * r["p"]


def test_heavy_hitters(spark, sf001):
    feed = decoded_feed(batch.tick_messages(spark, sf001)).where(F.col("symbol").isNotNull())
    counts = {r["symbol"]: r["count"] for r in feed.groupBy("symbol").count().collect()}
    n = sum(counts.values())
    got = {r["symbol"]: r["est_messages"] for r in batch.heavy_hitter_symbols(spark, sf001).collect()}
    assert {s for s, c in counts.items() if c / n >= 0.01} <= set(got)
    assert all(counts[s] / n >= 0.009 and abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def test_sample_is_repeatable_and_sized(spark, sf001):
    a = batch.sampled_ticks(spark, sf001)
    n = batch.silver_ticks(spark, sf001).count()
    rows = a.collect()
    assert rows == batch.sampled_ticks(spark, sf001).collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


def test_file_audit_adds_up(spark, sf001):
    got = batch.file_load_audit(spark, sf001).collect()
    assert all(r["header_lines"] + r["accepted_lines"] + r["rejected_lines"] == r["total_lines"] for r in got)
    assert sum(r["total_lines"] for r in got) == batch.price_lines(spark, sf001).count()


def test_resent_files(spark, sf001):
    lines = batch.price_lines(spark, sf001).toPandas().sort_values(["source_file", "line_no"])
    content = lines.groupby("source_file")["line"].apply(tuple)
    want = {}
    for f, c in content.items():
        smaller = [g for g, d in content.items() if d == c and g < f]
        if smaller:
            want[f] = min(smaller)
    got = {r["source_file"]: r["original"] for r in batch.resent_file_detection(spark, sf001).collect()}
    assert got == want


def test_schema_profile_adds_up(spark, sf001):
    rows = batch.message_schema_profile(spark, sf001).collect()
    assert rows and all(
        r["null_values"] + r["string_values"] + r["number_values"] + r["boolean_values"] + r["other_values"] == r["messages"]
        for r in rows
    )


def test_symbol_repair(spark, odd):
    got = {r["raw_symbol"]: r["repaired_symbol"] for r in batch.symbol_repair_candidates(spark, odd).collect()}
    assert all(v in ("RELIANCE", "INFY", "TCS", "WIPRO", "HDFC") for v in got.values())
    assert all(k != v for k, v in got.items())


def test_garch_forecast_is_stationary_and_positive(spark, sf001):
    rows = analytics.garch_volatility_forecast(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["alpha"] >= 0 and r["beta"] >= 0 and r["alpha"] + r["beta"] < 1
        assert r["forecast_vol"] is not None and r["forecast_vol"] >= 0
        assert r["forecast_vol_annual"] == pytest.approx(r["forecast_vol"] * math.sqrt(252))


def test_anomaly_score_flags_bad_print(spark):
    from tickforge.operators.stats import anomaly_scores

    import datetime as dt

    base = dt.datetime(2025, 3, 3, 5, 0)
    # Made-up ticks for the test: steady prices and sizes, then one bad print.
    rows = [(i, "TCS", base + dt.timedelta(seconds=i), 100.0 + (i % 5) * 0.1, 100 + i % 7) for i in range(200)]
    rows.append((999, "TCS", base + dt.timedelta(seconds=500), 180.0, 100))
    df = spark.createDataFrame(rows, "message_id bigint, symbol string, timestamp timestamp, price double, volume bigint")
    scored = anomaly_scores(df).orderBy(F.desc("score")).collect()
    assert scored[0]["message_id"] == 999 and scored[0]["price_z"] > 10
    assert len(scored) == 201


def test_symbol_repair_matches_python(spark, sf001):
    import re
    import unicodedata

    from tickforge.operators.csv_lines import tag_price_lines

    edge = re.compile(r"^\s+|\s+$")
    rejected = tag_price_lines(batch.price_lines(spark, sf001)).where(F.col("reason") == "unknown_symbol")
    want = {}
    for r in rejected.select("line").collect():
        raw = edge.sub("", r["line"].split(",")[1])
        rep = raw[1:-1] if len(raw) >= 2 and raw.startswith('"') and raw.endswith('"') else raw
        rep = edge.sub("", unicodedata.normalize("NFKC", rep)).upper()
        if rep in ("RELIANCE", "INFY", "TCS", "WIPRO", "HDFC"):
            want[raw] = want.get(raw, 0) + 1
    got = {r["raw_symbol"]: r["lines"] for r in batch.symbol_repair_candidates(spark, sf001).collect()}
    assert got == want
