"""Statistics over daily bars and ticks: correlation, graph components,
clustering, forecasting, sigma clipping, volatility models and anomaly scores.

Iterative methods run as Spark jobs per round; what travels to the driver is
bounded by the model size (k centres, a changed-label count), never by data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pairwise_return_correlation(returns: DataFrame, value: str = "close_return") -> DataFrame:
    """Pearson correlation of two symbols' returns over the dates both have.

    The input has one row per (symbol, date), so joining it with itself on
    the date pairs at most the symbols trading that day; the output is one
    row per co-trading pair.  The correlation is null on fewer than three dates
    and where either symbol's return never changes.
    """
    r = returns.select("date", "symbol", F.col(value).alias("x"))
    a = r.select("date", F.col("symbol").alias("symbol_a"), F.col("x").alias("a"))
    b = r.select("date", F.col("symbol").alias("symbol_b"), F.col("x").alias("b"))
    pairs = a.join(b, "date").where(F.col("symbol_a") < F.col("symbol_b"))
    agg = pairs.groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_pop("a", "b").alias("cov"),
        F.var_pop("a").alias("va"),
        F.var_pop("b").alias("vb"),
    )
    ok = (F.col("n_days") >= 3) & (F.col("va") > 0) & (F.col("vb") > 0)
    correlation = F.try_divide("cov", F.sqrt(F.col("va") * F.col("vb")))
    return agg.select("symbol_a", "symbol_b", "n_days", F.when(ok, correlation).alias("correlation"))


def kmeans_fixed_start(
    features: DataFrame, id_col: str, cols: list[str], k: int = 4, max_rounds: int = 100
) -> DataFrame:
    """Lloyd's k-means with the first ``k`` ids (code-point order) as starting centres.

    Distances are column expressions against the current centres held as
    literals, so no join is needed; only the k centres return to the driver
    each round.  Ties go to the lower cluster; an empty cluster keeps its centre.
    """
    start = features.orderBy(id_col).limit(k).collect()
    centres = [[float(r[c]) for c in cols] for r in start]
    feats = features.select(id_col, *cols).checkpoint(eager=True)

    def assign(df: DataFrame, cs: list[list[float]]) -> DataFrame:
        d2 = [
            sum((F.col(c) - F.lit(cs[j][i])) ** 2 for i, c in enumerate(cols)) for j in range(len(cs))
        ]
        best = F.lit(0)
        best_d = d2[0]
        for j in range(1, len(cs)):
            better = d2[j] < best_d
            best = F.when(better, F.lit(j)).otherwise(best)
            best_d = F.when(better, d2[j]).otherwise(best_d)
        return df.select(id_col, *cols, best.cast("int").alias("cluster"), F.sqrt(best_d).alias("distance"))

    assigned = assign(feats, centres).checkpoint(eager=True)
    for _ in range(max_rounds):
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        new_centres = [list(c) for c in centres]
        for row in means:
            new_centres[row["cluster"]] = [float(row[c]) for c in cols]
        nxt = assign(feats, new_centres).checkpoint(eager=True)
        moved = (
            nxt.alias("n")
            .join(assigned.alias("o"), id_col)
            .where(F.col("n.cluster") != F.col("o.cluster"))
            .count()
        )
        centres = new_centres
        assigned = nxt
        if moved == 0:
            break
    return assigned.select(id_col, "cluster", "distance")


def return_profile_features(bars: DataFrame, min_bars: int = 10) -> DataFrame:
    """Per symbol: mean and sample std of close returns, ln(1 + mean volume), standardised."""
    w = Window.partitionBy("symbol").orderBy("date")
    named = bars.where(F.col("symbol").isNotNull())
    rets = named.select(
        "symbol",
        "total_volume",
        (F.col("close_price") / F.lag("close_price").over(w) - 1).alias("ret"),
    )
    prof = rets.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.avg("ret").alias("f_mean"),
        F.stddev_samp("ret").alias("f_std"),
        F.ln(1 + F.avg("total_volume")).alias("f_liq"),
    ).where(F.col("bars") >= min_bars)
    cols = ["f_mean", "f_std", "f_liq"]
    stats = prof.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    # One row of six numbers: the standardisation constants.
    s = stats.first()
    out = prof.select(
        "symbol",
        *[
            (
                (F.col(c) - F.lit(s[f"m_{c}"])) / F.lit(s[f"s_{c}"])
                if s[f"s_{c}"]
                else F.lit(0.0)
            ).alias(c)
            for c in cols
        ],
    )
    return out


def volume_forecast(bars: DataFrame, holdout_dates: int = 10, lags: int = 5) -> DataFrame:
    """Next-day volume forecast per symbol, learned on bars before the holdout dates.

    Features are the log volumes of the previous ``lags`` bars and their mean;
    a linear model (Spark ML) is fitted on pre-holdout bars and predicts the
    holdout bars.  The target and features are ``ln(1 + volume)``.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    named = bars.where(F.col("symbol").isNotNull()).select(
        "symbol", "date", F.col("total_volume").alias("actual_volume")
    )
    w = Window.partitionBy("symbol").orderBy("date")
    lagged = named.select(
        "*",
        F.log1p("actual_volume").alias("y"),
        *[F.log1p(F.lag("actual_volume", i).over(w)).alias(f"l{i}") for i in range(1, lags + 1)],
    ).where(F.col(f"l{lags}").isNotNull())
    lagged = lagged.withColumn("lmean", sum(F.col(f"l{i}") for i in range(1, lags + 1)) / lags)
    dates = bars.select("date").distinct()
    cutoff_row = dates.orderBy(F.desc("date")).limit(holdout_dates).agg(F.min("date")).first()
    cutoff = cutoff_row[0]
    feats = [f"l{i}" for i in range(1, lags + 1)] + ["lmean"]
    vec = VectorAssembler(inputCols=feats, outputCol="features")
    train = vec.transform(lagged.where(F.col("date") < F.lit(cutoff)))
    test = vec.transform(lagged.where(F.col("date") >= F.lit(cutoff)))
    model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.01, elasticNetParam=0.0).fit(train)
    pred = model.transform(test)
    return pred.select(
        "symbol",
        "date",
        "actual_volume",
        F.greatest(F.expm1(F.col("prediction")), F.lit(0.0)).alias("predicted_volume"),
    )


def sigma_clip_stats(prices: DataFrame, keys: list[str], k: float = 3.0) -> DataFrame:
    """Iterative k-sigma clipping per group.

    Each group is first reduced to its distinct prices with counts (a partial
    aggregate, so a hot group is compressed on the map side).  Clipping keeps
    an interval of prices, so the rounds run on that compact histogram inside
    ``applyInPandas``.
    """
    hist = prices.groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("n"))
    schema = (
        ", ".join(f"{k_} {prices.schema[k_].dataType.simpleString()}" for k_ in keys)
        + ", kept_ticks bigint, removed_ticks bigint, clean_mean double, clean_std double,"
        " clean_low double, clean_high double, rounds int"
    )

    def clip(pdf: pd.DataFrame) -> pd.DataFrame:
        p = pdf["price"].to_numpy(dtype=float)
        n = pdf["n"].to_numpy(dtype=float)
        keep = np.ones(len(p), dtype=bool)
        rounds = 0
        while True:
            w = n * keep
            total = w.sum()
            m = (p * w).sum() / total
            s = math.sqrt(max(((p - m) ** 2 * w).sum() / total, 0.0))
            drop = keep & (np.abs(p - m) > k * s)
            if not drop.any():
                break
            keep &= ~drop
            rounds += 1
        kept = n[keep].sum()
        row = {c: pdf[c].iloc[0] for c in keys}
        row.update(
            kept_ticks=int(kept),
            removed_ticks=int(n.sum() - kept),
            clean_mean=m,
            clean_std=s,
            clean_low=float(p[keep].min()),
            clean_high=float(p[keep].max()),
            rounds=rounds,
        )
        return pd.DataFrame([row])

    return hist.groupBy(*keys).applyInPandas(clip, schema)


def garch_forecast(returns: DataFrame) -> DataFrame:
    """Per symbol: GARCH(1,1) fitted to daily log returns and the next-day volatility.

    A symbol's daily return series has one row per trading day, so each
    ``applyInPandas`` group is small whatever the tick volume.
    """

    def _garch_fit(r: np.ndarray) -> tuple[float, float, float, float, float]:
        """GARCH(1,1) by Gaussian quasi-likelihood on a coarse-to-fine grid.

        Returns (omega, alpha, beta, last conditional variance, next-day variance).
        """
        var = float(np.var(r)) if len(r) > 1 else float(r[0] ** 2) if len(r) else 0.0
        if len(r) < 5 or var <= 0:
            return (var, 0.0, 0.0, var, var)

        def nll(a: float, b: float) -> tuple[float, float, float]:
            omega = var * (1 - a - b)
            h = var
            ll = 0.0
            for x in r:
                ll += math.log(h) + x * x / h
                h = omega + a * x * x + b * h
            return ll, omega, h

        best = None
        for a in np.linspace(0.0, 0.3, 16):
            for b in np.linspace(0.0, 0.97, 25):
                if a + b >= 0.999:
                    continue
                ll, omega, h_next = nll(a, b)
                if best is None or ll < best[0]:
                    best = (ll, omega, a, b, h_next)
        _, omega, a, b, h_next = best
        h_last = (h_next - omega - a * r[-1] ** 2) / b if b > 0 else var
        return (omega, a, b, h_last, h_next)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        r = pdf["log_return"].to_numpy(dtype=float)
        r = r[np.isfinite(r)]
        r = r - r.mean() if len(r) else r
        omega, a, b, h_last, h_next = _garch_fit(r)
        return pd.DataFrame(
            [
                {
                    "symbol": pdf["symbol"].iloc[0],
                    "returns": int(len(r)),
                    "omega": omega,
                    "alpha": a,
                    "beta": b,
                    "last_date": pdf["date"].iloc[-1],
                    "sample_vol": float(np.std(r, ddof=1)) if len(r) > 1 else None,
                    "forecast_vol": math.sqrt(h_next) if h_next >= 0 else None,
                    "forecast_vol_annual": math.sqrt(h_next * 252) if h_next >= 0 else None,
                }
            ]
        )

    return returns.select("symbol", "date", "log_return").groupBy("symbol").applyInPandas(
        fit,
        "symbol string, returns bigint, omega double, alpha double, beta double, last_date date,"
        " sample_vol double, forecast_vol double, forecast_vol_annual double",
    )


def anomaly_scores(ticks: DataFrame) -> DataFrame:
    """Robust z-scores of price (within symbol and day) and log size (within symbol and hour).

    Medians and median absolute deviations come from ``percentile_approx``
    aggregates (bounded-size sketches), joined back on their group keys.
    score = max(|price z|, |size z|).
    """
    base = ticks.select(
        "*",
        F.to_date("timestamp").alias("_d"),
        F.hour("timestamp").alias("_h"),
        F.log1p("volume").alias("_lv"),
    )
    pmed = base.groupBy("symbol", "_d").agg(F.percentile_approx("price", 0.5, 10000).alias("_pm"))
    vmed = base.groupBy("symbol", "_h").agg(F.percentile_approx("_lv", 0.5, 10000).alias("_vm"))
    j = base.join(pmed, ["symbol", "_d"]).join(vmed, ["symbol", "_h"])
    j = j.withColumn("_pdev", F.abs(F.col("price") - F.col("_pm"))).withColumn(
        "_vdev", F.abs(F.col("_lv") - F.col("_vm"))
    )
    pmad = j.groupBy("symbol", "_d").agg(F.percentile_approx("_pdev", 0.5, 10000).alias("_pmad"))
    vmad = j.groupBy("symbol", "_h").agg(F.percentile_approx("_vdev", 0.5, 10000).alias("_vmad"))
    s = j.join(pmad, ["symbol", "_d"]).join(vmad, ["symbol", "_h"])
    scale = 1.4826

    def z(dev: str, mad: str):
        return F.when(F.col(mad) > 0, F.col(dev) / (F.lit(scale) * F.col(mad))).otherwise(
            F.when(F.col(dev) > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))
        )

    return s.select(
        "message_id",
        "symbol",
        "timestamp",
        "price",
        "volume",
        z("_pdev", "_pmad").alias("price_z"),
        z("_vdev", "_vmad").alias("size_z"),
    ).withColumn("score", F.greatest("price_z", "size_z"))
