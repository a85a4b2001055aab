"""Portfolio risk by historical simulation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Up to this many bars, prices and moves of all symbols are sent to every task.
MOST_SHARED_BARS = 4_000_000

#: About as many results, one for each client and scenario, are added up in one task.
TASK_RESULTS = 1_000_000


def price_moves(bars: DataFrame, band: float) -> DataFrame:
    """Each symbol's latest close and its close-to-close moves, held within ``band``, as (date, move) entries.

    One more entry without a date has a move of 1, which stands for the value itself.
    """
    before = F.lag("close_price").over(Window.partitionBy("symbol").orderBy("date"))
    move = F.least(F.greatest(F.col("close_price") / before, F.lit(1 - band)), F.lit(1 + band)) - 1
    moves = bars.withColumn("move", F.when(before.isNotNull(), move))
    entries = F.collect_list(F.when(F.col("move").isNotNull(), F.struct("date", "move")))
    whole = F.array(F.struct(F.lit(None).cast("date").alias("date"), F.lit(1.0).alias("move")))
    return moves.groupBy("symbol").agg(F.max_by("close_price", "date").alias("value"), F.concat(entries, whole).alias("moves"))


def value_at_risk(holdings: DataFrame, bars: DataFrame, one_in: int = 20, band: float = 0.2) -> DataFrame:
    """What each client's portfolio may lose on the worst of ``one_in`` days.

    ``holdings`` has client, symbol and shares; repeated rows add up, and rows with a null,
    a NaN or a symbol without a bar are left out.  ``bars`` has one close_price per symbol
    and date.  Every date but the first is a scenario: the portfolio at its latest prices
    takes that date's moves, which are 0 for symbols without a bar on it or before it.

    Returns client, market_value, value_at_risk (the loss of the best of the worst
    scenarios) and expected_shortfall (their mean loss); both are null without a scenario.

    Holdings are added up before they are moved to their client's task, where all later
    steps stay, so a client with very many rows costs one row per symbol.  The number of
    tasks follows the number of clients, so what a task holds in memory doesn't grow.
    """
    n_bars, n_dates = bars.agg(F.count("*"), F.count_distinct("date")).first()
    scenarios = max(n_dates - 1, 0)
    worst = -(-scenarios // one_in)
    moves = price_moves(bars, band)
    if n_bars <= MOST_SHARED_BARS:
        moves = F.broadcast(moves)
    held = holdings.where("client IS NOT NULL AND symbol IS NOT NULL AND shares IS NOT NULL AND NOT isnan(shares)")
    clients = held.agg(F.approx_count_distinct("client")).first()[0]
    tasks = max(int(held.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-clients * n_dates // TASK_RESULTS))
    held = held.groupBy("client", "symbol").agg(F.sum("shares").alias("shares")).repartition(tasks, "client")
    held = held.join(moves, "symbol").select("client", (F.col("shares") * F.col("value")).alias("worth"), F.explode("moves").alias("m"))
    results = held.groupBy("client", "m.date").agg(F.sum(F.col("worth") * F.col("m.move")).alias("result"))
    results = results.groupBy("client").agg(
        F.max(F.when(F.col("date").isNull(), F.col("result"))).alias("market_value"),
        F.collect_list(F.when(F.col("date").isNotNull(), F.col("result"))).alias("moved"),
    )
    # Nothing the client holds moved in the other scenarios.
    still = F.array_repeat(F.lit(0.0), F.lit(scenarios) - F.size("moved"))
    lowest = results.withColumn("lowest", F.slice(F.sort_array(F.concat("moved", still)), 1, worst))
    total = F.aggregate("lowest", F.lit(0.0), lambda a, x: a + x)
    return lowest.select(
        "client",
        "market_value",
        (0.0 - F.try_element_at("lowest", F.lit(-1))).alias("value_at_risk"),
        (0.0 - total / F.lit(worst or None).cast("double")).alias("expected_shortfall"),
    )
