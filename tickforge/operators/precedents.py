"""Historical precedents: for each trading day of a symbol, the earlier days whose price moved most alike.

A day's shape is its path of log returns at the end of every quarter hour.  The search is
exact.  A kd-tree deals the shapes into cells of similar ones; a day first looks in its own
cell, then only in those cells that can still hold something nearer than what it has found.
The tree splits along slow and fast swings of the path (a cosine transform, which keeps
distances), because prices wander: most of their variance lies in the slowest few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.ordering import first_key, last_key
from tickforge.functions.text import finite
from tickforge.operators.bars import usable
from tickforge.session import computed_once

#: The session in UTC, as minutes of the day, and its steps.
SESSION_START, SESSION_END, STEP = 225, 600, 15
SLOTS = (SESSION_END - SESSION_START) // STEP

#: The tree is fitted on about this many shapes per cell and has at most 2 ** MOST_SPLITS cells.
SAMPLED_PER_CELL, MOST_SPLITS = 64, 13


def log_return(last: Column, first: Column) -> Column:
    """ln(last / first), also where the quotient of two valid prices isn't a valid number."""
    ratio = last / first
    return F.when(finite(ratio) & (ratio > 0), F.ln(ratio)).otherwise(F.ln(last) - F.ln(first))


def day_shapes(ticks: DataFrame, least: int = 20) -> DataFrame:
    """symbol, date and shape of each symbol's date with at least ``least`` usable ticks in the session.

    A shape has one log return since the first price per quarter hour, 0 before the first tick.
    Ticks are reduced to one row per symbol and quarter hour before they meet in their day.
    """
    minute = F.hour("timestamp") * 60 + F.minute("timestamp")
    t, p = F.col("timestamp"), F.col("price")
    used = ticks.where(usable() & F.col("symbol").isNotNull() & (minute >= SESSION_START) & (minute < SESSION_END))
    slots = used.groupBy("symbol", F.to_date(t).alias("date"), F.floor((minute - SESSION_START) / STEP).cast("int").alias("slot")).agg(
        F.min_by(p, first_key(t, p)).alias("first"), F.max_by(p, last_key(t, p)).alias("last"), F.count("*").alias("ticks")
    )
    moves = F.map_from_entries(F.collect_list(F.struct("slot", "last"))).alias("moves")
    days = slots.groupBy("symbol", "date").agg(F.min_by("first", "slot").alias("first"), moves, F.sum("ticks").alias("ticks"))
    known = F.aggregate(
        F.sequence(F.lit(0), F.lit(SLOTS - 1)),
        F.array().cast("array<double>"),
        lambda path, slot: F.concat(path, F.array(F.coalesce(F.col("moves")[slot], F.get(path, F.size(path) - 1), F.col("first")))),
    )
    shape = F.transform("known", lambda price: log_return(price, F.col("first")))
    return days.where(F.col("ticks") >= least).withColumn("known", known).select("symbol", "date", shape.alias("shape"))


def swings(shapes: np.ndarray) -> np.ndarray:
    """The shapes in the orthonormal cosine basis, slowest swing first."""
    order, slot = np.arange(SLOTS)[:, None], np.arange(SLOTS)[None, :]
    basis = np.cos(np.pi * (slot + 0.5) * order / SLOTS) * math.sqrt(2 / SLOTS)
    basis[0] /= math.sqrt(2)
    return shapes @ basis.T


def as_matrix(shapes: pd.Series) -> np.ndarray:
    return np.array(shapes.tolist(), dtype=float).reshape(-1, SLOTS)


class Cells:
    """A balanced kd-tree over swings; cell ``i`` holds the points between ``low[i]`` and ``high[i]``."""

    def __init__(self, sample: np.ndarray, splits: int):
        self.splits, self.axes, self.cuts = splits, [], []
        low, high = np.full((1, SLOTS), -np.inf), np.full((1, SLOTS), np.inf)
        parts = [sample]
        for _ in range(splits):
            axes = np.array([np.argmax(np.ptp(part, axis=0)) if len(part) else 0 for part in parts])
            cuts = np.array([np.median(part[:, axis]) if len(part) else 0.0 for part, axis in zip(parts, axes)])
            each = np.arange(len(parts))
            low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
            high[2 * each, axes] = cuts
            low[2 * each + 1, axes] = cuts
            parts = [side for part, axis, cut in zip(parts, axes, cuts) for side in (part[part[:, axis] <= cut], part[part[:, axis] > cut])]
            self.axes.append(axes)
            self.cuts.append(cuts)
        self.low, self.high = low, high

    def home(self, points: np.ndarray) -> np.ndarray:
        cell, each = np.zeros(len(points), dtype=int), np.arange(len(points))
        for axes, cuts in zip(self.axes, self.cuts):
            cell = 2 * cell + (points[each, axes[cell]] > cuts[cell])
        return cell

    def within(self, point: np.ndarray, reach: float) -> np.ndarray:
        """Cells that may hold a point at most ``reach`` away; the slack covers rounding."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        slack = 1e-12 * (1 + np.linalg.norm(point) + reach)
        return np.flatnonzero(np.sqrt((gap**2).sum(axis=1)) <= reach + slack)


def fit_cells(shapes: DataFrame, cell_size: int) -> Cells:
    """Cells of about ``cell_size`` shapes, fitted on a sample that is bounded by the number of cells."""
    count = shapes.count()
    splits = min(max(math.ceil(math.log2(max(count, 1) / cell_size)), 0), MOST_SPLITS)
    share = min(SAMPLED_PER_CELL * 2**splits / max(count, 1), 1.0)
    sample = shapes.select("shape").sample(share, seed=1).toPandas()["shape"] if splits else pd.Series(dtype=object)
    return Cells(swings(as_matrix(sample)), splits)


def search(rows: DataFrame, groups: list[str], nearest: int) -> DataFrame:
    """For the days asked about in each group, the nearest earlier ones among the group's past days.

    Adds ``days``, ``symbols`` and ``distances``, nearest first, to the asking rows.
    """

    def look(group: pd.DataFrame) -> pd.DataFrame:
        # In this order, the first of equally near days is the earlier one, then the first symbol.
        past = group[group["past"]].sort_values(["day", "symbol"])
        asked = group[~group["past"]]
        points, days, names = as_matrix(past["shape"]), past["day"].to_numpy(), past["symbol"].to_numpy()
        wanted, dates = as_matrix(asked["shape"]), asked["day"].to_numpy()
        found = []
        for start in range(0, len(asked), 256):
            block = wanted[start : start + 256]
            square = np.zeros((len(block), len(points)))
            for slot in range(SLOTS):
                square += (block[:, slot, None] - points[None, :, slot]) ** 2
            distance = np.sqrt(square)
            distance[days[None, :] >= dates[start : start + 256, None]] = np.inf
            for row in distance:
                limit = np.partition(row, nearest - 1)[nearest - 1] if len(row) > nearest else np.inf
                near = np.flatnonzero((row <= limit) & np.isfinite(row))
                near = near[np.argsort(row[near], kind="stable")][:nearest]
                found.append((days[near], names[near], row[near]))
        columns = dict(zip(("days", "symbols", "distances"), zip(*found))) if found else {"days": [], "symbols": [], "distances": []}
        out = asked[["symbol", "day", "shape", "cell"]].reset_index(drop=True)
        return out.assign(**{name: pd.Series(list(values), dtype=object) for name, values in columns.items()})

    schema = "symbol string, day int, shape array<double>, cell int, days array<int>, symbols array<string>, distances array<double>"
    return rows.groupBy(*groups).applyInPandas(look, schema)


def similar_days(shapes: DataFrame, nearest: int = 5, cell_size: int = 4096) -> DataFrame:
    """The ``nearest`` earlier days, of any symbol, for each row of ``shapes`` (symbol, date, shape; no day twice).

    Returns symbol, date, rank from 1, match_symbol, match_date and the Euclidean distance.
    Equally near days are ranked by date, then symbol.  Days with fewer earlier ones have
    fewer rows, and those of the first date have none.

    Of many equal shapes only the first few can be matches, and those of one date share one
    search, so symbols that don't move at all cost no more than others.
    """
    same = Window.partitionBy("date", "shape")
    shapes = computed_once(shapes.select("symbol", "date", "shape", F.min("symbol").over(same).alias("asker")))
    days = shapes.select("symbol", F.unix_date("date").alias("day"), "shape", "asker")
    first = F.row_number().over(Window.partitionBy("shape").orderBy("day", "symbol"))
    past = days.withColumn("n", first).where(F.col("n") <= nearest).select("symbol", "day", "shape", F.lit(True).alias("past"))
    past = computed_once(past)
    asked = days.where("symbol = asker").select("symbol", "day", "shape", F.lit(False).alias("past"))
    cells = fit_cells(past, cell_size)

    @F.pandas_udf("int")
    def home(shape: pd.Series) -> pd.Series:
        return pd.Series(cells.home(swings(as_matrix(shape))))

    @F.pandas_udf("array<int>")
    def others(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for shape, reach, own in parts:
            points = swings(as_matrix(shape))
            near = [cells.within(*one) for one in zip(points, reach)]
            yield pd.Series([found[found != cell] for found, cell in zip(near, own)], dtype=object)

    past = past.withColumn("cell", home("shape"))
    near = search(past.unionByName(asked.withColumn("cell", home("shape"))), ["cell"], nearest)
    reach = F.when(F.size("distances") == nearest, F.element_at("distances", -1)).otherwise(F.lit(math.inf))
    near = computed_once(near.withColumn("reach", reach).withColumn("others", others("shape", "reach", "cell")))

    # A cell that many days look into is searched by several tasks, each for a share of them.
    visits = near.select("symbol", "day", "shape", F.explode("others").alias("cell"))
    tasks = F.ceil(F.count("*") / cell_size).cast("int").alias("tasks")
    # At most one row a cell.
    tasks = F.broadcast(computed_once(visits.groupBy("cell").agg(tasks)))
    share = F.pmod(F.xxhash64("symbol", "day"), F.col("tasks")).cast("int")
    visits = visits.join(tasks, "cell").select("symbol", "day", "shape", F.lit(False).alias("past"), "cell", share.alias("task"))
    looked_into = past.join(tasks, "cell").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks")
    far = search(visits.unionByName(looked_into), ["cell", "task"], nearest)

    matches = F.arrays_zip("distances", "days", "symbols").alias("matches")
    best = near.select("symbol", "day", matches).unionByName(far.select("symbol", "day", matches))
    best = best.groupBy(F.col("symbol").alias("asker"), F.date_from_unix_date("day").alias("date")).agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("matches"))), 1, nearest).alias("matches")
    )
    ranked = shapes.select("symbol", "date", "asker").join(best, ["asker", "date"]).select("symbol", "date", F.posexplode("matches").alias("place", "match"))
    return ranked.select(
        "symbol",
        "date",
        (F.col("place") + 1).alias("rank"),
        F.col("match.symbols").alias("match_symbol"),
        F.date_from_unix_date("match.days").alias("match_date"),
        F.col("match.distances").alias("distance"),
    )
