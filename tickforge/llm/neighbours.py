"""Nearest vectors by inner product, from low-dimensional stable projections in kd-trees.

One more component gives all vectors the same length, so the largest inner product is the
smallest distance.  Sums of components with normal random weights are stable: a projected
squared distance is the true one times a chi-square variable.  A search therefore takes up
neighbours in the order of their projected distance and verifies them by their true inner
product, until the next projected distance would be improbably long for a vector nearer
than those found.

Vectors lie in unit files in the shared folder, each with a kd-tree over the projections of
its part of the space.  A task walks through the units with a block of queries, leaf by
leaf, and skips the units and leaves that the test rules out.  The splits between units are
fitted on a bounded sample; every vector is indexed.
"""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm import text as tx
from tickforge.llm.files import open_store, shared_folder, stored

#: Components of a projection; an even number has a chi-square distribution in closed form.
PROJECTED = 8
#: How sure the test is that a vector nearer than those found would have been met by now.
CONFIDENCE = 0.98
#: Bytes of vectors in a unit file, and vectors in a leaf of its tree.
UNIT_BYTES, LEAF_ROWS = 24 << 20, 256
#: Vectors that the splits between units are fitted on, about.
SAMPLE_ROWS = 20_000
#: Queries that a task searches for at a time.
QUERY_ROWS = 4096


def chi_square_bound(confidence: float, freedom: int = PROJECTED) -> float:
    """The value below which a chi-square variable with an even number of degrees of freedom stays."""

    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < confidence else (low, middle)
    return high


class Space:
    """The projection of vectors of up to ``width`` components, none longer than ``longest``."""

    def __init__(self, width: int, longest: float, seed: int = 11):
        self.width, self.longest = width, longest
        self.weights = np.random.default_rng(seed).standard_normal((width + 1, PROJECTED))

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """One row for each vector; shorter ones are filled up with zeros."""
        sizes = vectors.value_lengths().to_numpy()
        found = np.zeros((len(vectors), self.width))
        found[np.repeat(np.arange(len(vectors)), sizes), tx.ragged(np.zeros(len(sizes), np.int64), sizes)] = vectors.flatten().to_numpy()
        return found

    def project(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return vectors @ self.weights[:-1] + rest[:, None] * self.weights[-1]

    def project_queries(self, queries: np.ndarray) -> np.ndarray:
        """Queries are brought to the common length; that changes no ranking."""
        return queries @ self.weights[:-1] * (self.longest / np.linalg.norm(queries, axis=1))[:, None]


def halves(points: np.ndarray) -> tuple[int, float]:
    """The dimension in which ``points`` spread most, and their middle there."""
    axis = int(np.argmax(points.max(axis=0) - points.min(axis=0)))
    return axis, float(np.median(points[:, axis]))


def fit_splits(points: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """The splits of a kd-tree with 2**depth leaves; node i has the children 2i+1 and 2i+2."""
    splits, parts = [], [points]
    for _ in range(depth):
        following = []
        for part in parts:
            axis, middle = halves(part) if len(part) else (0, 0.0)
            splits.append((axis, middle))
            following += [part[part[:, axis] < middle], part[part[:, axis] >= middle]]
        parts = following
    return splits


def leaf_of(points: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
    """The leaf of each point, counted from 0."""
    node = np.zeros(len(points), dtype=np.int64)
    if splits:
        axes, middles = np.array([a for a, _ in splits]), np.array([m for _, m in splits])
        for _ in range((len(splits) + 1).bit_length() - 1):
            node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] >= middles[node])
    return node - len(splits)


# ---- units ----------------------------------------------------------------------


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The squared distance from every point to every box."""
    total = np.zeros((len(points), len(low)))
    for k in range(points.shape[1]):
        x = points[:, k, None]
        total += np.maximum(np.maximum(low[:, k] - x, x - high[:, k]), 0) ** 2
    return total


def write_unit(path: str, space: Space, vectors: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write vectors in the order of a kd-tree's leaves; returns the box around their projections.

    Vector i has the ids up to ``ends[i]``.
    """
    points = space.project(vectors)
    depth = max(0, math.ceil(math.log2(len(vectors) / LEAF_ROWS)))
    leaf = leaf_of(points, fit_splits(points, depth))
    order = np.argsort(leaf, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(leaf[order]) > 0]))
    low, high = (f.reduceat(points[order], starts) for f in (np.minimum, np.maximum))
    counts = np.diff(ends, prepend=0)[order]
    out = io.BytesIO()
    np.savez(
        out, vectors=vectors[order], ids=ids[tx.ragged((ends - np.diff(ends, prepend=0))[order], counts)], counts=counts,
        starts=np.append(starts, len(vectors)), low=low, high=high,
    )
    store, inner = open_store(path)
    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(inner) as file:
        file.write(out.getvalue())
    return low.min(axis=0), high.max(axis=0)


class Unit:
    def __init__(self, path: str, longest: float):
        store, inner = open_store(path)
        with store.open_input_stream(inner) as file:
            parts = np.load(io.BytesIO(file.read()))
        self.vectors, self.ids, self.counts, self.starts, self.low, self.high = (
            parts[x] for x in ("vectors", "ids", "counts", "starts", "low", "high")
        )
        self.first_id = np.cumsum(self.counts) - self.counts
        self.rough = (self.vectors / longest).astype(np.float32)


# ---- search ---------------------------------------------------------------------


class Search:
    """The ``k`` best rows so far for each of a block of queries."""

    def __init__(self, space: Space, queries: np.ndarray, k: int, confidence: float):
        self.space, self.queries, self.k = space, queries, k
        self.points, self.norms = space.project_queries(queries), np.linalg.norm(queries, axis=1)
        self.rough = (queries / self.norms[:, None]).astype(np.float32)
        # Rounding of single-precision products, which only rule vectors out.
        self.slack = 4e-7 * (space.width + 4)
        self.bound = chi_square_bound(confidence)
        self.owner, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.least = np.full(len(queries), -np.inf)

    def reach(self) -> np.ndarray:
        """The squared projected distance at which each query's search ends."""
        return self.bound * 2 * self.space.longest * np.maximum(self.space.longest - self.least / self.norms, 0)

    def add(self, owner: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        owner, score, ids = (np.concatenate(x) for x in ((self.owner, owner), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, owner))
        owner = owner[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = order[rank < self.k]
        self.owner, self.score, self.id = owner[rank < self.k], score[kept], ids[kept]
        last = rank == self.k - 1
        self.least[owner[last]] = score[order[last]]

    def visit(self, unit: Unit) -> None:
        """Verify the vectors of a unit, nearest leaf first, until the test ends each query's search."""
        gaps = box_distances(self.points, unit.low, unit.high)
        order = np.argsort(gaps, axis=1)
        done, step = 0, 1
        while done < order.shape[1]:
            leaves = order[:, done : done + step]
            query, which = np.nonzero(np.take_along_axis(gaps, leaves, 1) <= self.reach()[:, None])
            if not len(query):
                break
            leaf = leaves[query, which]
            by_leaf = np.argsort(leaf, kind="stable")
            cuts = np.searchsorted(leaf[by_leaf], np.arange(len(unit.low) + 1))
            found = [self._verify(unit, k, query[by_leaf[a:b]]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            self.add(*(np.concatenate(x) for x in zip(*found)))
            done, step = done + step, step * 2

    def _verify(self, unit: Unit, leaf: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        start, stop = unit.starts[leaf], unit.starts[leaf + 1]
        products = self.rough[query] @ unit.rough[start:stop].T
        least = self.least[query] / self.norms[query] / self.space.longest
        if stop - start > self.k and np.isinf(least).any():
            least = np.maximum(least, np.partition(products, -self.k, axis=1)[:, -self.k] - self.slack)
        which, row = np.nonzero(products >= (least - self.slack)[:, None])
        query, row = query[which], row + start
        score = np.einsum("ij,ij->i", self.queries[query], unit.vectors[row])
        counts = unit.counts[row]
        return np.repeat(query, counts), np.repeat(score, counts), unit.ids[tx.ragged(unit.first_id[row], counts)]


# ---- tables ---------------------------------------------------------------------


def usable(vector: Column) -> Column:
    """Vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    spark: SparkSession, rows: DataFrame, id: str, vector: str, is_query: Column, k: int = 20,
    confidence: float = CONFIDENCE, unit_bytes: int = UNIT_BYTES,
) -> DataFrame:
    """For each row that ``is_query``, the ``k`` other rows with the largest inner products found.

    Returns query_id, rank (from 1), vec_id and score, in double precision; ties go to the
    smaller id, and a row is told from others by its id.  Vectors that are null, zero or hold
    null or non-finite components take no part, nor do rows without id; missing components of
    shorter vectors count as zero.  Of equal vectors only the k + 1 smallest ids are indexed,
    which are all that a result can hold.  Other columns are ignored.
    """
    folder = shared_folder(spark, "neighbours")
    good = rows.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    good = good.where(F.col("id").isNotNull() & usable(F.col("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n, n_queries, width, longest = good.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector")), F.max(length)).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not n_queries:
        return spark.createDataFrame([], result)
    space, unit_rows = Space(width, longest * (1 + 1e-12)), max(1, unit_bytes // (8 * width))

    depth, splits = math.ceil(math.log2(max(1, n / unit_rows))), []
    if depth:
        share = min(1.0, SAMPLE_ROWS / n)
        drawn = good.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").toArrow()
        splits = fit_splits(space.project(space.matrix(drawn.column("vector").combine_chunks())), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = leaf_of(space.project(space.matrix(batch.column("vector"))), splits)
            yield pa.RecordBatch.from_arrays([pa.array(part), *batch.columns], names=["part", *batch.schema.names])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def written() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            ids = table.column("ids").combine_chunks()
            path = f"{folder}/units/{uuid.uuid4().hex}.npz"
            box = write_unit(path, space, space.matrix(table.column("vector").combine_chunks()), ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().to_numpy()))
            return pa.RecordBatch.from_pydict({"path": [path], "low": [box[0].tolist()], "high": [box[1].tolist()]})

        for batch in batches:
            part = batch.column("part").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for a, b in zip(cuts, cuts[1:]):
                for c in range(a, b, unit_rows):
                    piece = batch.slice(c, min(unit_rows, b - c))
                    if held and (held[-1].column("part")[0] != piece.column("part")[0] or sum(map(len, held)) + len(piece) > unit_rows):
                        yield written()
                    if len(piece):
                        held.append(piece)
        if held:
            yield written()

    ranked = good.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("copy") <= k + 1)
    distinct = ranked.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    placed = distinct.select("vector", "ids").mapInArrow(place, "part long, vector array<double>, ids array<long>")
    units = placed.repartition("part").sortWithinPartitions("part").mapInArrow(write, "path string, low array<double>, high array<double>")
    # One short row for each unit.
    units = stored(units, folder, "list").toPandas()
    low, high = np.array(units["low"].tolist()), np.array(units["high"].tolist())
    paths = units["path"].tolist()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_ROWS):
                part = batch.slice(start, QUERY_ROWS)
                own = part.column("id").to_numpy()
                found = Search(space, space.matrix(part.column("vector")), k + 1, confidence)
                gaps = box_distances(found.points, low, high)
                for u in np.argsort(gaps.mean(axis=0)).tolist():
                    if (gaps[:, u] <= found.reach()).any():
                        found.visit(Unit(paths[u], space.longest))
                other = found.id != own[found.owner]
                owner = found.owner[other]
                rank = np.arange(len(owner)) - np.searchsorted(owner, owner) + 1
                kept = rank <= k
                yield pa.RecordBatch.from_pydict(
                    {
                        "query_id": own[owner[kept]], "rank": pa.array(rank[kept], pa.int32()),
                        "vec_id": found.id[other][kept], "score": found.score[other][kept],
                    }
                )

    queries = good.where("asks").select("id", "vector").mapInArrow(place, "part long, id long, vector array<double>")
    tasks = max(spark.sparkContext.defaultParallelism, -(-n_queries // QUERY_ROWS))
    # Neighbouring queries meet in one task, so it can skip more units.
    return queries.repartitionByRange(tasks, "part", "id").drop("part").mapInArrow(search, result)
