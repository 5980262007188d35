"""Clusters of vectors around moving centroids, with exact whole-number arithmetic and few distances."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthly_lake.llm.staging import numbered

#: Vectors among which the pivots are chosen.
PIVOT_CHOICE = 256
#: Grid coordinates stay below this, so that squared distances fit in 64 bits.
FARTHEST = 1 << 27


def grid_points(vectors: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and their coordinates as ``floor(scale * x)``."""
    usable = vectors.is_valid().to_numpy(zero_copy_only=False)
    usable &= vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size
    parts = vectors.filter(pa.array(usable)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.floor(scale * parts.reshape(-1, size))
        right = (np.abs(scaled) < FARTHEST).all(axis=1)  # NULL parts are NaN here, and no NaN is less
    usable[usable] = right
    return usable, scaled[right].astype(np.int64)


def squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row to the same row of ``others``, or to its only one."""
    apart = points - others
    return np.einsum("ij,ij->i", apart, apart)


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of each point to each pivot."""
    return np.sqrt(np.stack([squared(points, pivot[None]) for pivot in pivots], axis=1).astype(np.float64))


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different points that lie far apart: each next one is farthest from those chosen."""
    chosen, nearest = [0], squared(points, points[:1])
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(points, points[chosen[-1]][None]))
    return points[chosen]


def nearest_centroids(
    points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the smaller number of equally near ones, and its squared distance.

    A centroid is at least as far from a point as their distances to any pivot differ. So only centroids for which
    that difference isn't above the distance already found need an exact one.
    """
    from_pivots = distances(centroids, pivots)
    least = np.stack([np.abs(to_pivots - row).max(axis=1) for row in from_pivots], axis=1)
    least = least * (1 - 1e-9) - 1e-6  # roots are rounded; a bound must never be too high
    best = least.argmin(axis=1)
    found = squared(points, centroids[best])
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((least[:, number] <= np.sqrt(found)) & (best != number))
        exact = squared(points[rows], centroid[None])
        nearer = (exact < found[rows]) | ((exact == found[rows]) & (number < best[rows]))
        best[rows[nearer]], found[rows[nearer]] = number, exact[nearer]
    return best, found


def _moved(rows: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round. Tasks add up their vectors, and Spark their sums, part by part."""
    clusters, size = centroids.shape
    kind = pa.schema([("cluster", pa.int32()), ("part", pa.int32()), ("total", pa.int64())])

    def add_up(batches):
        totals = np.zeros((clusters, size + 1), np.int64)  # the last part counts the vectors
        for batch in batches:
            points, to_pivots = _as_matrix(batch["point"], size), _as_matrix(batch["to_pivots"], len(pivots))
            best, _ = nearest_centroids(points, to_pivots, centroids, pivots)
            for number in range(clusters):
                members = points[best == number]
                totals[number] += np.append(members.sum(axis=0), len(members))
        used = np.repeat(totals[:, -1] > 0, size + 1)
        cells = np.indices(totals.shape, np.int32).reshape(2, -1)[:, used]
        yield pa.RecordBatch.from_arrays([pa.array(cells[0]), pa.array(cells[1]), pa.array(totals.reshape(-1)[used])], schema=kind)

    sums = rows.select("at.point", "at.to_pivots").mapInArrow(add_up, "cluster int, part int, total long")
    moved, totals = centroids.copy(), np.zeros((clusters, size + 1), np.int64)
    found = sums.groupBy("cluster", "part").agg(F.sum("total").alias("total")).toArrow()
    totals[found["cluster"].to_numpy(), found["part"].to_numpy()] = found["total"].to_numpy()
    filled = totals[:, -1] > 0
    moved[filled] = totals[filled, :-1] // totals[filled, -1:]
    return moved


def _as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster_vectors(
    vectors: DataFrame, carry: list[str], clusters: int = 8, rounds: int = 10, seed: str = "3", size: int = 64, scale: int = 1024, pivots: int = 16
) -> DataFrame:
    """Assign the rows of ``vectors`` (``vec_id, embedding``) to the nearest of ``clusters`` centroids.

    Vectors become points with whole-number coordinates, ``floor(scale * x)``. Those whose ``<seed>:<vec_id>`` have the
    smallest SHA-256 are the first centroids. Each round assigns all points and moves each centroid to the rounded-down
    mean of its own; a centroid without points stays. The distances of each point to fixed ``pivots`` are stored once,
    and rule out most centroids in every round without an exact distance.

    Only vectors of ``size`` parts count, none NULL, not finite, or so large that squared distances pass 64 bits (``FARTHEST / scale``);
    others are left out. Repeated rows count each time and can be several of the first centroids; a NULL ``vec_id`` counts as empty. With
    fewer vectors than ``clusters`` there are fewer centroids, and without any the result is empty.

    Returns ``row``, ``doc`` (a struct of the ``carry`` columns), ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all), ``centroid`` and ``centroid_sha256``, of
    the centroid's coordinates joined by commas.
    """
    spark = vectors.sparkSession

    @F.arrow_udf("array<long>")
    def as_point(embeddings: pa.Array) -> pa.Array:
        usable, points = grid_points(embeddings, size, scale)
        return _lists(points, usable)

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(vectors["vec_id"].cast("string"), F.lit(""))), 256)
    drawn = vectors.select(draw.alias("draw"), as_point(vectors["embedding"]).alias("point")).where("point IS NOT NULL")
    first = _as_matrix(drawn.orderBy("draw", "point").limit(max(clusters, PIVOT_CHOICE)).toArrow()["point"].combine_chunks(), size)
    centroids = first[:clusters]
    fixed = spread_out(first, pivots) if len(first) else centroids

    @F.arrow_udf("struct<point:array<long>,to_pivots:array<double>>")
    def measured(embeddings: pa.Array) -> pa.Array:
        usable, points = grid_points(embeddings, size, scale)
        away = distances(points, fixed) if len(points) else np.zeros((0, 1))
        return pa.StructArray.from_arrays([_lists(points, usable), _lists(away, usable)], ["point", "to_pivots"])

    rows = numbered(vectors, carry, "pivot-distances", at=measured(vectors["embedding"])).where("at.point IS NOT NULL")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids, fixed)

    @F.arrow_udf("struct<cluster:int,distance:long>")
    def assigned(points: pa.Array, to_pivots: pa.Array) -> pa.Array:
        if not len(points):
            return pa.array([], pa.struct([("cluster", pa.int32()), ("distance", pa.int64())]))
        best, found = nearest_centroids(_as_matrix(points, size), _as_matrix(to_pivots, len(fixed)), centroids, fixed)
        return pa.StructArray.from_arrays([pa.array(best.astype(np.int32)), pa.array(found)], ["cluster", "distance"])

    placed = rows.select("row", "doc", assigned("at.point", "at.to_pivots").alias("to")).select("row", "doc", "to.*")
    sums = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    known = [
        (n, sums[n], sum(sums.values()), c, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for n, c in enumerate(centroids.tolist())
        if n in sums
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid array<long>, centroid_sha256 string"
    return placed.join(F.broadcast(spark.createDataFrame(known, schema)), "cluster").select(
        "row", "doc", "cluster", "distance", "cluster_inertia", "inertia", "centroid", "centroid_sha256"
    )


def _lists(matrix: np.ndarray, usable: np.ndarray) -> pa.Array:
    """One list for each usable row, in order, and NULL for the others."""
    ends = np.append(0, np.cumsum(usable)) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(matrix.reshape(-1)), mask=pa.array(~usable))
