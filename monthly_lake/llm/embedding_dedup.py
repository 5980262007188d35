"""Near-duplicate vectors of one label by cosine similarity, found with cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthly_lake.llm.staging import numbered, staged
from monthly_lake.operators.graph import connected_components

#: Vectors of one group that a task compares at a time; larger groups are split into blocks.
BLOCK_ROWS = 4096
#: Rows of the similarity matrix that are held at a time.
MATRIX_ROWS = 512
#: In buckets of up to so many rows all pairs are compared at once.
FEW_ROWS = 16
SEED = 20240607


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, keeping lengths; the number of columns is a power of two."""
    n = x.shape[1]
    step = 1
    while step < n:
        pairs = x.reshape(len(x), n // (2 * step), 2, step)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def vertex_keys(vectors: np.ndarray, tables: int, rotations: int, probes: int) -> np.ndarray:
    """Bucket keys, ``(vector, table, probe)``; probe 0 is the vector's own bucket.

    Each rotation is three rounds of random signs and a Hadamard transform; the hash is the nearest vertex of the
    cross-polytope: the largest coordinate and its sign. A table combines several rotations, and further probes
    replace one rotation's vertex by its second best, where that costs least.
    """
    rows, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((rows, width))
    padded[:, :size] = vectors
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], size=(tables, rotations, 3, width))
    keys = np.zeros((rows, tables, probes), dtype=np.int64)
    here = np.arange(rows)
    for t in range(tables):
        best = np.empty((rotations, rows), dtype=np.int64)
        second, cost = np.empty_like(best), np.empty((rotations, rows))
        for r in range(rotations):
            x = padded
            for flips in signs[t, r]:
                x = hadamard(x * flips)
            height = np.abs(x)
            best[r] = height.argmax(axis=1)
            top = height[here, best[r]].copy()
            height[here, best[r]] = -1
            second[r] = height.argmax(axis=1)
            cost[r] = top - height[here, second[r]]
            for vertex in (best[r], second[r]):
                vertex += width * (x[here, vertex] < 0)
        weights = (2 * width) ** np.arange(rotations)
        own = weights @ best
        keys[:, t, 0] = own
        order = cost.argsort(axis=0)
        for p in range(1, probes):
            r = order[p - 1]
            keys[:, t, p] = own + weights[r] * (second[r, here] - best[r, here])
    return keys


def near_groups(vectors: np.ndarray, least: float) -> np.ndarray:
    """For each vector the first one that it is linked to, directly or through others.

    The search widens from one vector at a time over those not reached yet, so a dense group costs a few passes
    and not all its pairs.
    """
    group = np.full(len(vectors), -1)
    todo = np.arange(len(vectors))
    while len(todo):
        first, frontier, todo = todo[0], todo[:1], todo[1:]
        group[first] = first
        while len(frontier) and len(todo):
            found = np.zeros(len(todo), dtype=bool)
            for i in range(0, len(frontier), MATRIX_ROWS):
                rest = np.flatnonzero(~found)
                found[rest] = (vectors[frontier[i : i + MATRIX_ROWS]] @ vectors[todo[rest]].T >= least).any(axis=0)
            frontier, todo = todo[found], todo[~found]
            group[frontier] = first
    return group


def _in_blocks(members: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``part``, ``i``, ``j``, ``block``: every two rows of a group, given by ``keys``, meet in one task.

    Small groups share a ``part``. A large group is cut into blocks by row, and each row goes to the pairs of
    blocks ``i <= j`` that hold its own, so that no task gathers more than two blocks of it.
    """
    sizes = members.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1")
    rows = members.join(sizes, keys).withColumn("blocks", F.ceil(F.col("size") / BLOCK_ROWS))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = rows.withColumn("other", other)
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    part = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(*keys), F.lit(max(1, total // BLOCK_ROWS)))).otherwise(F.xxhash64(*keys))
    return rows.select(
        "*", part.alias("part"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    ).drop("size", "blocks", "other")


def _sorted_groups(frame: pd.DataFrame, keys: list[str]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """The frame with each group's rows together, their vectors, each row's group, and the groups' sizes."""
    group = frame.groupby(keys, sort=False).ngroup().to_numpy()
    order = np.argsort(group, kind="stable")
    frame = frame.iloc[order]
    return frame, np.stack(frame["unit"].to_numpy()), group[order], np.bincount(group)


def _verified_links(members: DataFrame, least: float) -> DataFrame:
    """Links ``a, b`` between rows in one bucket with a cosine of ``least`` or more, enough to connect all that are
    linked: a large bucket gives no more links than it has rows."""

    def link(frames: pd.DataFrame) -> pd.DataFrame:
        found = []
        # A bucket is told by its label and key, and vectors of one label have one size.
        for _, frame in frames.groupby(frames["unit"].map(len)):
            frame, vectors, group, sizes = _sorted_groups(frame, ["label", "tab", "cell"])
            rows = frame["row"].to_numpy()
            few = sizes[group] <= FEW_ROWS
            for apart in range(1, FEW_ROWS):
                at = np.flatnonzero((group[apart:] == group[:-apart]) & few[apart:])
                at = at[np.einsum("ij,ij->i", vectors[at], vectors[at + apart]) >= least]
                found.append(pd.DataFrame({"a": rows[at], "b": rows[at + apart]}))
            starts = np.cumsum(sizes) - sizes
            for k in np.flatnonzero(sizes > FEW_ROWS):
                own = slice(starts[k], starts[k] + sizes[k])
                first = near_groups(vectors[own], least)
                joined = first != np.arange(sizes[k])
                found.append(pd.DataFrame({"a": rows[own][first[joined]], "b": rows[own][joined]}))
        return pd.concat(found)

    return _in_blocks(members, ["label", "tab", "cell"]).groupBy("part", "i", "j").applyInPandas(link, "a long, b long")


def _link_counts(members: DataFrame, least: float) -> DataFrame:
    """``row, n``: how many others of its component a row is linked to, all pairs compared block by block."""

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in frame.groupby("component", sort=False):
            vectors, block = np.stack(group["unit"].to_numpy()), group["block"].to_numpy()
            across = group["i"].iloc[0] != group["j"].iloc[0]
            n = np.zeros(len(group), dtype=np.int64)
            for start in range(0, len(group), MATRIX_ROWS):
                rows = slice(start, start + MATRIX_ROWS)
                near = vectors[rows] @ vectors.T >= least
                if across:
                    near &= block[rows, None] != block[None, :]
                else:
                    near[np.arange(near.shape[0]), np.arange(start, start + near.shape[0])] = False
                n[rows] = near.sum(axis=1)
            found.append(pd.DataFrame({"row": group["row"].to_numpy(), "n": n}))
        return pd.concat(found)

    counts = _in_blocks(members, ["component"]).groupBy("part", "i", "j").applyInPandas(count, "row long, n long")
    return counts.groupBy("row").agg(F.sum("n").alias("n_links"))


def unit_vector(vector: np.ndarray) -> np.ndarray | None:
    """The vector divided by its length in double precision; None if it is empty, zero or not finite in every part."""
    vector = vector.astype(np.float64)
    largest = np.abs(vector).max(initial=0.0)
    if not 0 < largest < np.inf:
        return None
    vector = vector / largest
    return vector / np.sqrt(vector @ vector)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _units(vectors: pa.Array) -> pa.Array:
    # A NULL part becomes NaN here.
    units = (unit_vector(v.values.to_numpy(zero_copy_only=False)) if v.is_valid else None for v in vectors)
    return pa.array(units, pa.list_(pa.float64()))


def find_near_vectors(
    vectors: DataFrame, carry: list[str], least: float = 0.93, tables: int = 6, rotations: int = 2, probes: int = 3
) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id, embedding, label``) of equal label at a cosine of ``least`` or more.

    Vectors that share a bucket in any of the ``tables`` are compared; only true links connect them. Within each
    component found so, all pairs are then compared exactly, in blocks, to count each row's links. ``probes``,
    at most ``rotations + 1``, sets in how many buckets of a table a vector is looked for.

    Rows with a NULL label, or a vector that is NULL, empty, zero or not finite in every part, link with nothing.
    Vectors of different sizes never link. Equal vectors and repeated rows do. An empty table gives an empty result.

    Returns ``row``, ``doc`` (a struct of the ``carry`` columns), ``n_links``, ``component_id`` (the component's
    smallest ``vec_id``) and ``kept``, true for one row of each component: that with the smallest id.
    """
    if not 1 <= probes <= rotations + 1:
        raise ValueError("probes must lie between 1 and rotations + 1")
    rows = numbered(
        vectors, carry, "vectors", vec_id=vectors["vec_id"], label=vectors["label"], unit=_units(vectors["embedding"].cast("array<double>"))
    )
    usable = rows.where("label IS NOT NULL AND unit IS NOT NULL").select(
        "row", F.concat_ws(" ", F.size("unit"), "label").alias("label"), "unit"
    )

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, same in frame.groupby(frame["unit"].map(len)):
                keys = vertex_keys(np.stack(same["unit"].to_numpy()), tables, rotations, probes)
                n = len(same)
                yield pd.DataFrame({
                    "row": np.repeat(same["row"].to_numpy(), tables * probes),
                    "tab": np.tile(np.repeat(np.arange(tables, dtype=np.int32), probes), n),
                    "cell": keys.reshape(-1),
                })

    buckets = staged(usable.select("row", "unit").mapInPandas(hashed, "row long, tab int, cell long"), "vector-buckets")
    members = buckets.join(usable.select("row", "label", "unit"), "row")
    links = _verified_links(members, least)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "row")
    counts = staged(_link_counts(groups.join(usable.select("row", "unit"), "row"), least), "link-counts")

    judged = rows.join(groups, "row", "left").join(counts, "row", "left")
    judged = judged.withColumn("component", F.coalesce("component", "row"))
    order = F.struct(F.col("vec_id").isNull().alias("no_id"), "vec_id", "row")
    firsts = judged.groupBy("component").agg(F.min(order).alias("first"))
    return judged.join(firsts, "component").select(
        "row",
        "doc",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.col("first.vec_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )
