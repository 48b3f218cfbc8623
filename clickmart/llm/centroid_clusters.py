"""K-means over integer vectors of 64 components, exact on any number of tasks.

Components are scaled and rounded down to integers, and each bit plane of a
vector's 64 integers is packed into one unsigned 64-bit number. The dot product
of two vectors is then a weighted sum of the bits that their planes share, which
a population count of their AND gives without rounding. Each round sends the
centroids to the tasks and brings back one sum per cluster and task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPONENTS = 64
#: Scaled components stay below this size, so that every squared distance fits 63 bits.
LARGEST = 1 << 27


def to_planes(rows: np.ndarray) -> np.ndarray:
    """Bit planes of rows of 64 integers in two's complement, lowest bit first, as many as the largest of them needs."""
    width = 1 + max(int(rows.max()).bit_length(), int(~rows.min()).bit_length())
    planes = [np.packbits(((rows >> bit) & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64) for bit in range(width)]
    return np.concatenate(planes, axis=1)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integers whose bit planes are given."""
    weights = plane_weights(planes.shape[1])
    rows = np.zeros((len(planes), COMPONENTS), np.int64)
    for bit, weight in enumerate(weights):
        rows += weight * np.unpackbits(np.ascontiguousarray(planes[:, bit:bit + 1]).view(np.uint8), axis=1, bitorder="little")
    return rows


def plane_weights(width: int) -> np.ndarray:
    weights = 1 << np.arange(width, dtype=np.int64)
    weights[-1] *= -1
    return weights


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``left`` with all rows of ``right``, both given as bit planes."""
    total = np.zeros((len(left), len(right)), np.int64)
    for a, plane in zip(plane_weights(left.shape[1]), left.T, strict=True):
        for b, other in zip(plane_weights(right.shape[1]), right.T, strict=True):
            total += a * b * np.bitwise_count(plane[:, None] & other[None, :])
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row and the squared distance to it; the smaller number wins ties."""
    rows = from_planes(planes)
    distances = (rows * rows).sum(axis=1)[:, None] - 2 * dot_products(planes, to_planes(centroids)) + (centroids * centroids).sum(axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster]


def _by_width(planes: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and bit planes of the rows of a binary column, together for rows with equally many planes."""
    sizes = pc.binary_length(planes).to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, np.frombuffer(b"".join(planes.take(pa.array(at)).to_pylist()), np.uint64).reshape(len(at), -1)


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 40, rounds: int = 5,
                    scale: int = 256, seed: int = 2) -> DataFrame:
    """One row per usable vector: its id, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid``.

    A vector is usable if it has 64 components, all present, finite and below
    ``LARGEST / scale`` in size; others give no row. Each component ``x`` counts
    as ``floor(scale * x)``. The first centroids are the vectors whose SHA-256
    of ``<seed>:<id>`` is smallest; vectors without an id come last there, and
    equal ids are told apart by their vectors. A table with fewer vectors than
    ``clusters`` gives fewer clusters, an empty one no rows. Each round assigns
    the vectors to their nearest centroid (ties: the smaller number) and moves
    every centroid to the floor of its vectors' mean; a centroid without vectors
    stays. ``distance`` is the squared distance after a last assignment,
    ``cluster_inertia`` and ``inertia`` are its sums over the cluster and over
    all vectors, null beyond 63 bits. Repeated rows count as often as they occur.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    value = F.col(vector_col).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < LARGEST / scale))
    usable = vectors.where((F.size(value) == COMPONENTS) & sound).select(F.col(id_col).cast("bigint").alias("id"), value.alias("vector"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = np.floor(scale * batch.column(1).flatten().to_numpy().reshape(-1, COMPONENTS)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in to_planes(rows)], pa.binary())], ["id", "planes"])

    packed = usable.mapInArrow(pack, "id long, planes binary").checkpoint()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(clusters).collect()
    if not first:
        return packed.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), *[F.lit(0).cast("bigint").alias(c) for c in (
            "distance", "cluster_inertia", "inertia")], F.array().cast("array<bigint>").alias("centroid"))
    centroids = np.concatenate([from_planes(np.frombuffer(row["planes"], np.uint64)[None, :]) for row in first])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((len(centroids), COMPONENTS), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, planes in _by_width(batch.column(0)):
                cluster, _ = nearest(planes, centroids)
                np.add.at(sums, cluster, from_planes(planes))
                members += np.bincount(cluster, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids)), pa.int32()), pa.array(members), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "members", "sums"])

    totals = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(COMPONENTS)]
    for _ in range(rounds):
        found = packed.select("planes").mapInArrow(add_up, "cluster int, members long, sums array<long>").groupBy("cluster").agg(F.sum("members").alias("members"), *totals)
        moved = centroids.copy()
        for row in found.where("members > 0").collect():
            moved[row["cluster"]] = [row[f"s{i}"] // row["members"] for i in range(COMPONENTS)]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, planes in _by_width(batch.column(1)):
                cluster, distance = nearest(planes, centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = packed.mapInArrow(assign, "id long, cluster int, distance long").checkpoint()
    totals = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own"))
    inertia = {row["cluster"]: int(row["own"]) for row in totals.collect()}
    summary = spark.createDataFrame([(number, str(own), str(sum(inertia.values())), centroids[number].tolist()) for number, own in inertia.items()],
                                    "cluster int, own string, whole string, centroid array<long>")
    # One row per cluster, so its size is set by ``clusters``.
    return assigned.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", F.col("own").try_cast("bigint").alias("cluster_inertia"),
        F.col("whole").try_cast("bigint").alias("inertia"), "centroid")

