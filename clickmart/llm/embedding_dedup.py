"""Near-duplicate embeddings by sorted projection passes.

Each pass draws hyperplanes, notes on which side of each a vector lies, and
sorts the vectors of a label by these signs as one number. Similar vectors share
their first signs more often than others and end up near each other, so each
vector is compared only with the ``WINDOW`` before it. Linked pairs are united
across passes, and the links inside each united component are then counted
exactly.

How many passes a label needs is derived from the label itself. Its mean is
subtracted first, so that the signs tell apart vectors that all point roughly one
way. Then the number of vectors that really share their first signs shows how
many signs a pair must share to meet in a window. Dense runs that further signs
hardly split consist of linked vectors, which windows join in any order.

Equal vectors of a label are compared once and counted as often as they occur.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.operators.components import connected_components
from clickmart.llm.group_pairs import compare_groups
from clickmart.llm.text_arrays import mix
from clickmart.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Earlier vectors in the order of a pass that each vector is compared with.
WINDOW = 500
#: Signs that order the vectors of a pass, and how many at a time are looked at when choosing the number of passes.
SIGNS, STEP = 60, 4


def shared_sign_chance(typical: Column, threshold: float) -> Column:
    """Chance that two vectors at the threshold lie on one side of a random plane, when their label's mean has the squared length ``typical``."""
    left = (threshold - typical) / F.greatest(1 - typical, F.lit(1e-9))
    return 1 - F.acos(F.least(F.greatest(left, F.lit(-1.0)), F.lit(1.0))) / math.pi


def passes_needed(signs: Column, chance: Column, recall: float) -> Column:
    """Passes until a pair has shared its first ``signs`` in one of them with probability ``recall``."""
    met = F.pow(chance, signs)
    return F.when(met >= 1, 1).otherwise(F.greatest(F.lit(1), F.ceil(math.log(1 - recall) / F.log1p(-met)).cast("int")))


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Unit rows in double precision; all vectors must have the same length."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def sign_keys(centred: np.ndarray, number: int) -> np.ndarray:
    """The sides of the hyperplanes of a pass on which each row lies, as an integer with the first sign in front."""
    planes = np.random.default_rng((number, SIGNS)).standard_normal((centred.shape[1], SIGNS))
    return ((centred @ planes) > 0) @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))


def least_reachable(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over links."""
    least = ids
    while True:
        lower = np.minimum(least, np.where(linked, least[None, :], ids.max()).min(axis=1))
        if (lower == least).all():
            return least
        least = lower


def similar_embeddings(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                       threshold: float = 0.93, recall: float = 0.9999) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and their cosine is at least
    ``threshold``. Vectors that are null, empty, zero or hold a null or
    non-finite component link with nothing, nor do those without a label.
    Vectors of different lengths never link. ``component_id`` is the smallest
    id reachable over links; ``kept`` marks the vectors that carry that id.
    Rows with a null id are returned without links.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                             F.col(label_col).alias("label"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & sound).withColumn(
        "same", F.struct(F.xxhash64("label", "vector").alias("x"), F.xxhash64(F.lit(1), "vector", "label").alias("y")))
    speakers = usable.groupBy("same").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                          F.min("vector").alias("vector"), F.min("label").alias("label")).checkpoint()
    speakers = speakers.withColumn("group", F.xxhash64("label", F.size("vector")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(1).to_numpy()
            for group in np.unique(groups):
                total = to_matrix(batch.column(0).take(pa.array(np.flatnonzero(groups == group)))).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), group)), pa.array(np.arange(len(total))), pa.array(total)], ["group", "place", "total"])

    def centred(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Rows of one length at a time, and their unit vectors less the mean of their label; columns 0 and 1 hold vector and mean."""
        lengths = batch.column(0).value_lengths().to_numpy()
        for size in np.unique(lengths):
            part = batch.filter(pa.array(lengths == size))
            yield part, to_matrix(part.column(0)) - part.column(1).flatten().to_numpy().reshape(len(part), -1)

    def first_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, matrix in centred(batch) if len(batch) else ():
                yield pa.RecordBatch.from_arrays([part.column(2), pa.array(sign_keys(matrix, 0))], ["group", "key"])

    def order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, matrix in centred(batch) if len(batch) else ():
                passes, depth = part.column(4).to_numpy(), part.column(5).to_numpy()
                for number in range(passes.max()):
                    at = np.flatnonzero(passes > number)
                    keys = sign_keys(matrix[at], number)
                    # Half of the signs that a pair must share keep it in one unit, which one task sorts.
                    unit = mix(mix(part.column(2).to_numpy()[at].view(np.uint64) + np.uint64(number)) + (keys >> (SIGNS - depth[at] // 2)).astype(np.uint64))
                    rows = part.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([rows.column(3), rows.column(0), rows.column(2), pa.array(unit.view(np.int64)), pa.array(keys)],
                                                     ["id", "vector", "group", "unit", "key"])

    def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            for start in range(0, len(batch), WINDOW):
                fresh = pa.Table.from_batches([batch.slice(start, WINDOW)])
                rows = (pa.concat_tables([held, fresh]) if held else fresh).combine_chunks()
                ids, found = rows["id"].to_numpy(), [np.zeros((2, 0), np.int64)]
                places = np.stack((rows["unit"].to_numpy(), rows["group"].to_numpy()))
                cuts = [0, *(np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1), len(rows)]
                for low, high in zip(cuts, cuts[1:], strict=False):
                    if high - low > 1:
                        matrix = to_matrix(rows["vector"].combine_chunks().slice(low, high - low))
                        linked = matrix @ matrix.T >= threshold
                        np.fill_diagonal(linked, False)
                        near = np.flatnonzero(linked.any(axis=1))
                        if len(near):
                            found.append(np.stack((ids[low + near], least_reachable(ids[low + near], linked[np.ix_(near, near)]))))
                a, b = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                held = rows.slice(max(0, len(rows) - WINDOW))

    # A label of one window needs one pass in any order.
    large = speakers.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > WINDOW)
    sums = speakers.join(large, "group").select("vector", "group").mapInArrow(add_up, "group long, place long, total double")
    means = sums.groupBy("group", "place").agg(F.sum("total").alias("total")).join(large, "group").groupBy("group").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", (F.col("total") / F.col("n")).alias("mean")))), lambda x: x["mean"]).alias("mean")).checkpoint()
    depths = F.array(*[F.lit(depth) for depth in range(STEP, SIGNS + 1, STEP)])
    runs = (speakers.join(means, "group").select("vector", "mean", "group").mapInArrow(first_keys, "group long, key long")
            .select("group", "key", F.explode(depths).alias("depth")).groupBy("group", "depth", F.expr(f"shiftright(key, {SIGNS} - depth)").alias("prefix")).count()
            .groupBy("group", (F.col("depth") - STEP).alias("depth"), F.shiftright("prefix", STEP).alias("prefix"))
            .agg(F.sum("count").alias("n"), F.sum(F.col("count").cast("double") * F.col("count")).alias("together")))
    typical = means.select("group", F.aggregate("mean", F.lit(0.0), lambda total, x: total + x * x).alias("typical"))
    rates = typical.select("group", shared_sign_chance(F.col("typical"), threshold).alias("chance"))
    # Runs longer than a window, unless their members stay together as linked vectors do.
    mixed = (F.col("n") > WINDOW) & (F.col("together") / (F.col("n") * F.col("n")) < F.pow("chance", F.lit(STEP)))
    plans = runs.join(rates, "group").groupBy("group").agg(F.max("chance").alias("chance"), F.coalesce(F.max(F.when(mixed, F.col("depth") + STEP)), F.lit(0)).alias("depth"))
    plans = plans.select("group", "depth", passes_needed(F.col("depth"), F.col("chance"), recall).alias("passes")).join(means, "group").checkpoint()
    none = F.transform("vector", lambda x: F.lit(0.0))
    placed = speakers.join(plans, "group", "left").select(
        "vector", F.coalesce("mean", none).alias("mean"), "group", "id", F.coalesce("passes", F.lit(1)).alias("passes"), F.coalesce("depth", F.lit(0)).alias("depth"))
    ordered = placed.mapInArrow(order_keys, "id long, vector array<double>, group long, unit long, key long").repartition("unit").sortWithinPartitions("unit", "group", "key", "id")
    pairs = ordered.mapInArrow(compare_windows, "a long, b long").distinct().checkpoint()
    classes = connected_components(pairs, "a", "b")
    members = speakers.join(classes, F.col("id") == F.col("node")).select("id", "component", "copies", "vector")

    def count_links(task: pa.Table, side: np.ndarray) -> pa.RecordBatch:
        matrix = to_matrix(task["vector"].combine_chunks())
        linked = matrix @ matrix.T >= threshold
        np.fill_diagonal(linked, False)
        if side.any():
            linked &= side[:, None] != side[None, :]
        return pa.RecordBatch.from_arrays([task["id"].combine_chunks(), pa.array(linked @ task["copies"].to_numpy())], ["id", "linked"])

    # Passes name only some of the links of a component, so its members are compared with each other.
    linked = compare_groups(members, count_links, "id long, linked long").groupBy("id").agg(F.sum("linked").alias("linked"))
    spoken = speakers.join(linked, "id", "left").join(classes, F.col("id") == F.col("node"), "left").select(
        "same", F.coalesce("component", "id").alias("component_id"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = usable.select("id", "same").join(spoken, "same").select("id", "component_id", "n_links")
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"))
