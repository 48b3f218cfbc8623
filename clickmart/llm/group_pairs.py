"""Compare all members of a group with each other, in blocks, so that no task holds a whole large group."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Members per block.
BLOCK = 200
_TASK = ("component", "a", "b")


def compare_groups(members: DataFrame, compare: Callable[[pa.Table, np.ndarray], pa.RecordBatch], schema: str, block: int = BLOCK) -> DataFrame:
    """Apply ``compare`` to every unordered pair of blocks of each group, each block with itself included.

    ``members`` has ``id``, ``component`` and further columns. ``compare`` gets
    the members of up to two blocks and an array that tells the blocks apart:
    it must relate members of different blocks only, or all members if there is
    one block. Groups of up to ``block`` members are one block.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({
        "a": F.least("block", "other"), "b": F.greatest("block", "other"), "side": (F.col("block") > F.col("other")).cast("int")})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def result() -> pa.RecordBatch:
            task = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            return compare(task, task["side"].to_numpy())

        for batch in batches:
            if not len(batch):
                continue
            if held and any(held[-1].column(c)[-1] != batch.column(c)[0] for c in _TASK):
                yield result()
            keys = np.stack([batch.column(c).to_numpy() for c in _TASK])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(batch)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                held.append(batch.slice(start, end - start))
                if end < len(batch):
                    yield result()
        if held:
            yield result()

    return paired.drop("blocks", "block", "other").repartition(*_TASK).sortWithinPartitions(*_TASK, "id").mapInArrow(run, schema)
