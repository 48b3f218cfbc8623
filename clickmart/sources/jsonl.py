"""Strict JSON-lines reading and writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines against ``schema``; blank lines are skipped and a malformed line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_jsonl(df: DataFrame, path: str, gzip: bool = False, keep_nulls: bool = False) -> None:
    """Write JSON lines, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if gzip:
        writer = writer.option("compression", "gzip")
    if keep_nulls:
        writer = writer.option("ignoreNullFields", "false")
    writer.json(path)


def rename_part_suffix(spark: SparkSession, folder: str, old: str = ".json.gz", new: str = ".jsonl.gz") -> int:
    """Rename the part files a write just produced in ``folder`` from ``old`` to ``new`` suffix.

    Spark's JSON writer names compressed files ``.json.gz``; landing files are
    routed by the ``.jsonl.gz`` suffix. Only files directly in ``folder`` that
    end with ``old`` are renamed. Returns the number of files renamed.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    renamed = 0
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and name.startswith("part-") and name.endswith(old):
            target = jvm.org.apache.hadoop.fs.Path(path, name[: -len(old)] + new)
            if fs.rename(status.getPath(), target):
                renamed += 1
    return renamed
