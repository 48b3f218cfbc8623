"""Versioned tables on plain files: write a new version, then publish it.

Parquet has no MERGE and a path must never be overwritten while it is read.
A table is a folder of ``v=<n>`` sub-folders; a version counts once Spark's
job commit has written its ``_SUCCESS`` marker, and readers take the highest
committed version. A failed write leaves an uncommitted folder that readers
ignore, so a new version is published only when complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """Hadoop file system and path object of a path, and the JVM they live in."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _versions(spark: SparkSession, table_path: str) -> dict[int, bool]:
    """Numbers of all version folders, and whether each is committed."""
    fs, jpath, jvm = file_system(spark, table_path)
    found = {}
    for status in fs.listStatus(jpath) if fs.exists(jpath) else []:
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            found[int(name[2:])] = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    return found


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    return sorted(number for number, committed in _versions(spark, table_path).items() if committed)


def new_version(spark: SparkSession, table_path: str) -> str:
    """Folder for the next version, after every earlier one, finished or not."""
    return f"{table_path}/v={max(_versions(spark, table_path), default=0) + 1}"


def commit_version(spark: SparkSession, version_path: str) -> None:
    """Make a version written without a marker the current one."""
    fs, jpath, jvm = file_system(spark, version_path)
    fs.create(jvm.org.apache.hadoop.fs.Path(jpath, "_SUCCESS"), True).close()


def read_current(spark: SparkSession, table_path: str, schema=None) -> DataFrame | None:
    """The highest committed version, or None (or an empty frame of ``schema``)."""
    versions = committed_versions(spark, table_path)
    if not versions:
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(f"{table_path}/v={versions[-1]}")


def publish(df: DataFrame, table_path: str, partition_by: list | None = None) -> int:
    """Write ``df`` as the next version of the table and return its number."""
    path = new_version(df.sparkSession, table_path)
    write_version(df, path, partition_by)
    commit_version(df.sparkSession, path)
    return int(path.rsplit("=", 1)[1])


def publish_lines(df: DataFrame, output_path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as JSON lines, NULL fields included, as the next version of an output; returns the rows as written."""
    path = new_version(df.sparkSession, output_path)
    writer = df.write.option("ignoreNullFields", "false")
    (writer.partitionBy(partition_by) if partition_by else writer).json(path)
    return df.sparkSession.read.schema(df.schema).json(path).select(df.columns)


def write_version(df: DataFrame, version_path: str, partition_by: list | None = None) -> None:
    """Write a version that readers ignore until ``commit_version``."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path)
