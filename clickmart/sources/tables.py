"""Input tables of a source folder.

A source folder holds one Parquet table per name (``<root>/<name>.parquet``,
a file or a folder of files). Jobs read only the columns they use; Spark
prunes the rest at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators.versions import file_system


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tables_state(spark: SparkSession, root: str, names: list[str]) -> str:
    """Text that changes when a table's files do: path, size, number of files and last change of each table."""
    parts = []
    for name in names:
        fs, path, _ = file_system(spark, table_path(root, name))
        content = fs.getContentSummary(path)
        parts.append(f"{path} {content.getLength()} {content.getFileCount()} {fs.getFileStatus(path).getModificationTime()}")
    return "; ".join(parts)


@dataclass
class RawTables:
    """The loaded raw tables and rate seeds a warehouse build starts from.

    Only the staging view of flat rates needs ``exchange_rate``.
    """

    raw_event: DataFrame
    raw_ip_location: DataFrame
    raw_product: DataFrame
    exchange_rate_monthly: DataFrame
    exchange_rate: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "RawTables":
        return cls(
            raw_event=read_table(spark, root, "raw_event"),
            raw_ip_location=read_table(spark, root, "raw_ip_location"),
            raw_product=read_table(spark, root, "raw_product"),
            exchange_rate_monthly=read_rate_seed(read_table(spark, root, "exchange_rate_monthly")),
            exchange_rate=read_table(spark, root, "exchange_rate"),
        )


def read_rate_seed(monthly: DataFrame) -> DataFrame:
    """Monthly exchange rates with their declared types, rows unchanged."""
    return monthly.select(
        F.col("currency_code").cast("string"),
        F.col("rate_month").cast("date"),
        F.col("exchange_rate_to_usd").cast("decimal(13,9)"),
    )


def read_rate_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the monthly rate seed from a CSV file with a header row."""
    from clickmart.schemas import EXCHANGE_RATE_MONTHLY

    return spark.read.schema(EXCHANGE_RATE_MONTHLY).option("header", True).option("mode", "FAILFAST").csv(path)
