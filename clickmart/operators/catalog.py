"""Tables whose content is named by a catalogue record that is switched in one step.

A catalogue is a folder. Data goes to ``<table>/write=<id>/`` folders that are
never changed once written, and a record under ``_records/`` says which of them
make up each table; a partitioned table lists one per partition, so a run can
replace some of them. Readers follow the newest record. Writing data changes
nothing for them; ``switch`` adds the next record, which brings in all tables
named in it together. A run that fails before that leaves every table as it was.

One run at a time should switch a catalogue on file systems where renaming
replaces an existing file. Folders of earlier records are kept.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.operators.versions import file_system

_DIGITS = 12


@dataclass(frozen=True)
class TableEntry:
    """Content of a table: its schema, the run that wrote each partition (``""``: the whole table) and what was counted while writing."""

    schema: str
    parts: dict[str, str]
    rows: int = 0
    #: Rows that break each of the rules the table was written with.
    failures: dict[str, int] = field(default_factory=dict)
    #: State of the inputs that the table was built from.
    built_from: str = ""


class Catalog:
    """The tables of one catalogue folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def entries(self) -> dict[str, TableEntry]:
        """All tables as the newest record names them."""
        return self._newest()[1]

    def read(self, name: str) -> DataFrame | None:
        """Current content of a table, or None if it was never switched in."""
        entry = self.entries().get(name)
        return self.frame(name, entry) if entry else None

    def frame(self, name: str, entry: TableEntry) -> DataFrame:
        """Content of a table as ``entry`` names it, also before it is switched in."""
        schema = StructType.fromJson(json.loads(entry.schema))
        if not entry.parts:
            return self.spark.createDataFrame([], schema)
        base = f"{self.folder}/{name}"
        paths = [f"{base}/{run}/{part}".rstrip("/") for part, run in sorted(entry.parts.items())]
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(schema.names)

    def write(self, name: str, df: DataFrame, partition_by: str | None = None, rules: dict[str, Column] | None = None, built_from: str = "") -> TableEntry:
        """Write rows to a folder of their own and return the entry for them; rows that meet a rule's condition are counted on the way."""
        run, seen = f"write=w{uuid4().hex}", Observation()
        rules = rules or {}
        counts = [F.count(F.lit(1)).alias("rows"), *[F.count_if(condition).alias(f"rule{i}") for i, condition in enumerate(rules.values())]]
        writer = df.observe(seen, *counts).write
        target = f"{self.folder}/{name}/{run}"
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(target)
        found = seen.get
        parts = [""]
        if partition_by:
            fs, path, _ = file_system(self.spark, target)
            parts = [x.getPath().getName() for x in fs.listStatus(path) if x.isDirectory()]
        return TableEntry(df.schema.json(), dict.fromkeys(parts, run), found["rows"], {rule: found[f"rule{i}"] for i, rule in enumerate(rules)}, built_from)

    def switch(self, entries: dict[str, TableEntry]) -> None:
        """Make the given entries current, all at once; other tables stay."""
        number, current = self._newest()
        fs, folder, jvm = file_system(self.spark, f"{self.folder}/_records")
        fs.mkdirs(folder)
        draft, target = (jvm.org.apache.hadoop.fs.Path(folder, name) for name in (f"draft-{uuid4().hex}", f"{number + 1:0{_DIGITS}d}.json"))
        stream = fs.create(draft, False)
        stream.write(json.dumps({name: asdict(entry) for name, entry in {**current, **entries}.items()}).encode())
        stream.close()
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another run switched {self.folder} at the same time")

    def create_views(self, database: str) -> None:
        """Make every table queryable as ``database.table`` over its current folders; each view is replaced in one step."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name, entry in self.entries().items():
            schema = StructType.fromJson(json.loads(entry.schema))
            columns = ", ".join(f"`{c}`" for c in schema.names)
            runs: dict[str, list[str]] = {}
            for part, run in entry.parts.items():
                runs.setdefault(run, []).append(part)
            selects = []
            for run, parts in sorted(runs.items()):
                held = " OR ".join(map(_holds, sorted(filter(None, parts))))
                selects.append(f"SELECT {columns} FROM parquet.`{self.folder}/{name}/{run}`" + (f" WHERE {held}" if held else ""))
            empty = "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema) + " WHERE false"
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {' UNION ALL '.join(selects) or empty}")

    def _newest(self) -> tuple[int, dict[str, TableEntry]]:
        fs, folder, jvm = file_system(self.spark, f"{self.folder}/_records")
        names = [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = [int(name[:_DIGITS]) for name in names if name[:_DIGITS].isdigit()]
        if not numbers:
            return 0, {}
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, f"{max(numbers):0{_DIGITS}d}.json"))
        try:
            record = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return max(numbers), {name: TableEntry(**entry) for name, entry in record.items()}


def _holds(part: str) -> str:
    """SQL condition for the rows of a partition folder ``column=value``."""
    column, _, value = part.partition("=")
    return f"`{column}` IS NULL" if value == "__HIVE_DEFAULT_PARTITION__" else f"`{column}` = '{value}'"


def replace_parts(old: TableEntry | None, new: TableEntry, dropped: set[str] = frozenset()) -> TableEntry:
    """``old`` with the partitions of ``new`` in place of its own, and without the ``dropped`` ones."""
    kept = {part: run for part, run in (old.parts if old else {}).items() if part not in dropped}
    return replace(new, parts={**kept, **new.parts})
