"""The marts of the star schema as written tables that reports and checks read.

Dimensions are written before the facts that look their keys up, rows are
stamped with their load time and source, and the marts of a run become current
together. While a mart is written, the rows that break its declared rules are
counted, so checks need not read it again for them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.catalog import Catalog, TableEntry
from clickmart.plans import dimensions as dims
from clickmart.plans import facts, quality
from clickmart.plans.warehouse import AUDIT_COLUMNS, DIMENSIONS, FACTS, RECORD_SOURCES, Star, with_audit
from clickmart.plans.sales_days import sales_days
from clickmart.sources.tables import RawTables

#: The marts that each mart reads.
LOOKED_UP = {
    "sales_days": ("fact_sales_order_detail",),
    "fact_exchange_rate": ("dim_currency",),
    "fact_sales_order_detail": ("dim_customer", "dim_product", "dim_location", "dim_device", "dim_store", "dim_currency"),
}
#: All marts, each after those it reads; ``sales_days`` summarises the sales fact for reports.
MARTS = [*DIMENSIONS, *FACTS, "sales_days"]
#: Facts partitioned by order month.
PARTITIONED = {"fact_sales_order_detail": "order_month"}


@dataclass
class Marts:
    """The marts kept in ``folder``, built from ``raw``.

    ``state`` tells one content of the raw tables from another. A mart whose
    recorded state equals it is up to date and is not built again by ``read``.
    """

    raw: RawTables
    folder: str
    state: str
    loaded_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc).replace(tzinfo=None))

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(self.raw.raw_event.sparkSession, self.folder)

    @cached_property
    def star(self) -> Star:
        return Star(self.raw)

    def build(self, *names: str) -> dict[str, TableEntry]:
        """Write the named marts anew, with the dimensions they look up if those are out of date, and make them current together."""
        current = self.catalog.entries()
        needed = set(names)
        for name in reversed(MARTS):
            if name in needed:
                needed |= {other for other in LOOKED_UP.get(name, ()) if not self._up_to_date(current.get(other))}
        written: dict[str, TableEntry] = {}
        for name in MARTS:
            if name in needed:
                held = {other: self.catalog.frame(other, written.get(other) or current[other]) for other in LOOKED_UP.get(name, ())}
                rows = with_audit(self._rows(name, held), self.loaded_at, RECORD_SOURCES[name])
                written[name] = self.catalog.write(name, rows, PARTITIONED.get(name), quality.row_rules(name), self.state)
        self.catalog.switch(written)
        return written

    def read(self, *names: str) -> list[DataFrame]:
        """Current rows of the named marts without their stamps; marts that are out of date are built first."""
        entries = self.refresh(*names)
        hidden = {*AUDIT_COLUMNS, *PARTITIONED.values()}
        return [self.catalog.frame(name, entries[name]).drop(*hidden) for name in names]

    def refresh(self, *names: str) -> dict[str, TableEntry]:
        """Entries of the named marts after building those that are out of date."""
        current = self.catalog.entries()
        late = [name for name in names if not self._up_to_date(current.get(name))]
        return {**current, **self.build(*late)} if late else current

    def _up_to_date(self, entry: TableEntry | None) -> bool:
        return entry is not None and entry.built_from == self.state

    def _rows(self, name: str, held: dict[str, DataFrame]) -> DataFrame:
        if name == "fact_exchange_rate":
            return dims.fact_exchange_rate(self.raw.exchange_rate_monthly, held["dim_currency"])
        if name == "sales_days":
            return sales_days(held["fact_sales_order_detail"])
        if name != "fact_sales_order_detail":
            return self.star.model(name)
        fact = facts.fact_sales_order_detail(
            self.star.stg_checkout_success, held["dim_customer"], held["dim_product"], held["dim_device"], held["dim_store"],
            held["dim_currency"], self.star.stg_ip_location, held["dim_location"], self.raw.exchange_rate_monthly,
        ).withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
        # Gathers each month in few tasks, and so in few files; large months are split by size.
        return fact.hint("rebalance", F.col("order_month"))
