import pytest
from pyspark.sql import functions as F

from clickmart.operators.catalog import Catalog, replace_parts


def _broken(df):
    """The same rows, but writing them fails after the first ones."""
    return df.withColumn("x", F.when(F.col("n") > 2, F.raise_error(F.lit("stopped"))).otherwise(F.lit("x")))


def test_tables_change_only_when_switched(spark, scratch_dir):
    catalog = Catalog(spark, scratch_dir + "/c")
    assert catalog.read("t") is None
    rows = spark.createDataFrame([(1, "x", "a"), (2, "x", "b"), (3, "x", None)], "n int, x string, part string")
    entry = catalog.write("t", rows, "part", {"big": F.col("n") > 1})
    assert catalog.read("t") is None and (entry.rows, entry.failures) == (3, {"big": 2})
    catalog.switch({"t": entry, "u": catalog.write("u", rows.limit(0), "part")})
    assert sorted(r["n"] for r in catalog.read("t").collect()) == [1, 2, 3] and catalog.read("u").count() == 0
    with pytest.raises(Exception, match="stopped"):
        catalog.write("t", _broken(rows), "part")
    assert sorted(tuple(r) for r in catalog.read("t").collect()) == sorted(tuple(r) for r in rows.collect())
    changed = catalog.write("t", spark.createDataFrame([(5, "y", "b")], rows.schema), "part")
    catalog.switch({"t": replace_parts(catalog.entries()["t"], changed, {"part=a"})})
    assert sorted(r["n"] for r in catalog.read("t").collect()) == [3, 5]
    catalog.create_views("catalog_test")
    assert sorted(r["n"] for r in spark.table("catalog_test.t").collect()) == [3, 5] and spark.table("catalog_test.u").count() == 0


def test_a_second_run_cannot_switch_the_same_record(spark, scratch_dir, monkeypatch):
    catalog = Catalog(spark, scratch_dir + "/c")
    entry = catalog.write("t", spark.range(3))
    before = catalog._newest()
    catalog.switch({"t": entry})
    monkeypatch.setattr(catalog, "_newest", lambda: before)
    with pytest.raises(RuntimeError, match="another run"):
        catalog.switch({"t": entry})
