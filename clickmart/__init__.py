"""clickmart: a Spark-native warehouse for e-commerce clickstream data.

The package turns semi-structured shop events into a star schema (seven
dimensions, a sales fact and a monthly exchange-rate fact), enriches them
with IP locations and crawled product names, loads landing files in batch or
as a stream, and runs data-quality checks, profiles and sales reports on top.

Every function takes and returns DataFrames; I/O sits at the edges in
``clickmart.sources`` and ``clickmart.streaming``. The ``(spark, root)`` job
functions in ``clickmart.jobs`` read the input tables from a folder and return
one result DataFrame each.
"""

__all__ = ["jobs"]
