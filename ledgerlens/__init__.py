"""ledgerlens: per-entity payment features on Spark.

The library turns raw card transactions and instant transfers into
serving-ready features:

* ``sources``   – reading tables, writing partitioned snapshots, key-value
  sinks and seeded synthetic tables;
* ``functions`` – column-level building blocks (slice predicates, metric
  aggregates, tax-id and phone rules, JSON text repair);
* ``operators`` – DataFrame -> DataFrame operators (rule chains, the feature
  cube, recency, pivots and nesting, cumulative merges, unions);
* ``plans``     – the end-to-end jobs built from those operators, each a
  function of ``(spark, tables_dir)`` returning a DataFrame;
* ``streaming`` – Structured Streaming versions of the incremental jobs.

Everything runs through Spark's public DataFrame API; no table data passes
through the driver.
"""

__version__ = "0.1.0"
