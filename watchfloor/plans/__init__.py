"""Named queries over a landing directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that can be expressed in SQL have a matching DuckDB reference query, written against views
named after the landing tables: ``kpi_summary`` has ``KPI_SUMMARY_SQL``. The tests compare their results.

Queries that depend on rules, targets or detector settings accept them through ``policy``.

Unless a query states otherwise, duplicate rows are counted, strings are compared exactly, and null keys
form their own group. Queries that write output use a new directory under ``spark.checkpoint.dir``.
"""
