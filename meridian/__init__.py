"""Growth analytics on Spark.

Builds grain-declared session and product marts from web-shop event facts and
answers dashboard, audit and quality-gate questions over them with DataFrame
operators.  Sub-packages:

* ``sources``   -- reading the input tables, the nested export, files and sinks
* ``functions`` -- shared column expressions, reporting windows and scopes
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (marts, KPIs, pages, lenses)
* ``plans``     -- jobs that take ``(spark, data_dir, ...)`` and return a result DataFrame
* ``streaming`` -- incremental ingestion and upserting of marts
"""

__version__ = "0.1.0"
