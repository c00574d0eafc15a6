"""tablekit: shop, survey, text, rail, regression and streaming jobs as Spark DataFrame plans.

Subpackages:

* ``sources``   - readers and writers (declared-schema tables, CSV, text, partitioned exports).
* ``functions`` - Column expressions (token splitting, strict date parsing, price bands, ...).
* ``operators`` - reusable DataFrame operators (size-checked joins, top-k, skew-safe line
  numbering, shortest paths, least squares, blocked cosine top-k, ...).
* ``plans``     - end-to-end jobs, each a function of input DataFrames plus a thin
  ``*_at(spark, folder)`` wrapper that loads the tables from a folder of Parquet files.
* ``streaming`` - Structured Streaming sources and micro-batch jobs.
"""

__version__ = "0.1.0"
