"""Reproducible synthetic tables: shop sales and survey responses.

Rows come from ``spark.range``, so generation is distributed. Every field is a seeded hash of
(seed, field name, id) reduced to its range; a row's values depend only on its id and the seed,
never on how the ids are partitioned or which task produces them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.dates import offset_time
from tablekit.session import fresh_folder
from tablekit.sources.files import read_csv_typed, write_csv
from tablekit.sources.tables import load


def seeded_int(seed: int, field: str, id_col: Column, modulus: int) -> Column:
    """An integer in ``[0, modulus)`` fixed by (seed, field, id)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), id_col), F.lit(modulus)).cast("int")


def generate_sales(spark: SparkSession, first_id: int, n: int = 1000,
                   start: str = "2019-10-01 00:00:00", seed: int = 10, products: int = 20,
                   max_sold: int = 100, partitions: int | None = None) -> DataFrame:
    """``(id long, time string, product int, sold int)`` for ids ``first_id .. first_id + n - 1``.

    ``time`` is ``start`` plus ``id`` seconds as `yyyy-MM-dd HH:mm:ss`; ``product`` is in
    ``[0, products)`` and ``sold`` in ``[0, max_sold)``.
    """
    ids = spark.range(first_id, first_id + n, numPartitions=partitions)
    return ids.select(
        F.col("id"),
        offset_time(start, F.col("id")).alias("time"),
        seeded_int(seed, "product", F.col("id"), products).alias("product"),
        seeded_int(seed, "sold", F.col("id"), max_sold).alias("sold"))


def generate_responses(spark: SparkSession, seed: int, n: int = 1000,
                       partitions: int | None = None) -> DataFrame:
    """``(response_id long, age int, gender string, score int)``: age 0-89, gender M or F, score 0-4."""
    ids = spark.range(0, n, numPartitions=partitions)
    return ids.select(
        F.col("id").alias("response_id"),
        seeded_int(seed, "age", F.col("id"), 90).alias("age"),
        F.when(seeded_int(seed, "gender", F.col("id"), 2) == 0, F.lit("M"))
         .otherwise(F.lit("F")).alias("gender"),
        seeded_int(seed, "score", F.col("id"), 5).alias("score"))


def value_ranges(table: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """``(column_name, <prefix>_min, <prefix>_max)`` as text; null for a column without values."""
    ranges = [F.struct(F.lit(name).alias("column_name"),
                       F.min(name).cast("string").alias(f"{prefix}_min"),
                       F.max(name).cast("string").alias(f"{prefix}_max")).alias(name) for name in columns]
    return table.agg(*ranges).select(F.inline(F.array(*columns)))


def compare_with_generated(sales: DataFrame, responses: DataFrame, export_path: str,
                           seed: int = 10) -> DataFrame:
    """Row counts and value ranges of given tables beside those of generated ones as large.

    One row per ``table_name`` (``sales``, ``responses``) and ``column_name``. Repeated sale ids
    count once. The generated tables are written as CSV with a header under ``export_path`` and
    compared as read back from there.
    """
    spark = sales.sparkSession
    n_sales, n_responses = sales.select("id").distinct().count(), responses.count()
    pairs = [("sales", sales, n_sales, generate_sales(spark, 5000, n_sales, seed=seed),
              ["time", "product", "sold"]),
             ("responses", responses, n_responses, generate_responses(spark, seed, n_responses),
              ["age", "gender", "score"])]
    found = None
    for name, given, rows, generated, columns in pairs:
        path = f"{export_path}/{name}"
        write_csv(generated, path, header=True)
        written = read_csv_typed(spark, path, generated.schema, header=True)
        part = (value_ranges(given, columns, "given")
                .join(value_ranges(written, columns, "generated"), "column_name")
                .join(written.agg(F.count(F.lit(1)).alias("generated_rows")))
                .select(F.lit(name).alias("table_name"), "column_name",
                        F.lit(rows).cast("long").alias("given_rows"), "generated_rows",
                        "given_min", "given_max", "generated_min", "generated_max"))
        found = part if found is None else found.unionByName(part)
    return found


def compare_with_generated_at(spark: SparkSession, folder: str) -> DataFrame:
    return compare_with_generated(load(spark, folder, "shop_sales"),
                                  load(spark, folder, "survey_responses"),
                                  fresh_folder(spark, "generated"))


# DuckDB statement of the same result for tables of 5,000 rows and more, whose generated values
# reach both ends of their ranges.
COMPARE_WITH_GENERATED_SQL = """
WITH s AS (SELECT count(DISTINCT id) AS n, min(time) AS t0, max(time) AS t1, min(product) AS p0,
                  max(product) AS p1, min(sold) AS u0, max(sold) AS u1 FROM shop_sales),
r AS (SELECT count(*) AS n, min(age) AS a0, max(age) AS a1, min(gender) AS g0, max(gender) AS g1,
             min(score) AS c0, max(score) AS c1 FROM survey_responses)
SELECT 'sales' AS table_name, 'time' AS column_name, n AS given_rows, n AS generated_rows,
       t0 AS given_min, t1 AS given_max,
       strftime(TIMESTAMP '2019-10-01 00:00:00' + to_seconds(5000), '%Y-%m-%d %H:%M:%S') AS generated_min,
       strftime(TIMESTAMP '2019-10-01 00:00:00' + to_seconds(4999 + n), '%Y-%m-%d %H:%M:%S') AS generated_max
FROM s
UNION ALL SELECT 'sales', 'product', n, n, p0::VARCHAR, p1::VARCHAR, '0', '19' FROM s
UNION ALL SELECT 'sales', 'sold', n, n, u0::VARCHAR, u1::VARCHAR, '0', '99' FROM s
UNION ALL SELECT 'responses', 'age', n, n, a0::VARCHAR, a1::VARCHAR, '0', '89' FROM r
UNION ALL SELECT 'responses', 'gender', n, n, g0, g1, 'F', 'M' FROM r
UNION ALL SELECT 'responses', 'score', n, n, c0::VARCHAR, c1::VARCHAR, '0', '4' FROM r
"""
