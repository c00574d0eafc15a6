"""Rice-cake shop sales: validation, monthly units, steady sellers and catalog value.

``shop_sales`` is a till log: ``id`` identifies a record and repeated ids are copies of it,
``time`` is text that is only trusted when it is exactly ``yyyy-MM-dd HH:mm:ss``, and ``sold``
may be negative (a return). ``products`` is the catalog as exported: ids and prices are text.

Plan shape used throughout: copies are removed by one hash aggregate whose key includes the
id (``records_by_id`` groups by id with fixed-width ``max`` buffers; ``distinct_records`` drops
duplicate rows of the needed columns). Ids are unique per record, so that shuffle spreads
evenly even when one product holds a large share of sales, and copies inside a task collapse
before it. The time text is parsed once per row, before the shuffle. Every per-product
aggregate combines partial sums before its own shuffle, and the catalog, a small dimension, is
broadcast by Spark when its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import schemas
from tablekit.functions.dates import parse_datetime
from tablekit.functions.numbers import text_to_double, text_to_long
from tablekit.operators.relational import running_max_before, top_k
from tablekit.session import fresh_folder
from tablekit.sources.files import read_csv_typed, read_csv_untyped, write_csv
from tablekit.sources.tables import load


# ---------------------------------------------------------------- building blocks

def distinct_records(sales: DataFrame, *cols) -> DataFrame:
    """One row per sale ``id``, keeping ``cols`` (all columns when none are given; include ``id``).

    Rows sharing an id are exact copies, so removing duplicate rows leaves one per id. This
    plans as a hash aggregate with map-side combining (copies within a task collapse before the
    shuffle), and narrowing to the needed columns first keeps the shuffle small;
    ``dropDuplicates(["id"])`` would keep ``first()`` of the text columns, which forces a
    sort-based aggregate over the whole table.
    """
    return (sales.select(*cols) if cols else sales).distinct()


def month_number(ts_col) -> F.Column:
    """Months since year 0 (year * 12 + month - 1) of a timestamp; null stays null."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.year(ts) * 12 + F.month(ts) - 1


def month_text_of(number_col) -> F.Column:
    """`yyyy-MM` of a ``month_number``."""
    n = F.col(number_col) if isinstance(number_col, str) else number_col
    return F.format_string("%04d-%02d", F.floor(n / 12).cast("int"), (F.pmod(n, F.lit(12)) + 1).cast("int"))


def records_by_id(sales: DataFrame) -> DataFrame:
    """One row per id: ``(id, product, sold, month_no)``; ``month_no`` is null for invalid times.

    Copies share every value, so ``max`` keeps the record's own values. All buffers are
    fixed-width, so this is a hash aggregate with map-side combining, shuffled on the id alone;
    the time is parsed once per row before it, and filters on ``month_no`` stay above it.
    """
    dated = sales.select("id", "product", "sold", month_number(parse_datetime("time")).alias("month_no"))
    return dated.groupBy("id").agg(F.max("product").alias("product"), F.max("sold").alias("sold"),
                                   F.max("month_no").alias("month_no"))


def with_month(sales: DataFrame) -> DataFrame:
    """Add ``sold_at`` (parsed time or null) and ``month`` (`yyyy-MM`, null when time is invalid)."""
    sold_at = parse_datetime("time")
    return sales.withColumn("sold_at", sold_at).withColumn(
        "month", F.when(F.col("sold_at").isNotNull(), F.substring("time", 1, 7)))


def catalog(products: DataFrame) -> DataFrame:
    """Catalog rows with a readable id: ``(product long, item, unit_price double)``.

    Ids are trimmed and read as integers (``007`` is 7); prices are trimmed and read as decimals,
    null when unreadable (``1,900``, empty). An id listed twice stays twice.
    """
    return (products
            .select(text_to_long("id").alias("product"), "item",
                    text_to_double("value").alias("unit_price"))
            .where(F.col("product").isNotNull()))


# ---------------------------------------------------------------- jobs

def checked_records(sales: DataFrame) -> DataFrame:
    """Distinct records with ``sold_at``, ``month`` and the first failing ``reason`` (null if valid).

    Reasons in order: ``bad_time`` (not an exact, real ``yyyy-MM-dd HH:mm:ss``), ``null_product``,
    ``null_sold``.
    """
    return with_month(distinct_records(sales)).withColumn(
        "reason",
        F.when(F.col("sold_at").isNull(), F.lit("bad_time"))
         .when(F.col("product").isNull(), F.lit("null_product"))
         .when(F.col("sold").isNull(), F.lit("null_sold")))


VALID_COLUMNS = ["id", "sold_at", "month", "product", "sold"]
QUARANTINE_COLUMNS = ["id", "time", "product", "sold", "reason"]


def clean_shop_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sale records into ``(valid, quarantine)``.

    valid: one row per id whose time is an exact, real ``yyyy-MM-dd HH:mm:ss`` and whose product
    and sold are present - ``(id, sold_at timestamp_ntz, month, product, sold)``.
    quarantine: the other records, one per id, with the first failing ``reason``.
    """
    checked = checked_records(sales)
    valid = checked.where(F.col("reason").isNull()).select(*VALID_COLUMNS)
    quarantine = checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return valid, quarantine


def write_clean_shop_sales(sales: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Validate once and write one Parquet table partitioned by ``outcome``; return the valid rows.

    ``mode`` is Spark's save mode; the default refuses to touch an existing ``path``.

    ``<path>/outcome=valid`` holds the valid records and ``<path>/outcome=quarantine`` the
    rejected ones with their reason, so the sales are de-duplicated and checked in a single
    pass. The returned table is read back from the valid partition only (partition pruning),
    which also cuts the lineage for later jobs.
    """
    checked = checked_records(sales).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")))
    (checked.select(*VALID_COLUMNS, "time", "reason", "outcome")
     .write.mode(mode).partitionBy("outcome").parquet(path))
    return read_clean_shop_sales(sales.sparkSession, path)


def read_clean_shop_sales(spark: SparkSession, path: str) -> DataFrame:
    """The valid records of a ``write_clean_shop_sales`` table."""
    return spark.read.parquet(path).where(F.col("outcome") == "valid").select(*VALID_COLUMNS)


def read_sales_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected records of a ``write_clean_shop_sales`` table, with their reason."""
    return (spark.read.parquet(path).where(F.col("outcome") == "quarantine")
            .select(*QUARANTINE_COLUMNS))


def product_units_by_month(sales: DataFrame) -> DataFrame:
    """``(product, month, records, units)`` over distinct ids with a valid time."""
    return (records_by_id(sales)
            .where(F.col("month_no").isNotNull())
            .groupBy("product", "month_no")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("sold").alias("units"))
            .select("product", month_text_of("month_no").alias("month"), "records", "units"))


def steady_sellers(sales: DataFrame, products: DataFrame, first: str = "2019-10",
                   second: str = "2019-11", threshold: int = 50) -> DataFrame:
    """Products selling at least ``threshold`` units in each of two months, priced from the catalog.

    Returns ``(product long, item, total_sold long, unit_price double, total_value double)``.
    The month prefix filter reaches the Parquet scan; both months are summed in one
    conditional aggregate, so there is a single shuffle for the units.
    """
    in_months = (F.col("time").startswith(first + "-")) | (F.col("time").startswith(second + "-"))
    m1, m2 = (int(m[:4]) * 12 + int(m[5:7]) - 1 for m in (first, second))
    units = (records_by_id(sales.where(in_months & F.col("product").isNotNull()))
             .where(F.col("month_no").isin(m1, m2))
             .groupBy("product")
             .agg(F.sum(F.when(F.col("month_no") == m1, F.col("sold"))).alias("u1"),
                  F.sum(F.when(F.col("month_no") == m2, F.col("sold"))).alias("u2"))
             .where((F.col("u1") >= threshold) & (F.col("u2") >= threshold))
             .select(F.col("product").cast("long").alias("product"),
                     (F.col("u1") + F.col("u2")).cast("long").alias("total_sold")))
    priced = units.join(catalog(products), "product")
    return priced.select(
        "product", "item", "total_sold", "unit_price",
        (F.col("total_sold") * F.col("unit_price")).alias("total_value"))


def monthly_steady_sellers(sales: DataFrame, threshold: int = 50) -> DataFrame:
    """For each month m, products selling ``threshold``+ units in m and in the month after m.

    ``(month, product, total_sold)``. Monthly units are computed once. Each qualifying
    (product, month) row is emitted twice, as month m's own units and as the following units of
    the month before (months are numbered, so the month before is one less), and one aggregate
    per (product, month) pairs them: a single shuffle of the small per-month table, no
    self-join that would scan the sales twice.
    """
    monthly = (records_by_id(sales)
               .where(F.col("month_no").isNotNull() & F.col("product").isNotNull())
               .groupBy("product", "month_no").agg(F.sum("sold").alias("units"))
               .where(F.col("units") >= threshold))
    none = F.lit(None).cast("long")
    roles = F.array(
        F.struct(F.col("month_no").alias("m"), F.col("units").alias("own"), none.alias("following")),
        F.struct((F.col("month_no") - 1).alias("m"), none.alias("own"),
                 F.col("units").alias("following")))
    paired = (monthly.select("product", F.inline(roles))
              .groupBy("product", "m")
              .agg(F.max("own").alias("own"), F.max("following").alias("following"))
              .where(F.col("own").isNotNull() & F.col("following").isNotNull()))
    return paired.select(month_text_of("m").alias("month"), "product",
                         (F.col("own") + F.col("following")).cast("long").alias("total_sold"))


def units_per_product(sales: DataFrame) -> DataFrame:
    """``(product, units)`` over distinct ids, whatever their time; null product dropped."""
    return (distinct_records(sales.where(F.col("product").isNotNull()), "id", "product", "sold")
            .groupBy("product").agg(F.sum("sold").alias("units")))


def product_sales_value(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``(product, item, units, unit_price, value)`` for products with a catalog row."""
    units = units_per_product(sales).select(F.col("product").cast("long").alias("product"),
                                            F.col("units").cast("long").alias("units"))
    priced = units.join(catalog(products), "product")
    return priced.select("product", "item", "units", "unit_price",
                         (F.col("units") * F.col("unit_price")).alias("value"))


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, product, units)``: the ``k`` products with most units, ties by product."""
    units = units_per_product(sales).select("product", F.col("units").cast("long").alias("units"))
    ranked = top_k(units, [F.col("units").desc_nulls_last(), F.col("product").asc()], k, "rank")
    return ranked.select("rank", "product", "units")


def unknown_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``(product, records, units)`` for sales whose product is null or not in the catalog."""
    known = catalog(products).select(F.col("product").alias("known")).distinct()
    records = (distinct_records(sales, "id", "product", "sold")
               .withColumn("product_l", F.col("product").cast("long")))
    unknown = records.join(known, records["product_l"] == known["known"], "left_anti")
    return (unknown.groupBy("product")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("sold").cast("long").alias("units")))


def month_rows(sales: DataFrame, month: str) -> DataFrame:
    """Raw rows of one month with an exact, valid time; repeats kept."""
    return (sales.where(F.col("time").startswith(month + "-"))
            .where(parse_datetime("time").isNotNull()))


def export_monthly_sales_csv(sales: DataFrame, path: str, month: str = "2019-10",
                             mode: str = "errorifexists") -> DataFrame:
    """Write one month of raw records as CSV with a header.

    ``mode="overwrite"`` replaces an earlier export at ``path``; the default refuses to touch
    an existing folder, so replacing one is always the caller's explicit choice.

    Returns the written rows read back from the CSV with the declared schema.
    """
    write_csv(month_rows(sales, month), path, mode=mode, header=True)
    return read_csv_typed(sales.sparkSession, path, schemas.SHOP_SALES, header=True)


def late_sales_report(sales: DataFrame) -> DataFrame:
    """``(month, records, late_records, max_delay_seconds)`` per month of valid, distinct records.

    Ids rise with arrival, so a record arrived late when its time is earlier than the time of
    some record with a smaller id. ``max_delay_seconds`` is the largest gap between that
    earlier-arrived time and the late record's own time (null when no record is late).
    """
    valid = (sales.select("id", parse_datetime("time").alias("sold_at"))
             .groupBy("id").agg(F.max("sold_at").alias("sold_at"))
             .where(F.col("sold_at").isNotNull()))
    ordered = running_max_before(valid, "id", "sold_at", "latest_before")
    delay = F.timestamp_diff("SECOND", F.col("sold_at"), F.col("latest_before"))
    late = F.col("sold_at") < F.col("latest_before")
    return (ordered.groupBy(month_number("sold_at").alias("month_no"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(late).alias("late_records"),
                 F.max(F.when(late, delay)).alias("max_delay_seconds"))
            .select(month_text_of("month_no").alias("month"), "records", "late_records",
                    "max_delay_seconds"))


# ---------------------------------------------------------------- over a folder of tables

def catalog_price_list(products: DataFrame, path: str) -> DataFrame:
    """``(product, item, unit_price)`` per catalog row, read from a CSV export of the catalog.

    The catalog is written to the new folder ``path`` with a header and read back as text, the way
    it arrives from the till system. Ids and prices that are not numbers are null.
    """
    write_csv(products, path, header=True)
    exported = read_csv_untyped(products.sparkSession, path, header=True)
    product = F.regexp_replace("id", r"^\s+|\s+$", "")
    price = F.regexp_replace("value", r"^\s+|\s+$", "")
    return exported.select(
        F.when(product.rlike(r"^[+-]?[0-9]+\z"), product.try_cast("long")).alias("product"), "item",
        text_to_double(price).alias("unit_price"))


def catalog_price_list_at(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_price_list(load(spark, folder, "products"), fresh_folder(spark, "catalog"))


def steady_sellers_at(spark: SparkSession, folder: str) -> DataFrame:
    return steady_sellers(load(spark, folder, "shop_sales"), load(spark, folder, "products"))


def clean_shop_sales_at(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "clean-shop-sales")
    return write_clean_shop_sales(load(spark, folder, "shop_sales"), out)


def product_units_by_month_at(spark: SparkSession, folder: str) -> DataFrame:
    return product_units_by_month(load(spark, folder, "shop_sales"))


def monthly_steady_sellers_at(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_steady_sellers(load(spark, folder, "shop_sales"))


def product_sales_value_at(spark: SparkSession, folder: str) -> DataFrame:
    return product_sales_value(load(spark, folder, "shop_sales"), load(spark, folder, "products"))


def top_products_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_products(load(spark, folder, "shop_sales"))


def unknown_product_sales_at(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_product_sales(load(spark, folder, "shop_sales"), load(spark, folder, "products"))


def late_sales_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return late_sales_report(load(spark, folder, "shop_sales"))


def export_monthly_sales_csv_at(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "monthly-sales-csv")
    return export_monthly_sales_csv(load(spark, folder, "shop_sales"), out, mode="overwrite")


# ---------------------------------------------------------------- DuckDB statements of the same results

# A valid time: exactly `yyyy-MM-dd HH:mm:ss` and a real clock time.
_VALID_TIME = ("(regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
               "AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL "
               "AND CAST(substr(time, 18, 2) AS INT) < 60)")

_DISTINCT_SALES = "(SELECT DISTINCT ON (id) * FROM shop_sales ORDER BY id)"

_CATALOG = ("(SELECT TRY_CAST(trim(id) AS BIGINT) AS product, item, "
            "TRY_CAST(trim(value) AS DOUBLE) AS unit_price FROM products "
            "WHERE TRY_CAST(trim(id) AS BIGINT) IS NOT NULL)")

STEADY_SELLERS_SQL = f"""
WITH s AS (
  SELECT product, substr(time, 1, 7) AS month, sold FROM {_DISTINCT_SALES}
  WHERE {_VALID_TIME} AND product IS NOT NULL AND substr(time, 1, 7) IN ('2019-10', '2019-11')),
u AS (
  SELECT product,
         sum(CASE WHEN month = '2019-10' THEN sold END) AS u1,
         sum(CASE WHEN month = '2019-11' THEN sold END) AS u2
  FROM s GROUP BY product)
SELECT CAST(u.product AS BIGINT) AS product, c.item, CAST(u1 + u2 AS BIGINT) AS total_sold,
       c.unit_price, CAST(u1 + u2 AS BIGINT) * c.unit_price AS total_value
FROM u JOIN {_CATALOG} c ON CAST(u.product AS BIGINT) = c.product
WHERE u1 >= 50 AND u2 >= 50
"""

CLEAN_SHOP_SALES_SQL = f"""
SELECT id, CAST(strptime(time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS sold_at,
       substr(time, 1, 7) AS month, product, sold
FROM {_DISTINCT_SALES}
WHERE {_VALID_TIME} AND product IS NOT NULL AND sold IS NOT NULL
"""

PRODUCT_UNITS_BY_MONTH_SQL = f"""
SELECT product, substr(time, 1, 7) AS month, count(*) AS records, CAST(sum(sold) AS BIGINT) AS units
FROM {_DISTINCT_SALES} WHERE {_VALID_TIME}
GROUP BY product, substr(time, 1, 7)
"""

MONTHLY_STEADY_SELLERS_SQL = f"""
WITH m AS (
  SELECT product, substr(time, 1, 7) AS month, sum(sold) AS units
  FROM {_DISTINCT_SALES} WHERE {_VALID_TIME} AND product IS NOT NULL
  GROUP BY product, substr(time, 1, 7))
SELECT a.month, a.product, CAST(a.units + b.units AS BIGINT) AS total_sold
FROM m a JOIN m b ON a.product = b.product
 AND b.month = strftime(CAST(a.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m')
WHERE a.units >= 50 AND b.units >= 50
"""

PRODUCT_SALES_VALUE_SQL = f"""
WITH u AS (
  SELECT CAST(product AS BIGINT) AS product, CAST(sum(sold) AS BIGINT) AS units
  FROM {_DISTINCT_SALES} WHERE product IS NOT NULL GROUP BY product)
SELECT u.product, c.item, u.units, c.unit_price, u.units * c.unit_price AS value
FROM u JOIN {_CATALOG} c ON u.product = c.product
"""

TOP_PRODUCTS_SQL = f"""
WITH u AS (
  SELECT product, CAST(sum(sold) AS BIGINT) AS units
  FROM {_DISTINCT_SALES} WHERE product IS NOT NULL GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, product) AS INT) AS rank, product, units
FROM u ORDER BY units DESC NULLS LAST, product LIMIT 10
"""

UNKNOWN_PRODUCT_SALES_SQL = f"""
SELECT product, count(*) AS records, CAST(sum(sold) AS BIGINT) AS units
FROM {_DISTINCT_SALES} s
WHERE product IS NULL OR CAST(product AS BIGINT) NOT IN (SELECT product FROM {_CATALOG})
GROUP BY product
"""

LATE_SALES_REPORT_SQL = f"""
WITH v AS (
  SELECT id, time, strptime(time, '%Y-%m-%d %H:%M:%S') AS sold_at
  FROM (SELECT DISTINCT id, time FROM shop_sales) s WHERE {_VALID_TIME}),
o AS (
  SELECT *, max(sold_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM v)
SELECT substr(time, 1, 7) AS month, count(*) AS records,
       count(*) FILTER (WHERE sold_at < latest_before) AS late_records,
       max(CASE WHEN sold_at < latest_before THEN date_diff('second', sold_at, latest_before) END) AS max_delay_seconds
FROM o GROUP BY 1
"""

EXPORT_MONTHLY_SALES_CSV_SQL = f"""
SELECT id, time, product, sold FROM shop_sales
WHERE starts_with(time, '2019-10-') AND {_VALID_TIME}
"""

CATALOG_PRICE_LIST_SQL = r"""
SELECT CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN try_cast(trim(id) AS BIGINT) END AS product,
       item,
       CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(trim(value) AS DOUBLE) END
         AS unit_price
FROM products
"""
