"""Dessert cafe: priced order lines, slip totals, menu revenue, price bands and menu exports.

An order line matches the menu by exact ``menuId`` text (no trimming or case folding); menu rows
repeated exactly count once. Amounts are ``num * price`` in 64-bit integers.

The menu is a small dimension, broadcast by Spark when its size allows so the order lines are never
shuffled for the join and a hot menu item costs nothing extra. Wherever the price is constant per
menu item, order lines are aggregated per item before the join, so the join sees one row per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions.numbers import amount, band
from tablekit.operators.relational import top_k
from tablekit.session import fresh_folder
from tablekit.sources.files import (read_csv_partition, read_csv_typed, write_csv,
                                    write_csv_partitioned)
from tablekit.sources.tables import load

PRICE_BAND_WIDTH = 1000

# Layout of the menu price-band exports: the band first, then the menu columns.
BANDED_MENU = T.StructType([
    T.StructField("price_range", T.IntegerType()),
    T.StructField("menuId", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("kcal", T.IntegerType()),
])
# The partitioned layout keeps the band in folder names; Spark appends it as the last column.
BANDED_MENU_PARTITIONED = T.StructType(BANDED_MENU.fields[1:] + BANDED_MENU.fields[:1])


def distinct_menu(menu: DataFrame) -> DataFrame:
    """One row per ``menuId``: rows sharing a menuId are exact copies, so removing duplicate
    rows keeps one of each (a hash aggregate, unlike ``dropDuplicates`` on text columns)."""
    return menu.distinct()


def matched_lines(menu: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines (repeats kept) joined to their menu row by exact menuId."""
    return orders.join(distinct_menu(menu), "menuId", "inner")


def order_line_amounts(menu: DataFrame, orders: DataFrame) -> DataFrame:
    """``(orderId, name, amount_per_menu_per_slip)`` per matched order line."""
    return matched_lines(menu, orders).select(
        "orderId", "name", amount("price", "num").alias("amount_per_menu_per_slip"))


def order_totals(menu: DataFrame, orders: DataFrame) -> DataFrame:
    """``(orderId, total_amount_per_slip)`` for slips with at least one matched line."""
    return (order_line_amounts(menu, orders)
            .groupBy("orderId")
            .agg(F.sum("amount_per_menu_per_slip").alias("total_amount_per_slip")))


def top_orders(menu: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, orderId, total_amount_per_slip)``: the ``k`` largest non-null slip totals."""
    totals = order_totals(menu, orders).where(F.col("total_amount_per_slip").isNotNull())
    ranked = top_k(totals, [F.col("total_amount_per_slip").desc(), F.col("orderId").asc()], k, "rank")
    return ranked.select("rank", "orderId", "total_amount_per_slip")


def order_calories(menu: DataFrame, orders: DataFrame) -> DataFrame:
    """``(orderId, kcal_total)``: sum of ``num * kcal`` over a slip's matched lines."""
    return (matched_lines(menu, orders)
            .groupBy("orderId")
            .agg(F.sum(amount("kcal", "num")).alias("kcal_total")))


def _units_per_item(orders: DataFrame) -> DataFrame:
    """Order lines pre-aggregated per menuId: ``(menuId, lines, units)``; null ids dropped."""
    return (orders.where(F.col("menuId").isNotNull())
            .groupBy("menuId")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("num").cast("long").alias("units")))


def menu_item_revenue(menu: DataFrame, orders: DataFrame) -> DataFrame:
    """``(menuId, name, lines, units, revenue)`` per matched menu item.

    The price is constant per item, so the sum of ``num * price`` is ``price * sum(num)``: the
    lines are aggregated per item before the join.
    """
    per_item = _units_per_item(orders).join(distinct_menu(menu), "menuId", "inner")
    return per_item.select("menuId", "name", "lines", "units",
                           (F.col("units") * F.col("price").cast("long")).alias("revenue"))


def revenue_by_price_band(menu: DataFrame, orders: DataFrame) -> DataFrame:
    """``(price_range, lines, revenue)`` of matched order lines per thousand-won price band."""
    per_item = _units_per_item(orders).join(distinct_menu(menu), "menuId", "inner")
    return (per_item
            .withColumn("price_range", band("price", PRICE_BAND_WIDTH))
            .groupBy("price_range")
            .agg(F.sum("lines").cast("long").alias("lines"),
                 F.sum(F.col("units") * F.col("price").cast("long")).alias("revenue")))


def menu_price_band_counts(menu: DataFrame) -> DataFrame:
    """``(price_range, items)``: distinct menu items per price band (null price is its own band)."""
    return (menu.withColumn("price_range", band("price", PRICE_BAND_WIDTH))
            .groupBy("price_range")
            .agg(F.countDistinct("menuId").alias("items")))


def invalid_order_lines(menu: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines that cannot be priced, with the first failing reason.

    Reasons in order: ``null_menu``, ``unknown_menu`` (no exact match), ``null_num``, ``bad_num``
    (zero or less), ``null_price``.
    """
    prices = distinct_menu(menu).select("menuId", "price", F.lit(True).alias("_known"))
    checked = orders.join(prices, "menuId", "left")
    reason = (F.when(F.col("menuId").isNull(), F.lit("null_menu"))
              .when(F.col("_known").isNull(), F.lit("unknown_menu"))
              .when(F.col("num").isNull(), F.lit("null_num"))
              .when(F.col("num") <= 0, F.lit("bad_num"))
              .when(F.col("price").isNull(), F.lit("null_price")))
    return (checked.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("orderId", "menuId", "num", "reason"))


def unsold_menu_items(menu: DataFrame, orders: DataFrame) -> DataFrame:
    """``(menuId, name, price)`` of menu items that no order line matches exactly."""
    ordered = orders.select("menuId").where(F.col("menuId").isNotNull()).distinct()
    return (distinct_menu(menu).select("menuId", "name", "price")
            .join(ordered, "menuId", "left_anti"))


def items_ordered_together(menu: DataFrame, orders: DataFrame) -> DataFrame:
    """``(first_item, second_item, slips, confidence, lift)`` for every ordered pair of menu items
    that some slip holds together.

    ``confidence`` is the share of the first item's slips that also hold the second, ``lift`` that
    share over the second item's share of all slips. A slip becomes one row with its distinct items,
    so pairs are made inside rows and only their counts are shuffled.
    """
    listed = distinct_menu(menu).select("menuId")
    slips = (orders.select("orderId", "menuId").join(listed, "menuId", "left_semi")
             .groupBy("orderId").agg(F.collect_set("menuId").alias("items")))
    total = slips.count()
    held = slips.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("held"))
    pairs = (slips.select(F.explode("items").alias("first_item"), "items")
             .select("first_item", F.explode("items").alias("second_item"))
             .where("first_item != second_item")
             .groupBy("first_item", "second_item").agg(F.count(F.lit(1)).alias("slips")))
    confidence = F.col("slips") / F.col("first_held")
    return (pairs.join(held.toDF("first_item", "first_held"), "first_item")
            .join(held.toDF("second_item", "second_held"), "second_item")
            .select("first_item", "second_item", "slips", confidence.alias("confidence"),
                    (confidence / (F.col("second_held") / F.lit(total))).alias("lift")))


def banded_menu(menu: DataFrame) -> DataFrame:
    """Menu rows (repeats kept) with ``price_range`` in front of the original columns."""
    return menu.select(band("price", PRICE_BAND_WIDTH).alias("price_range"),
                       "menuId", "name", "price", "kcal")


def export_price_bands(menu: DataFrame, flat_path: str, partitioned_path: str) -> DataFrame:
    """Write the banded menu twice and return the rows written, read back from the flat export.

    Flat: CSV without header, failing if the folder exists. Partitioned: one
    ``price_range=<band>`` folder per band, band left out of the files, null band in the default
    partition folder. Both read back exactly the rows written.
    """
    rows = banded_menu(menu)
    write_csv(rows, flat_path, mode="errorifexists", header=False)
    write_csv_partitioned(rows, partitioned_path, "price_range", mode="errorifexists")
    return read_csv_typed(menu.sparkSession, flat_path, BANDED_MENU, header=False)


def read_price_band(spark: SparkSession, partitioned_path: str, price_range: int) -> DataFrame:
    """One band of the partitioned export; only that band's folder is read."""
    return read_csv_partition(spark, partitioned_path, BANDED_MENU_PARTITIONED,
                              "price_range", price_range)


# ---------------------------------------------------------------- over a folder of tables

def _menu_orders(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "dessert_menu"), load(spark, folder, "dessert_orders")


def order_line_amounts_at(spark: SparkSession, folder: str) -> DataFrame:
    return order_line_amounts(*_menu_orders(spark, folder))


def items_ordered_together_at(spark: SparkSession, folder: str) -> DataFrame:
    return items_ordered_together(*_menu_orders(spark, folder))


def order_totals_at(spark: SparkSession, folder: str) -> DataFrame:
    return order_totals(*_menu_orders(spark, folder))


def top_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_orders(*_menu_orders(spark, folder))


def order_calories_at(spark: SparkSession, folder: str) -> DataFrame:
    return order_calories(*_menu_orders(spark, folder))


def menu_item_revenue_at(spark: SparkSession, folder: str) -> DataFrame:
    return menu_item_revenue(*_menu_orders(spark, folder))


def revenue_by_price_band_at(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_price_band(*_menu_orders(spark, folder))


def menu_price_band_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return menu_price_band_counts(load(spark, folder, "dessert_menu"))


def invalid_order_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_order_lines(*_menu_orders(spark, folder))


def unsold_menu_items_at(spark: SparkSession, folder: str) -> DataFrame:
    return unsold_menu_items(*_menu_orders(spark, folder))


def export_price_bands_at(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "price-bands")
    return export_price_bands(load(spark, folder, "dessert_menu"), f"{out}/flat", f"{out}/by_band")


def menu_band_readback_at(spark: SparkSession, folder: str, band_value: int = 5000) -> DataFrame:
    out = fresh_folder(spark, "price-bands")
    export_price_bands(load(spark, folder, "dessert_menu"), f"{out}/flat", f"{out}/by_band")
    return read_price_band(spark, f"{out}/by_band", band_value)


# ---------------------------------------------------------------- DuckDB statements of the same results

_MENU = "(SELECT DISTINCT ON (menuId) * FROM dessert_menu ORDER BY menuId)"
_LINES = f"(SELECT o.orderId, o.menuId, o.num, m.name, m.price, m.kcal FROM dessert_orders o JOIN {_MENU} m ON o.menuId = m.menuId)"

ORDER_LINE_AMOUNTS_SQL = f"""
SELECT orderId, name, CAST(num AS BIGINT) * CAST(price AS BIGINT) AS amount_per_menu_per_slip FROM {_LINES}
"""

ORDER_TOTALS_SQL = f"""
SELECT orderId, CAST(sum(CAST(num AS BIGINT) * CAST(price AS BIGINT)) AS BIGINT) AS total_amount_per_slip
FROM {_LINES} GROUP BY orderId
"""

TOP_ORDERS_SQL = f"""
WITH t AS ({ORDER_TOTALS_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_amount_per_slip DESC, orderId) AS INT) AS rank,
       orderId, total_amount_per_slip
FROM t WHERE total_amount_per_slip IS NOT NULL
ORDER BY total_amount_per_slip DESC, orderId LIMIT 10
"""

ORDER_CALORIES_SQL = f"""
SELECT orderId, CAST(sum(CAST(num AS BIGINT) * CAST(kcal AS BIGINT)) AS BIGINT) AS kcal_total
FROM {_LINES} GROUP BY orderId
"""

MENU_ITEM_REVENUE_SQL = f"""
SELECT menuId, name, count(*) AS lines, CAST(sum(num) AS BIGINT) AS units,
       CAST(sum(CAST(num AS BIGINT) * CAST(price AS BIGINT)) AS BIGINT) AS revenue
FROM {_LINES} GROUP BY menuId, name
"""

REVENUE_BY_PRICE_BAND_SQL = f"""
SELECT CAST(price - price % 1000 AS INT) AS price_range, count(*) AS lines,
       CAST(sum(CAST(num AS BIGINT) * CAST(price AS BIGINT)) AS BIGINT) AS revenue
FROM {_LINES} GROUP BY 1
"""

MENU_PRICE_BAND_COUNTS_SQL = """
SELECT CAST(price - price % 1000 AS INT) AS price_range, count(DISTINCT menuId) AS items
FROM dessert_menu GROUP BY 1
"""

INVALID_ORDER_LINES_SQL = f"""
SELECT o.orderId, o.menuId, o.num,
       CASE WHEN o.menuId IS NULL THEN 'null_menu'
            WHEN m.menuId IS NULL THEN 'unknown_menu'
            WHEN o.num IS NULL THEN 'null_num'
            WHEN o.num <= 0 THEN 'bad_num'
            WHEN m.price IS NULL THEN 'null_price' END AS reason
FROM dessert_orders o LEFT JOIN {_MENU} m ON o.menuId = m.menuId
WHERE o.menuId IS NULL OR m.menuId IS NULL OR o.num IS NULL OR o.num <= 0 OR m.price IS NULL
"""

EXPORT_PRICE_BANDS_SQL = """
SELECT CAST(price - price % 1000 AS INT) AS price_range, menuId, name, price, kcal FROM dessert_menu
"""

MENU_BAND_READBACK_SQL = """
SELECT menuId, name, price, kcal, CAST(price - price % 1000 AS INT) AS price_range
FROM dessert_menu WHERE price - price % 1000 = 5000
"""

UNSOLD_MENU_ITEMS_SQL = f"""
SELECT menuId, name, price FROM {_MENU} m
WHERE menuId NOT IN (SELECT menuId FROM dessert_orders WHERE menuId IS NOT NULL)
"""

ITEMS_ORDERED_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT orderId, menuId FROM dessert_orders WHERE menuId IN (SELECT menuId FROM dessert_menu)),
h AS (SELECT menuId, count(*) AS held FROM s GROUP BY menuId),
p AS (SELECT a.menuId AS first_item, b.menuId AS second_item, count(*) AS slips
      FROM s a JOIN s b ON a.orderId = b.orderId AND a.menuId <> b.menuId GROUP BY 1, 2)
SELECT first_item, second_item, slips, slips / f.held AS confidence,
       (slips / f.held) / (g.held / (SELECT count(DISTINCT orderId) FROM s)) AS lift
FROM p JOIN h f ON f.menuId = first_item JOIN h g ON g.menuId = second_item
"""
