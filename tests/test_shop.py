"""Shop sales jobs against their SQL statements, hand-worked rows and odd input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablekit import schemas
from tablekit.plans import shop
from tests.oracle import assert_same

CASES = [
    (shop.steady_sellers_at, shop.STEADY_SELLERS_SQL),
    (shop.product_units_by_month_at, shop.PRODUCT_UNITS_BY_MONTH_SQL),
    (shop.monthly_steady_sellers_at, shop.MONTHLY_STEADY_SELLERS_SQL),
    (shop.product_sales_value_at, shop.PRODUCT_SALES_VALUE_SQL),
    (shop.top_products_at, shop.TOP_PRODUCTS_SQL),
    (shop.unknown_product_sales_at, shop.UNKNOWN_PRODUCT_SALES_SQL),
    (shop.clean_shop_sales_at, shop.CLEAN_SHOP_SALES_SQL),
    (shop.export_monthly_sales_csv_at, shop.EXPORT_MONTHLY_SALES_CSV_SQL),
    (shop.late_sales_report_at, shop.LATE_SALES_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_steady_sellers_hand_case(spark):
    # Sale records and catalog rows are made up for the test.
    sales = spark.createDataFrame(
        [(1, "2019-10-02 10:00:00", 1, 50), (2, "2019-11-02 10:00:00", 1, 60),
         (2, "2019-11-02 10:00:00", 1, 60),          # a copy of id 2 counts once
         (3, "2019-10-03 10:00:00", 2, 49), (4, "2019-11-03 10:00:00", 2, 500),
         (5, "2019/10/03 10:00:00", 2, 5),           # malformed time belongs to no month
         (6, "2019-10-31 24:00:00", 1, 1000),        # not a real clock time
         (7, "2019-10-04 10:00:00", None, 100), (8, "2019-11-04 10:00:00", None, 100)],
        schemas.SHOP_SALES)
    products = spark.createDataFrame(
        [(" 001 ", "Songpyeon", "12.5"), ("2", "Injeolmi", "1,900"), ("x", "Bad", "1")],
        schemas.PRODUCTS)
    rows = shop.steady_sellers(sales, products).collect()
    assert [tuple(r) for r in rows] == [(1, "Songpyeon", 110, 12.5, 1375.0)]


def test_steady_sellers_plan_prunes_and_broadcasts(spark, sf_small):
    df = shop.steady_sellers_at(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "StringStartsWith(time,2019-10-)" in df._jdf.queryExecution().executedPlan().toString() \
        or "StartsWith" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_clean_sales_quarantine_reasons(spark):
    sales = spark.createDataFrame(
        [(1, "2019-10-02 10:00:00", 1, 5), (2, "2019-10-02T10:00:00", 1, 5),
         (3, "2019-10-02 10:00:00", None, 5), (4, "2019-10-02 10:00:00", 3, None),
         (5, None, 3, 1), (6, "2019-02-30 10:00:00", 3, 1)],
        schemas.SHOP_SALES)
    valid, quarantine = shop.clean_shop_sales(sales)
    assert [r.id for r in valid.collect()] == [1]
    reasons = {r.id: r.reason for r in quarantine.collect()}
    assert reasons == {2: "bad_time", 3: "null_product", 4: "null_sold", 5: "bad_time", 6: "bad_time"}


def test_distinct_records_ignore_partitioning(spark, sf_small):
    sales = spark.read.parquet(f"{sf_small}/shop_sales.parquet")
    a = shop.product_units_by_month(sales).orderBy("product", "month").collect()
    b = shop.product_units_by_month(sales.repartition(7, F.rand(3))).orderBy("product", "month").collect()
    assert a == b


def test_clean_sales_table_has_both_outcomes(spark, scratch):
    sales = spark.createDataFrame(
        [(1, "2019-10-02 10:00:00", 1, 5), (1, "2019-10-02 10:00:00", 1, 5),
         (2, "2019-10-02T10:00:00", 1, 5), (3, "2019-10-02 10:00:00", None, 5)],
        schemas.SHOP_SALES)
    path = f"{scratch}/clean"
    valid = shop.write_clean_shop_sales(sales, path)
    assert [tuple(r)[0] for r in valid.collect()] == [1]
    assert "PartitionFilters: [isnotnull(" in valid._jdf.queryExecution().executedPlan().toString()
    bad = {r.id: r.reason for r in shop.read_sales_quarantine(spark, path).collect()}
    assert bad == {2: "bad_time", 3: "null_product"}


def test_late_sales_hand_case(spark):
    sales = spark.createDataFrame(
        [(1, "2019-10-05 00:00:00", 1, 1), (2, "2019-10-06 00:00:00", 1, 1),
         (3, "2019-10-05 12:00:00", 1, 1), (3, "2019-10-05 12:00:00", 1, 1),
         (4, "2019-11-01 00:00:00", 1, 1), (5, "2019/10/01 00:00:00", 1, 1),
         (6, "2019-10-31 23:59:59", 1, 1)],
        schemas.SHOP_SALES)
    got = {r.month: (r.records, r.late_records, r.max_delay_seconds)
           for r in shop.late_sales_report(sales).collect()}
    assert got == {"2019-10": (4, 2, 43200), "2019-11": (1, 0, None)}


def test_copies_of_one_record_count_once(spark):
    # Made-up till rows: record 1 is repeated so often that its copies are a third of all rows.
    rows = [(i, "2019-10-02 10:00:00", i % 3, 60) for i in range(2, 2001)]
    rows += [(1, "2019-10-03 11:00:00", 7, 5)] * 1000
    sales = spark.createDataFrame(rows, schemas.SHOP_SALES).repartition(8)
    got = {(r.product, r.month): (r.records, r.units)
           for r in shop.product_units_by_month(sales).collect()}
    assert got[(7, "2019-10")] == (1, 5)
    assert sum(v[0] for v in got.values()) == 2000


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_catalog_price_list_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(shop.catalog_price_list_at(spark, folder), folder, shop.CATALOG_PRICE_LIST_SQL)


def test_catalog_values_that_are_not_plain_numbers(spark, scratch):
    # Made-up catalog rows.
    rows = spark.createDataFrame([(" 007 ", "a\nb", "12d"), ("x", "", "NaN"), ("8", None, " 4900.0")],
                                 schemas.PRODUCTS)
    got = sorted(map(tuple, shop.catalog_price_list(rows, f"{scratch}/csv").collect()), key=str)
    assert got == [(7, "a\nb", None), (8, None, 4900.0), (None, "", None)]
