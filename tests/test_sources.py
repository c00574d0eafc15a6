"""Generators, CSV round trips and column functions on odd values."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablekit import schemas
from tablekit.functions.dates import offset_time, parse_datetime, parse_yyyymmdd
from tablekit.functions.numbers import amount, band, text_to_double, text_to_long
from tablekit.plans import shop, survey
from tablekit.sources.files import read_csv_typed, read_csv_untyped, read_lines, write_csv
from tablekit.sources.generate import generate_responses, generate_sales
from tests.oracle import assert_same


def test_generated_sales_ignore_partitioning(spark):
    a = generate_sales(spark, 5000, partitions=1).orderBy("id").collect()
    b = generate_sales(spark, 5000, partitions=7).orderBy("id").collect()
    assert a == b and len(a) == 1000
    assert a[0].time == "2019-10-01 01:23:20"
    assert all(0 <= r.product < 20 and 0 <= r.sold < 100 for r in a)
    assert len({r.product for r in a}) == 20


def test_generated_sales_feed_steady_sellers(spark):
    oct_rows = generate_sales(spark, 0, n=3000, start="2019-10-01 00:00:00", seed=10)
    nov_rows = generate_sales(spark, 3000, n=3000, start="2019-11-01 00:00:00", seed=11)
    sales = oct_rows.unionByName(nov_rows)
    products = spark.createDataFrame([(str(i), f"item{i}", "1000") for i in range(20)], schemas.PRODUCTS)
    got = shop.steady_sellers(sales, products).collect()
    assert len(got) == 20 and all(r.total_value == r.total_sold * 1000.0 for r in got)


def test_generated_responses(spark):
    rows = generate_responses(spark, seed=3, n=500, partitions=3).collect()
    assert len(rows) == 500 and {r.gender for r in rows} == {"M", "F"}
    assert all(0 <= r.age < 90 and 0 <= r.score < 5 for r in rows)
    summary = survey.survey_summary(generate_responses(spark, seed=3, n=500)).where("level = 'overall'")
    assert summary.first().responses == 500


def test_csv_round_trip_with_declared_schema(spark, scratch):
    path = os.path.join(scratch, "sales")
    df = spark.createDataFrame([(1, "2019-10-01 00:00:00", 3, 5), (2, "x", None, -1)], schemas.SHOP_SALES)
    write_csv(df, path, mode="overwrite", header=True)
    back = read_csv_typed(spark, path, schemas.SHOP_SALES, header=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    untyped = read_csv_untyped(spark, path, header=True)
    assert untyped.columns == ["id", "time", "product", "sold"]
    assert {f.dataType.simpleString() for f in untyped.schema.fields} == {"string"}
    with pytest.raises(Exception):
        write_csv(df, path, mode="errorifexists")


def test_unreadable_csv_fields_become_null(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write("1,2019-10-01 00:00:00,seven,5\n2,2019-10-02 00:00:00,3\n")
    rows = sorted(read_csv_typed(spark, path, schemas.SHOP_SALES).collect())
    assert [tuple(r) for r in rows] == [(1, "2019-10-01 00:00:00", None, 5), (2, "2019-10-02 00:00:00", 3, None)]


def test_read_lines(spark, scratch):
    path = os.path.join(scratch, "t.txt")
    with open(path, "w") as f:
        f.write("a b\n\nc\n")
    assert [r.value for r in read_lines(spark, path).collect()] == ["a b", "", "c"]


def test_column_functions_on_odd_values(spark):
    df = spark.createDataFrame(
        [(" 007 ", "4900.0", 4999, 100000, "2019-10-01 23:59:59", "20200229"),
         ("x", "1,900", -1500, None, "2019-10-01 23:59:60", "20190229"),
         (None, "", None, 2, "2019-1-01 00:00:00", " 20191006")],
        "id string, value string, price int, num int, time string, d string")
    rows = df.select(text_to_long("id"), text_to_double("value"), band("price", 1000),
                     amount("price", "num"), parse_datetime("time"), parse_yyyymmdd("d")).collect()
    assert tuple(rows[0]) == (7, 4900.0, 4000, 499_900_000, dt.datetime(2019, 10, 1, 23, 59, 59), dt.date(2020, 2, 29))
    assert tuple(rows[1]) == (None, None, -1000, None, None, None)
    assert tuple(rows[2]) == (None, None, None, None, None, None)
    shifted = spark.range(1).select(offset_time("2019-10-01 00:00:00", F.lit(5000))).first()[0]
    assert shifted == "2019-10-01 01:23:20"


def test_strict_date_parse_fails_on_bad_line(spark):
    from tablekit.functions.dates import parse_date
    good = spark.createDataFrame([("20191006",)], "d string")
    assert good.select(parse_date("d")).first()[0] == dt.date(2019, 10, 6)
    bad = spark.createDataFrame([("20191006",), ("20190230",)], "d string")
    assert [r[0] for r in bad.select(parse_date("d", strict=False)).collect()] == [dt.date(2019, 10, 6), None]
    with pytest.raises(Exception):
        bad.select(parse_date("d")).collect()


def _python_datetime(text):
    import re
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_parse_datetime_equals_python_on_generated_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st
    digits = st.text("0123456789", min_size=1, max_size=3)
    shaped = st.builds(lambda y, mo, d, h, mi, s, sep: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}",
                       st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
                       st.integers(0, 61), st.integers(0, 61), st.sampled_from([" ", " ", "T", "  "]))
    texts = st.lists(st.one_of(shaped, digits, st.just(""), st.none()), min_size=1, max_size=60)

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "t string")
        got = [r[0] for r in df.select(parse_datetime("t")).collect()]
        assert got == [_python_datetime(v) for v in values]

    check()


def test_numbered_lines_keep_file_order_across_splits(spark, scratch):
    from tablekit.sources.files import read_numbered_lines
    expected = {}
    for name, n in (("a.txt", 3000), ("b.txt", 7), ("c.txt", 1)):
        lines = [f"{name} line {i} " + "x" * (i % 13) for i in range(1, n + 1)]
        with open(os.path.join(scratch, name), "w") as f:
            f.write("\n".join(lines) + "\n")
        expected[name] = lines
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        df = read_numbered_lines(spark, scratch)
        assert spark.read.text(scratch).rdd.getNumPartitions() > 5
        got = {}
        for r in df.collect():
            got.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.value
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    for name, lines in expected.items():
        assert [got[name][i] for i in range(1, len(lines) + 1)] == lines
        assert sorted(got[name]) == list(range(1, len(lines) + 1))


def test_band_truncates_toward_zero_like_python(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.one_of(st.none(), st.integers(-10**6, 10**6)), min_size=1, max_size=50),
           st.sampled_from([10, 1000]))
    def check(values, width):
        df = spark.createDataFrame([(v,) for v in values], "x int")
        got = [r[0] for r in df.select(band("x", width)).collect()]
        assert got == [None if v is None else int(v / width) * width for v in values]

    check()


def test_generated_tables_compared_with_given(spark, sf_small, odd):
    from tablekit.sources import generate
    assert_same(generate.compare_with_generated_at(spark, sf_small), sf_small,
                generate.COMPARE_WITH_GENERATED_SQL)
    rows = generate.compare_with_generated_at(spark, odd).collect()
    assert len(rows) == 6 and all(r.given_rows == r.generated_rows for r in rows)


def test_comparison_of_empty_tables(spark, scratch):
    from tablekit import schemas
    from tablekit.sources import generate
    rows = generate.compare_with_generated(spark.createDataFrame([], schemas.SHOP_SALES),
                                           spark.createDataFrame([], schemas.SURVEY_RESPONSES), scratch).collect()
    assert {tuple(r)[2:] for r in rows} == {(0, 0, None, None, None, None)}


def test_prices_may_have_any_white_space_around_them(spark):
    df = spark.createDataFrame([("\t4900.0\r\n",), (" 12 ",), ("1 2",), ("\t",)], "value string")
    assert [row[0] for row in df.select(text_to_double("value")).collect()] == [4900.0, 12.0, None, None]
