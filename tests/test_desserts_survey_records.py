"""Dessert, survey and record-file jobs against SQL statements and hand-worked rows."""

from __future__ import annotations

import os

import pytest

from tablekit import schemas
from tablekit.functions.features import parse_vector
from tablekit.plans import desserts, records, survey
from tests.oracle import assert_same

CASES = [
    (desserts.order_line_amounts_at, desserts.ORDER_LINE_AMOUNTS_SQL),
    (desserts.order_totals_at, desserts.ORDER_TOTALS_SQL),
    (desserts.top_orders_at, desserts.TOP_ORDERS_SQL),
    (desserts.order_calories_at, desserts.ORDER_CALORIES_SQL),
    (desserts.menu_item_revenue_at, desserts.MENU_ITEM_REVENUE_SQL),
    (desserts.revenue_by_price_band_at, desserts.REVENUE_BY_PRICE_BAND_SQL),
    (desserts.menu_price_band_counts_at, desserts.MENU_PRICE_BAND_COUNTS_SQL),
    (desserts.invalid_order_lines_at, desserts.INVALID_ORDER_LINES_SQL),
    (desserts.export_price_bands_at, desserts.EXPORT_PRICE_BANDS_SQL),
    (desserts.menu_band_readback_at, desserts.MENU_BAND_READBACK_SQL),
    (desserts.unsold_menu_items_at, desserts.UNSOLD_MENU_ITEMS_SQL),
    (survey.survey_summary_at, survey.SURVEY_SUMMARY_SQL),
    (survey.survey_mean_by_band_and_gender_at, survey.SURVEY_MEAN_BY_BAND_AND_GENDER_SQL),
    (survey.survey_score_distribution_at, survey.SURVEY_SCORE_DISTRIBUTION_SQL),
    (records.count_sundays_at, records.COUNT_SUNDAYS_SQL),
    (records.invalid_date_lines_at, records.INVALID_DATE_LINES_SQL),
    (records.weekday_date_counts_at, records.WEEKDAY_DATE_COUNTS_SQL),
    (records.mismatched_activity_runs_at, records.MISMATCHED_ACTIVITY_RUNS_SQL),
    (records.activity_class_names_at, records.ACTIVITY_CLASS_NAMES_SQL),
    (records.activity_class_counts_at, records.ACTIVITY_CLASS_COUNTS_SQL),
    (records.activity_training_set_at, records.ACTIVITY_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_order_amounts_hand_case(spark):
    # Menu and order lines are made up for the test.
    menu = spark.createDataFrame(
        [("m1", "Cake", 4900, 300), ("m2", "Tart", 5000, None), ("m2", "Tart", 5000, None)],
        schemas.DESSERT_MENU)
    orders = spark.createDataFrame(
        [("o1", "m1", 2), ("o1", "m2", 1), ("o1", "zz", 1), ("o2", "M1", 1), ("o3", "m1", 100000)],
        schemas.DESSERT_ORDERS)
    lines = sorted(tuple(r) for r in desserts.order_line_amounts(menu, orders).collect())
    assert lines == [("o1", "Cake", 9800), ("o1", "Tart", 5000), ("o3", "Cake", 490000000)]
    totals = {r.orderId: r.total_amount_per_slip for r in desserts.order_totals(menu, orders).collect()}
    assert totals == {"o1": 14800, "o3": 490000000}
    reasons = sorted((r.orderId, r.reason) for r in desserts.invalid_order_lines(menu, orders).collect())
    assert reasons == [("o1", "unknown_menu"), ("o2", "unknown_menu")]


def test_amount_widens_before_multiplying(spark):
    menu = spark.createDataFrame([("m", "Big", 100000, 1)], schemas.DESSERT_MENU)
    orders = spark.createDataFrame([("o", "m", 100000)], schemas.DESSERT_ORDERS)
    assert desserts.order_line_amounts(menu, orders).first().amount_per_menu_per_slip == 10_000_000_000


def test_price_band_export_layouts(spark, scratch):
    menu = spark.createDataFrame(
        [("a", "x, y", 4999, 1), ("b", "B", 5000, None), ("c", "z", None, 2), ("c", "z", None, 2)],
        schemas.DESSERT_MENU)
    flat, parts = os.path.join(scratch, "flat"), os.path.join(scratch, "parts")
    written = desserts.export_price_bands(menu, flat, parts)
    assert sorted(map(tuple, written.collect()), key=str) == sorted(
        [(4000, "a", "x, y", 4999, 1), (5000, "b", "B", 5000, None),
         (None, "c", "z", None, 2), (None, "c", "z", None, 2)], key=str)
    folders = sorted(os.listdir(parts))
    assert "price_range=__HIVE_DEFAULT_PARTITION__" in folders and "price_range=5000" in folders
    band = desserts.read_price_band(spark, parts, 5000)
    assert [tuple(r) for r in band.collect()] == [("b", "B", 5000, None, 5000)]
    plan = band._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(price_range" in plan
    with pytest.raises(Exception):
        desserts.export_price_bands(menu, flat, os.path.join(scratch, "other"))


def test_survey_summary_hand_case(spark):
    # Survey answers are made up for the test.
    rows = spark.createDataFrame(
        [(1, 19, "M", 4), (2, 10, "F", 2), (3, 20, "F", 0), (4, None, "M", 2), (5, -1, None, None)],
        schemas.SURVEY_RESPONSES)
    got = {(r.level, r.age_band, r.gender): (r.responses, r.scored, r.score_avg)
           for r in survey.survey_summary(rows).collect()}
    assert got[("overall", None, None)] == (5, 4, 2.0)
    assert got[("age_band", 10, None)] == (2, 2, 3.0)
    assert got[("age_band", None, None)] == (1, 1, 2.0)
    assert got[("age_band", 0, None)] == (1, 0, None)
    assert got[("gender", None, "M")] == (2, 2, 3.0)
    assert got[("gender", None, None)] == (1, 0, None)


def test_survey_summary_empty_input_keeps_overall(spark):
    empty = spark.createDataFrame([], schemas.SURVEY_RESPONSES)
    rows = [tuple(r) for r in survey.survey_summary(empty).collect()]
    assert rows == [("overall", None, None, 0, 0, None)]


def test_dates_hand_case(spark):
    lines = spark.createDataFrame(
        [(1, "dates/a.txt", 1, "20191006"), (2, "dates/a.txt", 2, "20191006"),
         (3, "dates/a.txt", 3, "20191007"), (4, "dates/a.txt", 4, "20190230"),
         (5, "dates/a.txt", 5, " 20191006"), (6, "dates/a.txt", 6, ""),
         (7, "dates/a.txt", 7, "2O191006"), (8, "other/b.txt", 1, "20191006")],
        schemas.RECORD_LINES)
    assert tuple(records.count_sundays(lines).first()) == (2, 3, 4)
    assert sorted(r.line_id for r in records.invalid_date_lines(lines).collect()) == [4, 5, 6, 7]


def test_activity_pairs_by_position(spark):
    lines = spark.createDataFrame(
        [(1, "activity/r1/X.txt", 1, " 2.5e-001  -1"), (2, "activity/r1/X.txt", 2, "   "),
         (3, "activity/r1/X.txt", 3, "3\t4"), (4, "activity/r1/y.txt", 1, " 5"),
         (5, "activity/r1/y.txt", 2, "1"),
         (6, "activity/r2/X.txt", 1, "1 1"), (7, "activity/r2/y.txt", 1, "2"),
         (8, "activity/r2/y.txt", 2, "3")],
        schemas.RECORD_LINES)
    got = sorted(tuple(r) for r in records.activity_training_set(lines).collect())
    assert got == [("activity/r1", 1, 5.0, [0.25, -1.0]), ("activity/r1", 2, 1.0, [3.0, 4.0])]
    bad = [tuple(r) for r in records.mismatched_activity_runs(lines).collect()]
    assert bad == [("activity/r2", 1, 2)]


def test_activity_bad_number_fails(spark):
    lines = spark.createDataFrame(
        [(1, "activity/r/X.txt", 1, "1 x"), (2, "activity/r/y.txt", 1, "1")], schemas.RECORD_LINES)
    with pytest.raises(Exception):
        records.activity_training_set(lines).collect()


@pytest.mark.parametrize("seed", range(3))
def test_activity_pairing_equals_brute_force(spark, seed):
    import random
    rng = random.Random(seed)
    rows, line_id = [], 0
    for run in range(6):
        n = rng.randint(1, 12)
        x_lines = [" " + " ".join(str(rng.randint(-9, 9)) for _ in range(3)) for _ in range(n)]
        y_lines = [str(rng.randint(1, 6)) for _ in range(n + (1 if run == 2 else 0))]
        for name, body in ((f"activity/r{run}/X.txt", x_lines), (f"activity/r{run}/y.txt", y_lines)):
            if run == 4 and name.endswith("y.txt"):
                continue
            content = list(body)
            for _ in range(rng.randint(0, 3)):
                content.insert(rng.randint(0, len(content)), rng.choice(["", "  ", "\t"]))
            for no, text in enumerate(content, start=1):
                line_id += 1
                rows.append((line_id, name, no, text))
    lines = spark.createDataFrame(rows, schemas.RECORD_LINES)
    got = sorted(tuple(r) for r in records.activity_training_set(lines, chunk_rows=3).collect())

    def kept(name):
        return [t for (_, f, _, t) in sorted(rows, key=lambda r: (r[1], r[2])) if f == name and t.strip()]
    want = []
    for run in range(6):
        xs, ys = kept(f"activity/r{run}/X.txt"), kept(f"activity/r{run}/y.txt")
        if len(xs) == len(ys):
            want += [(f"activity/r{run}", i + 1, float(int(y)), [float(v) for v in x.split()])
                     for i, (x, y) in enumerate(zip(xs, ys))]
    assert got == sorted(want)


def test_counts_observed_while_quarantine_is_written(spark, scratch):
    lines = spark.createDataFrame(
        [(1, "dates/a.txt", 1, "20191006"), (2, "dates/a.txt", 2, "20190230"),
         (3, "dates/a.txt", 3, "20191007"), (4, "other/b.txt", 1, "x")], schemas.RECORD_LINES)
    path = os.path.join(scratch, "quarantine")
    got = records.count_sundays_with_quarantine(lines, path)
    assert [tuple(r) for r in got.collect()] == [(1, 2, 1)]
    assert [r.line_id for r in spark.read.parquet(path).collect()] == [2]


def test_csv_exports_keep_every_value(spark, scratch):
    # Made-up names with everything that CSV can spoil.
    rows = [(" M1 ", " x ", 1500, 1), ("M2", "", 1500, 2), ("M3", None, None, None), ("M4", "a\nb", 2500, 3),
            ("M5", 'q"uo,te\\', 2500, 4), ("M5", 'q"uo,te\\', 2500, 4), ("M6", '\\"', 2500, 4)]
    menu = spark.createDataFrame(rows, schemas.DESSERT_MENU)
    flat, parts = os.path.join(scratch, "flat"), os.path.join(scratch, "parts")
    written = desserts.export_price_bands(menu, flat, parts)
    key = str
    assert sorted((tuple(r)[1:] for r in written.collect()), key=key) == sorted(rows, key=key)
    band = desserts.read_price_band(spark, parts, 2000).select("menuId", "name", "price", "kcal")
    assert sorted(map(tuple, band.collect())) == sorted(r for r in rows if r[2] == 2500)


def test_ordered_items_are_reduced_before_the_anti_join(spark, sf_small):
    plan = desserts.unsold_menu_items_at(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [menuId" in plan[plan.index("LeftAnti"):]


def test_class_counts_do_not_number_lines(spark, sf_small):
    plan = records.activity_class_counts_at(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("Exchange") <= 5


def test_sensor_fields_must_be_plain_numbers(spark):
    for bad in ("NaN", "12d"):
        with pytest.raises(Exception, match="not a valid double"):
            spark.createDataFrame([(f"1.0 {bad}",)], "v string").select(parse_vector("v")).collect()
    good = spark.createDataFrame([(" 1.5e-3  -2 .5",)], "v string").select(parse_vector("v")).first()[0]
    assert good == [0.0015, -2.0, 0.5]


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_items_ordered_together_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(desserts.items_ordered_together_at(spark, folder), folder, desserts.ITEMS_ORDERED_TOGETHER_SQL)
