"""Weather and takings regression jobs against SQL, numpy least squares and exact hand cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit import schemas
from tablekit.plans import forecast
from tests.oracle import assert_same

CASES = [
    (forecast.weather_weekend_flags_at, forecast.WEATHER_WEEKEND_FLAGS_SQL),
    (forecast.weather_sales_features_at, forecast.WEATHER_SALES_FEATURES_SQL),
    (forecast.standardized_features_at, forecast.STANDARDIZED_FEATURES_SQL),
    (forecast.weekend_takings_uplift_at, forecast.WEEKEND_TAKINGS_UPLIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_weekend_flags_hand_case(spark):
    from tablekit.functions.features import weekend_flag
    df = spark.createDataFrame([("토",), ("일",), ("월",), ("월요일",), ("일요일",), (None,), ("Sun",)], "d string")
    assert [r[0] for r in df.select(weekend_flag("d")).collect()] == [1.0, 1.0, 0.0, 0.0, 1.0, None, 0.0]


def _numpy_fit(rows, cols):
    x = np.array([[1.0] + [r[c] for c in cols] for r in rows])
    y = np.array([r["label"] for r in rows])
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    return w, math.sqrt(float(np.mean((x @ w - y) ** 2)))


@pytest.fixture(scope="module")
def labelled(spark, sf_small):
    weather = spark.read.parquet(f"{sf_small}/weather_daily.parquet")
    sales = spark.read.parquet(f"{sf_small}/shop_daily_sales.parquet")
    rows = forecast.labelled_rows(weather, sales).collect()
    return weather, sales, rows


def test_coefficients_match_numpy(labelled):
    weather, sales, rows = labelled
    w, _ = _numpy_fit(rows, forecast.FEATURES)
    got = {r.feature: r.weight for r in forecast.sales_model_coefficients(weather, sales).collect()}
    want = dict(zip(["intercept"] + forecast.FEATURES, w))
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-8, abs_tol=1e-8)


def test_rmse_and_scenarios_match_numpy(labelled):
    weather, sales, rows = labelled
    got = {r.feature_set: (r.rows, r.rmse) for r in forecast.model_rmse(weather, sales).collect()}
    preds = {r.describe: (r.feature_set, r.prediction)
             for r in forecast.scenario_predictions(weather, sales).collect()}
    for name, cols in forecast.FEATURE_SETS.items():
        w, rmse = _numpy_fit(rows, cols)
        assert got[name][0] == len(rows)
        assert math.isclose(got[name][1], rmse, rel_tol=1e-8)
        scen = forecast.BASE_SCENARIOS if name == "base" else forecast.SNOW_SCENARIOS
        for describe, values in scen:
            assert preds[describe][0] == name
            assert math.isclose(preds[describe][1], w[0] + float(np.dot(w[1:], values)), rel_tol=1e-8)


def test_holdout_split_share_and_stability(spark, labelled):
    weather, sales, rows = labelled
    a = forecast.holdout_split(weather, sales)
    n = a.count()
    assert n == len(rows) and a.select("shop_id", "date").distinct().count() == n
    share = a.where(F.col("side") == "train").count() / n
    assert abs(share - 0.6) <= 4 * math.sqrt(0.24 / n) + 0.001
    b = forecast.holdout_split(weather.repartition(5), sales.repartition(7, "shop_id"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def _noise_free(spark):
    """Weather days and takings made up for the test, with takings an exact linear function."""
    days, takings = [], []
    for i in range(40):
        date = f"2019-01-{i + 1:02d}" if i < 31 else f"2019-02-{i - 30:02d}"
        day = ["토", "일요일", "월", "화요일", "수", "목", "금"][i % 7]
        temp, rain = float(i % 13) - 3.0, float((i * 7) % 11)
        weekend = 1.0 if day in ("토", "일요일") else 0.0
        row = [date, day, temp, 0.0, 0.0, rain, 0.0, 0.0, float(i % 5), *[0.0] * 6]
        days.append(tuple(row))
        for shop in (1, 2):
            takings.append((shop, date, 100 + 2 * temp - 3 * rain + 50 * weekend))
    return (spark.createDataFrame(days, schemas.WEATHER_DAILY),
            spark.createDataFrame(takings, schemas.SHOP_DAILY_SALES))


def test_sales_regression_noise_free(spark):
    weather, sales = _noise_free(spark)
    got = {(r.kind, r.name): r.value for r in forecast.sales_regression(weather, sales).collect()}
    assert got[("rmse", "test")] < 1e-6
    assert math.isclose(got[("prediction", "scenario_1")], 133.8, rel_tol=1e-6)
    assert math.isclose(got[("prediction", "scenario_2")], 140.0, rel_tol=1e-6)
    assert set(got) >= {("weight", "avg_temp"), ("weight", "rainfall"), ("weight", "weekend"),
                        ("weight", "intercept")}


def test_tuned_forecast_equals_all_rows_fit(spark, labelled):
    weather, sales, rows = labelled
    got = forecast.tuned_sales_forecast(weather, sales).collect()
    assert {r.describe for r in got} == {"Usually Day", "Weekend", "Cold Day"}
    chosen = got[0].feature_set
    cols = forecast.FEATURE_SETS[chosen]
    w, _ = _numpy_fit(rows, cols)
    scen = dict(forecast.SNOW_SCENARIOS)
    for r in got:
        assert r.feature_set == chosen
        values = scen[r.describe][: len(cols)]
        assert math.isclose(r.prediction, w[0] + float(np.dot(w[1:], values)), rel_tol=1e-6)


def test_collinear_features_fail(spark):
    from tablekit.operators.regression import fit_linear
    df = spark.createDataFrame([(float(i), 2.0 * i, float(i * i)) for i in range(10)], "a double, b double, label double")
    with pytest.raises(ValueError):
        fit_linear(df, ["a", "b"], "label")


def test_one_pass_search_matches_pipeline_search(spark, labelled):
    weather, sales, _ = labelled
    fast = {r.describe: (r.feature_set, r.prediction)
            for r in forecast.tuned_sales_forecast(weather, sales).collect()}
    slow = {r.describe: (r.feature_set, r.prediction)
            for r in forecast.tuned_sales_forecast_pipeline(weather, sales).collect()}
    assert fast.keys() == slow.keys()
    for k in fast:
        assert fast[k][0] == slow[k][0]
        assert math.isclose(fast[k][1], slow[k][1], rel_tol=1e-6)


def test_cross_validation_scores_match_numpy(spark, labelled):
    from tablekit.operators.regression import cross_validate, fold_of, normal_equations_by
    weather, sales, _ = labelled
    rows = forecast.labelled_rows(weather, sales).withColumn("fold", fold_of(forecast.KEY, 3, 11))
    per_fold = normal_equations_by(rows, "fold", forecast.FEATURE_SETS["with_snow"], "label")
    scores = cross_validate(per_fold, forecast.FEATURE_SETS)
    data = rows.collect()
    for name, cols in forecast.FEATURE_SETS.items():
        errors = []
        for k in range(3):
            train = [r for r in data if r.fold != k]
            test = [r for r in data if r.fold == k]
            w, _ = _numpy_fit(train, cols)
            x = np.array([[1.0] + [r[c] for c in cols] for r in test])
            y = np.array([r.label for r in test])
            errors.append(math.sqrt(float(np.mean((x @ w - y) ** 2))))
        assert math.isclose(scores[name], float(np.mean(errors)), rel_tol=1e-7)


def test_standardize_hand_case(spark):
    # Three made-up days with avg_temp 1, 2, 3, no rain, all weekdays, one shop.
    days = [(f"2019-01-0{i}", "월", float(i), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, *[0.0] * 6) for i in (1, 2, 3)]
    weather = spark.createDataFrame(days, schemas.WEATHER_DAILY)
    sales = spark.createDataFrame([(1, f"2019-01-0{i}", 10.0 * i) for i in (1, 2, 3)], schemas.SHOP_DAILY_SALES)
    centred = {r.date: (r.avg_temp, r.rainfall, r.weekend)
               for r in forecast.standardized_features(weather, sales).collect()}
    assert centred == {"2019-01-01": (-1.0, 0.0, 0.0), "2019-01-02": (0.0, 0.0, 0.0),
                       "2019-01-03": (1.0, 0.0, 0.0)}
    plain = {r.date: r.avg_temp for r in forecast.standardized_features(weather, sales, with_mean=False).collect()}
    assert plain == {"2019-01-01": 1.0, "2019-01-02": 2.0, "2019-01-03": 3.0}


def test_forecasts_answer_when_it_never_snows(spark, sf_tiny):
    weather = spark.read.parquet(f"{sf_tiny}/weather_daily.parquet").withColumn("total_snowfall", F.lit(0.0))
    sales = spark.read.parquet(f"{sf_tiny}/shop_daily_sales.parquet")
    errors = {r.feature_set: r.rmse for r in forecast.model_rmse(weather, sales).collect()}
    assert errors["base"] == pytest.approx(errors["with_snow"])
    assert forecast.scenario_predictions(weather, sales).count() == 5
    exact = forecast.tuned_sales_forecast(weather, sales).collect()
    assert {r.feature_set for r in exact} == {"base"}
    searched = forecast.tuned_sales_forecast_pipeline(weather, sales).collect()
    assert [r.prediction for r in exact] == pytest.approx([r.prediction for r in searched], rel=1e-4)


def test_backtest_matches_numpy(spark, labelled, scratch):
    weather, sales, rows = labelled
    train = [r for r in rows if r["date"].startswith("2019")]
    weights, _ = _numpy_fit(train, forecast.FEATURES)
    want = {}
    for r in rows:
        if r["date"].startswith("2020"):
            forecasted = weights[0] + sum(w * r[c] for w, c in zip(weights[1:], forecast.FEATURES))
            want.setdefault(r["date"][:7], []).append((r["label"], forecasted))
    got = forecast.takings_backtest(weather, sales, f"{scratch}/model").collect()
    assert sorted(r.month for r in got) == sorted(want)
    for r in got:
        label, forecasted = np.array(want[r.month]).T
        assert r.rows == len(label)
        assert np.allclose([r.mean_sale, r.mean_forecast, r.rmse],
                           [label.mean(), forecasted.mean(), np.sqrt(((forecasted - label) ** 2).mean())])


def test_backtest_without_rain_or_training_rows(spark, labelled, scratch):
    weather, sales, _ = labelled
    dry = weather.withColumn("rainfall", F.lit(0.0))
    rows = [r for r in forecast.labelled_rows(dry, sales).collect() if r["date"].startswith("2019")]
    weights, _ = _numpy_fit(rows, ["avg_temp", "weekend"])
    january = [r for r in forecast.labelled_rows(dry, sales).collect() if r["date"].startswith("2020-01")]
    want = np.mean([weights[0] + weights[1] * r["avg_temp"] + weights[2] * r["weekend"] for r in january])
    got = forecast.takings_backtest(dry, sales, f"{scratch}/dry").where("month = '2020-01'").first()
    assert math.isclose(got.mean_forecast, want, rel_tol=1e-6)
    with pytest.raises(ValueError, match="no labelled rows"):
        forecast.takings_backtest(weather, sales, f"{scratch}/none", train_year="1999")
