"""Daily shop takings against the weather: features, weekend flags and regression models.

Labelled rows join ``shop_daily_sales`` to ``weather_daily`` on the date as exact text
(``2019-3-7`` matches nothing padded); repeated rows in either table count once. The weather
table is one row per day, a small dimension broadcast by Spark when its size allows.

Two fitting styles are used. All-rows least squares (coefficients, in-sample error, scenario
predictions) is solved from one distributed pass of cross products. The hold-out and the
cross-validated jobs use ``pyspark.ml`` pipelines (``StandardScaler``, ``LinearRegression``,
``CrossValidator``) with the split and the folds fixed by a hash of each row's key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions.features import weekend_flag
from tablekit.operators.regression import (cross_validate, fit_linear, fold_of,
                                           normal_equations, normal_equations_by,
                                           solve_any_rank, split_side)
from tablekit.session import checkpoint_root, fresh_folder
from tablekit.sources.tables import load

FEATURES = ["avg_temp", "rainfall", "weekend"]
FEATURE_SETS = {
    "base": ["avg_temp", "rainfall", "weekend"],
    "with_snow": ["avg_temp", "rainfall", "weekend", "total_snowfall"],
}
# Order of the cross-validated candidates' features, as in the model search.
SEARCH_SETS = {
    "base": ["avg_temp", "weekend", "rainfall"],
    "with_snow": ["avg_temp", "weekend", "rainfall", "total_snowfall"],
}
SEARCH_ITERATIONS = (5, 10, 15)
KEY = ["shop_id", "date"]
SEED = 11

# Weather scenarios as (avg_temp, rainfall, weekend) for the base set ...
BASE_SCENARIOS = [("scenario_1", (15.0, 15.4, 1.0)), ("scenario_2", (20.0, 0.0, 0.0))]
# ... and as (avg_temp, rainfall, weekend, total_snowfall) for the set with snow.
SNOW_SCENARIOS = [("Usually Day", (20.0, 20.0, 0.0, 0.0)), ("Weekend", (20.0, 20.1, 1.0, 0.0)),
                  ("Cold Day", (3.0, 20.0, 0.0, 20.0))]


# ---------------------------------------------------------------- features

def weather_days(weather: DataFrame) -> DataFrame:
    """One row per weather date (rows sharing a date are exact copies), with the weekend flag."""
    return weather.distinct().withColumn("weekend", weekend_flag("day_of_week"))


def weather_weekend_flags(weather: DataFrame) -> DataFrame:
    """``(date, day_of_week, weekend)`` per distinct weather day."""
    return weather_days(weather).select("date", "day_of_week", "weekend")


def labelled_rows(weather: DataFrame, sales: DataFrame) -> DataFrame:
    """``(shop_id, date, label, avg_temp, rainfall, weekend, total_snowfall)`` complete rows."""
    days = weather_days(weather).select("date", "avg_temp", "rainfall", "weekend", "total_snowfall")
    # Rows sharing (shop_id, date) are exact copies: removing duplicate rows keeps one of each.
    takings = sales.select("shop_id", "date", F.col("sale").alias("label")).distinct()
    joined = takings.join(days, "date", "inner")
    return joined.dropna(subset=["label"] + FEATURES + ["total_snowfall"])


def weather_sales_features(weather: DataFrame, sales: DataFrame) -> DataFrame:
    """``(shop_id, date, label, features array<double>, total_snowfall)``."""
    return labelled_rows(weather, sales).select(
        "shop_id", "date", "label",
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        "total_snowfall")


def weekend_takings_uplift(weather: DataFrame, sales: DataFrame) -> DataFrame:
    """``(shop_id, weekday_days, weekend_days, weekday_mean, weekend_mean, uplift)`` per shop.

    Takings (copies once, non-null sale) joined to the day's weekend flag; days whose flag is
    null are left out. ``uplift`` is the weekend mean over the weekday mean, null when either
    mean is missing or the weekday mean is zero.
    """
    days = weather_days(weather).select("date", "weekend").where(F.col("weekend").isNotNull())
    takings = (sales.select("shop_id", "date", "sale").distinct()
               .where(F.col("sale").isNotNull()))
    joined = takings.join(days, "date", "inner")
    is_weekend = F.col("weekend") == 1.0
    per_shop = joined.groupBy("shop_id").agg(
        F.count_if(~is_weekend).alias("weekday_days"),
        F.count_if(is_weekend).alias("weekend_days"),
        F.avg(F.when(~is_weekend, F.col("sale"))).alias("weekday_mean"),
        F.avg(F.when(is_weekend, F.col("sale"))).alias("weekend_mean"))
    return per_shop.withColumn(
        "uplift", F.try_divide(F.col("weekend_mean"), F.when(F.col("weekday_mean") != 0, F.col("weekday_mean"))))


def shop_models(rows: DataFrame) -> DataFrame:
    """``(shop_id, centre, weights)``: least squares of ``label`` on ``features``, a model per shop.

    A fitted value is ``centre`` plus the weighted features. Features that are constant in a shop or follow
    from others there take no weight of their own, which changes no fitted value.
    """
    x = [F.col("features")[at] for at in range(len(FEATURES))]
    moments = rows.groupBy("shop_id").agg(
        F.array(*[F.avg(value) for value in x], F.avg("label")).alias("means"),
        F.array(*[F.covar_pop(one, other) for one in x for other in [*x, F.col("label")]]).alias("products"),
        F.array(*[F.max(value) > F.min(value) for value in x]).alias("varies"))

    def solve(means: pa.Array, products: pa.Array, varies: pa.Array) -> pa.Array:
        size = len(FEATURES)
        means = means.flatten().to_numpy().reshape(-1, size + 1)
        products = products.flatten().to_numpy().reshape(-1, size, size + 1)
        varies = varies.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        spread = np.sqrt(np.diagonal(products, axis1=1, axis2=2))
        scale = np.divide(1, spread, out=np.zeros_like(spread), where=varies & (spread > 0))
        related = products[:, :, :size] * scale[:, :, None] * scale[:, None, :]
        inverse = np.linalg.pinv(related, rcond=1e-10, hermitian=True)
        weights = scale * (inverse @ (products[:, :, size] * scale)[:, :, None])[:, :, 0]
        centre = means[:, size] - (weights * means[:, :size]).sum(1)
        return pa.StructArray.from_arrays([pa.array(centre), pa.array(list(weights), pa.list_(pa.float64()))],
                                          ["centre", "weights"])

    model = F.arrow_udf(solve, "centre DOUBLE, weights ARRAY<DOUBLE>")("means", "products", "varies")
    return moments.select("shop_id", model.alias("model")).select("shop_id", "model.*")


def unusual_takings_days(weather: DataFrame, sales: DataFrame, limit: float = 3.0,
                         min_difference: float = 0.01) -> DataFrame:
    """``(shop_id, date, sale, expected, deviation)``: days far from what a shop's own model expects.

    Every shop has a model of its own over all its days. ``deviation`` is the difference between takings and
    expectation in units of the shop's usual (root mean square) difference, negative for a bad day. Days
    beyond ``limit`` of these and ``min_difference`` in money are returned.
    """
    checkpoint_root(weather.sparkSession)
    numbers = F.concat(F.array("label"), F.col("features"))
    finite = F.forall(numbers, lambda value: F.abs(value) < F.lit(float("inf")))
    rows = weather_sales_features(weather, sales).where(finite).select("shop_id", "date", "label", "features").checkpoint()
    weighted = [F.col("weights")[at] * F.col("features")[at] for at in range(len(FEATURES))]
    fitted = (rows.join(shop_models(rows), "shop_id")
              .select("shop_id", "date", F.col("label").alias("sale"), sum(weighted, F.col("centre")).alias("expected")))
    difference = F.col("sale") - F.col("expected")
    usual = fitted.groupBy("shop_id").agg(F.sqrt(F.avg(difference * difference)).alias("usual"))
    return (fitted.join(usual, "shop_id")
            .where((F.abs(difference) > limit * F.col("usual")) & (F.abs(difference) > min_difference))
            .select("shop_id", "date", "sale", "expected", (difference / F.col("usual")).alias("deviation")))


def feature_statistics(rows: DataFrame, cols=FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and sample standard deviation per column, from one aggregation pass."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"sd_{c}")]
    row = rows.agg(*aggs).first()
    return {c: (row[f"mean_{c}"], row[f"sd_{c}"]) for c in cols}


def standardized_features(weather: DataFrame, sales: DataFrame, with_mean: bool = True) -> DataFrame:
    """``(shop_id, date, avg_temp, rainfall, weekend)`` scaled by the sample standard deviation.

    ``(x - mean) / sd`` (or ``x / sd`` without centring); 0.0 where sd is 0. The statistics are a
    handful of numbers from one pass; the scaling is a projection over the rows.
    """
    rows = labelled_rows(weather, sales)
    stats = feature_statistics(rows)
    scaled = []
    for c in FEATURES:
        mean, sd = stats[c]
        x = F.col(c) - F.lit(mean) if with_mean else F.col(c)
        scaled.append((F.lit(0.0) if not sd else x / F.lit(sd)).alias(c))
    return rows.select("shop_id", "date", *scaled)


def holdout_split(weather: DataFrame, sales: DataFrame, train_weight: float = 0.6,
                  seed: int = SEED) -> DataFrame:
    """``(shop_id, date, side)`` with side ``train`` or ``test`` fixed by the key and seed."""
    return labelled_rows(weather, sales).select("shop_id", "date",
                                                split_side(KEY, train_weight, seed).alias("side"))


# ---------------------------------------------------------------- all-rows least squares

def sales_model_coefficients(weather: DataFrame, sales: DataFrame) -> DataFrame:
    """``(feature, weight)`` for ``intercept, avg_temp, rainfall, weekend`` on raw values."""
    rows = labelled_rows(weather, sales)
    fit = fit_linear(rows, FEATURES, "label")
    out = [("intercept", fit.intercept)] + list(zip(fit.features, fit.weights))
    return rows.sparkSession.createDataFrame(out, "feature string, weight double")


def _all_rows_fits(rows: DataFrame):
    """Both candidate fits from one pass: the base set's sums are part of the larger set's."""
    cp = normal_equations(rows, FEATURE_SETS["with_snow"], "label")
    return cp, {name: solve_any_rank(cp, cols) for name, cols in FEATURE_SETS.items()}


def model_rmse(weather: DataFrame, sales: DataFrame) -> DataFrame:
    """``(feature_set, rows, rmse)``: in-sample error of each candidate's all-rows fit."""
    rows = labelled_rows(weather, sales)
    cp, fits = _all_rows_fits(rows)
    errors = rows.agg(*[
        F.sqrt(F.avg(F.pow(fit.prediction() - F.col("label"), 2))).alias(name)
        for name, fit in fits.items()]).first()
    out = [(name, cp.rows, float(errors[name])) for name in fits]
    return rows.sparkSession.createDataFrame(out, "feature_set string, rows long, rmse double")


def scenario_predictions(weather: DataFrame, sales: DataFrame) -> DataFrame:
    """``(describe, feature_set, prediction)`` for the fixed scenarios of each candidate."""
    rows = labelled_rows(weather, sales)
    _, fits = _all_rows_fits(rows)
    out = [(d, "base", fits["base"].predict(v)) for d, v in BASE_SCENARIOS]
    out += [(d, "with_snow", fits["with_snow"].predict(v)) for d, v in SNOW_SCENARIOS]
    return rows.sparkSession.createDataFrame(out, "describe string, feature_set string, prediction double")


# ---------------------------------------------------------------- pyspark.ml models

def sales_regression(weather: DataFrame, sales: DataFrame, max_iter: int = 20,
                     train_weight: float = 0.6, seed: int = SEED) -> DataFrame:
    """``(kind, name, value)``: test RMSE, two scenario predictions and weights in scaled units.

    Features are standardised (centred, sample deviation) over all rows before the hash split;
    least squares with an intercept is fitted on the train side.
    """
    spark = weather.sparkSession
    rows = (labelled_rows(weather, sales)
            .withColumn("raw", array_to_vector(F.array(*[F.col(c).cast("double") for c in FEATURES])))
            .withColumn("side", split_side(KEY, train_weight, seed))
            .select("label", "raw", "side")
            .cache())
    try:
        scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(rows)
        scaled = scaler.transform(rows)
        lr = LinearRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                              regParam=0.0, elasticNetParam=0.0, solver="normal")
        model = lr.fit(scaled.where(F.col("side") == "train"))
        test_rmse = RegressionEvaluator(metricName="rmse", labelCol="label").evaluate(
            model.transform(scaled.where(F.col("side") == "test")))
        scenarios = spark.createDataFrame([(d, list(v)) for d, v in BASE_SCENARIOS],
                                          "name string, values array<double>")
        predicted = model.transform(scaler.transform(
            scenarios.withColumn("raw", array_to_vector("values"))))
        out = [("rmse", "test", float(test_rmse))]
        out += [("prediction", r["name"], float(r["prediction"]))
                for r in predicted.select("name", "prediction").collect()]
        out += [("weight", f, float(w)) for f, w in zip(FEATURES, model.coefficients.toArray())]
        out += [("weight", "intercept", float(model.intercept))]
        return spark.createDataFrame(out, "kind string, name string, value double")
    finally:
        rows.unpersist()


def tuned_sales_forecast(weather: DataFrame, sales: DataFrame, folds: int = 3,
                         seed: int = SEED) -> DataFrame:
    """``(describe, feature_set, prediction)`` from the cross-validated choice of feature set.

    Candidates are the two feature sets (each also under iteration limits 5, 10 and 15, which an
    exact least-squares solve makes identical), scaled by the sample deviation without centring,
    fitted by least squares with an intercept. The fold of a row is fixed by a hash of its key.

    The whole search is one pass over the rows: cross products per fold (one small row per
    fold) give every candidate's fit on the other folds and its exact error on the held-out
    fold; scaling does not change least-squares predictions. The set with the lowest mean RMSE
    is refitted on all rows (the sum of the folds) and forecasts the scenarios.
    """
    rows = labelled_rows(weather, sales).withColumn("fold", fold_of(KEY, folds, seed))
    per_fold = normal_equations_by(rows, "fold", FEATURE_SETS["with_snow"], "label")
    scores = cross_validate(per_fold, SEARCH_SETS)
    chosen = min(SEARCH_SETS, key=lambda name: (scores[name], name))
    everything = None
    for cp in per_fold.values():
        everything = cp if everything is None else everything + cp
    fit = solve_any_rank(everything, FEATURE_SETS[chosen])
    out = [(d, chosen, fit.predict(v[: len(fit.features)])) for d, v in SNOW_SCENARIOS]
    return rows.sparkSession.createDataFrame(
        out, "describe string, feature_set string, prediction double")


def tuned_sales_forecast_pipeline(weather: DataFrame, sales: DataFrame, folds: int = 3,
                         seed: int = SEED, parallelism: int = 4) -> DataFrame:
    """``tuned_sales_forecast`` as a ``pyspark.ml`` model search.

    A ``Pipeline`` (VectorAssembler, StandardScaler without centring, LinearRegression) searched
    by ``CrossValidator`` over both feature sets and each iteration limit, with the fold of a row
    fixed by a hash of its key; the best candidate is refitted on all rows. This fits every
    candidate on every fold (18 fits plus the refit), each a pass over the cached rows; use it
    when the candidates are not plain least squares.
    """
    spark = weather.sparkSession
    rows = (labelled_rows(weather, sales)
            .withColumn("fold", fold_of(KEY, folds, seed))
            .select("label", "fold", *SEARCH_SETS["with_snow"])
            .cache())
    try:
        assembler = VectorAssembler(outputCol="raw")
        scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
        lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0,
                              elasticNetParam=0.0)
        grid = (ParamGridBuilder()
                .addGrid(assembler.inputCols, list(SEARCH_SETS.values()))
                .addGrid(lr.maxIter, list(SEARCH_ITERATIONS))
                .build())
        search = CrossValidator(estimator=Pipeline(stages=[assembler, scaler, lr]),
                                estimatorParamMaps=grid,
                                evaluator=RegressionEvaluator(metricName="rmse", labelCol="label"),
                                foldCol="fold", numFolds=folds, parallelism=parallelism)
        best = search.fit(rows).bestModel
        chosen_cols = best.stages[0].getInputCols()
        chosen = next(name for name, cols in SEARCH_SETS.items() if cols == chosen_cols)
        scenario_schema = T.StructType(
            [T.StructField("describe", T.StringType())]
            + [T.StructField(c, T.DoubleType()) for c in FEATURE_SETS["with_snow"]])
        scenarios = spark.createDataFrame([(d, *v) for d, v in SNOW_SCENARIOS], scenario_schema)
        return best.transform(scenarios).select(
            "describe", F.lit(chosen).alias("feature_set"), F.col("prediction").cast("double"))
    finally:
        rows.unpersist()


def fit_takings_model(rows: DataFrame, model_path: str) -> None:
    """Fit label on ``FEATURES`` and save the model, feature preparation included, as ``model_path``.

    Least squares with an intercept and no regularisation. A feature that never varies gets
    weight 0. Fails without rows.
    """
    if rows.isEmpty():
        raise ValueError("there are no labelled rows to fit the takings model to")
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="raw"),
             StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
             LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, tol=1e-12)]
    Pipeline(stages=steps).fit(rows).save(model_path)


def takings_backtest(weather: DataFrame, sales: DataFrame, model_path: str,
                     train_year: str = "2019", test_year: str = "2020") -> DataFrame:
    """``(month, rows, mean_sale, mean_forecast, rmse)`` of the test year's forecasts.

    The model is fitted on the train year alone, saved as ``model_path`` and loaded from there.
    """
    rows = labelled_rows(weather, sales)
    year = F.substring("date", 1, 4)
    fit_takings_model(rows.where(year == train_year), model_path)
    forecasts = PipelineModel.load(model_path).transform(rows.where(year == test_year))
    return (forecasts.groupBy(F.substring("date", 1, 7).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("mean_sale"),
                 F.avg("prediction").alias("mean_forecast"),
                 F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse")))


# ---------------------------------------------------------------- over a folder of tables

def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "weather_daily"), load(spark, folder, "shop_daily_sales")


def weather_weekend_flags_at(spark: SparkSession, folder: str) -> DataFrame:
    return weather_weekend_flags(load(spark, folder, "weather_daily"))


def weekend_takings_uplift_at(spark: SparkSession, folder: str) -> DataFrame:
    return weekend_takings_uplift(*_tables(spark, folder))


def unusual_takings_days_at(spark: SparkSession, folder: str) -> DataFrame:
    return unusual_takings_days(*_tables(spark, folder))


def weather_sales_features_at(spark: SparkSession, folder: str) -> DataFrame:
    return weather_sales_features(*_tables(spark, folder))


def standardized_features_at(spark: SparkSession, folder: str) -> DataFrame:
    return standardized_features(*_tables(spark, folder))


def holdout_split_at(spark: SparkSession, folder: str) -> DataFrame:
    return holdout_split(*_tables(spark, folder))


def sales_model_coefficients_at(spark: SparkSession, folder: str) -> DataFrame:
    return sales_model_coefficients(*_tables(spark, folder))


def model_rmse_at(spark: SparkSession, folder: str) -> DataFrame:
    return model_rmse(*_tables(spark, folder))


def scenario_predictions_at(spark: SparkSession, folder: str) -> DataFrame:
    return scenario_predictions(*_tables(spark, folder))


def sales_regression_at(spark: SparkSession, folder: str) -> DataFrame:
    return sales_regression(*_tables(spark, folder))


def takings_backtest_at(spark: SparkSession, folder: str) -> DataFrame:
    return takings_backtest(*_tables(spark, folder), fresh_folder(spark, "takings-model"))


def tuned_sales_forecast_at(spark: SparkSession, folder: str) -> DataFrame:
    return tuned_sales_forecast(*_tables(spark, folder))


# ---------------------------------------------------------------- DuckDB statements of the same results

_DAYS = """(SELECT date, day_of_week, avg_temp, rainfall, total_snowfall,
       CASE WHEN day_of_week IS NULL THEN NULL
            WHEN regexp_replace(day_of_week, '요일$', '') LIKE '%토%'
              OR regexp_replace(day_of_week, '요일$', '') LIKE '%일%' THEN 1.0 ELSE 0.0 END AS weekend
  FROM (SELECT DISTINCT ON (date) * FROM weather_daily ORDER BY date) w)"""

WEATHER_WEEKEND_FLAGS_SQL = f"""
SELECT date, day_of_week, CAST(weekend AS DOUBLE) AS weekend FROM {_DAYS} d
"""

_LABELLED = f"""(SELECT s.shop_id, s.date, s.sale AS label, d.avg_temp, d.rainfall,
       CAST(d.weekend AS DOUBLE) AS weekend, d.total_snowfall
  FROM (SELECT DISTINCT ON (shop_id, date) * FROM shop_daily_sales ORDER BY shop_id, date) s
  JOIN {_DAYS} d ON s.date = d.date
  WHERE s.sale IS NOT NULL AND d.avg_temp IS NOT NULL AND d.rainfall IS NOT NULL
    AND d.weekend IS NOT NULL AND d.total_snowfall IS NOT NULL)"""

WEATHER_SALES_FEATURES_SQL = f"""
SELECT shop_id, date, label, [avg_temp, rainfall, weekend] AS features, total_snowfall FROM {_LABELLED} l
"""

STANDARDIZED_FEATURES_SQL = f"""
WITH l AS (SELECT * FROM {_LABELLED} x),
s AS (SELECT avg(avg_temp) AS m1, stddev_samp(avg_temp) AS s1, avg(rainfall) AS m2,
             stddev_samp(rainfall) AS s2, avg(weekend) AS m3, stddev_samp(weekend) AS s3 FROM l)
SELECT shop_id, date,
       CASE WHEN s1 = 0 OR s1 IS NULL THEN 0.0 ELSE (avg_temp - m1) / s1 END AS avg_temp,
       CASE WHEN s2 = 0 OR s2 IS NULL THEN 0.0 ELSE (rainfall - m2) / s2 END AS rainfall,
       CASE WHEN s3 = 0 OR s3 IS NULL THEN 0.0 ELSE (weekend - m3) / s3 END AS weekend
FROM l, s
"""

WEEKEND_TAKINGS_UPLIFT_SQL = f"""
WITH t AS (SELECT DISTINCT shop_id, date, sale FROM shop_daily_sales WHERE sale IS NOT NULL),
j AS (SELECT t.shop_id, t.sale, d.weekend FROM t JOIN {_DAYS} d ON t.date = d.date WHERE d.weekend IS NOT NULL),
g AS (SELECT shop_id,
             count(*) FILTER (WHERE weekend <> 1.0) AS weekday_days,
             count(*) FILTER (WHERE weekend = 1.0) AS weekend_days,
             avg(sale) FILTER (WHERE weekend <> 1.0) AS weekday_mean,
             avg(sale) FILTER (WHERE weekend = 1.0) AS weekend_mean
      FROM j GROUP BY shop_id)
SELECT *, CASE WHEN weekday_mean <> 0 THEN weekend_mean / weekday_mean END AS uplift FROM g
"""
