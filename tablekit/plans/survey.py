"""Customer survey: mean scores overall, per ten-year age band and per gender.

Ages band by truncation toward zero (-1 joins 0, 120 stays 120); a null age is its own band.
Gender is taken exactly as stored, so ``M``, ``m`` and `` F`` are different groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.numbers import band
from tablekit.sources.tables import load

AGE_BAND_WIDTH = 10


def with_age_band(responses: DataFrame) -> DataFrame:
    return responses.withColumn("age_band", band("age", AGE_BAND_WIDTH))


def survey_summary(responses: DataFrame) -> DataFrame:
    """``(level, age_band, gender, responses, scored, score_avg)`` for three levels in one table.

    One scan: grouping sets ``()``, ``(age_band)`` and ``(gender)`` are aggregated together, and
    ``grouping_id`` tells a null age band or gender apart from the total. Grouping sets give no
    row at all for empty input, so the result is outer-joined to a one-row key for the overall
    level to keep that row (a join against a handful of aggregated rows).
    """
    grouped = (with_age_band(responses)
               .groupingSets([[], ["age_band"], ["gender"]], "age_band", "gender")
               .agg(F.count(F.lit(1)).alias("responses"),
                    F.count("score").alias("scored"),
                    F.avg("score").alias("score_avg"),
                    F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 3, F.lit("overall"))
             .when(F.col("_gid") == 1, F.lit("age_band"))
             .otherwise(F.lit("gender")))
    levels = grouped.select(level.alias("level"), "age_band", "gender", "responses", "scored",
                            "score_avg")
    overall_key = responses.sparkSession.range(1).select(
        F.lit("overall").alias("level"), F.lit(True).alias("_keep"))
    kept = levels.join(overall_key, "level", "full_outer")
    return kept.select(
        "level",
        F.col("age_band").cast("int").alias("age_band"),
        "gender",
        F.coalesce("responses", F.lit(0)).cast("long").alias("responses"),
        F.coalesce("scored", F.lit(0)).cast("long").alias("scored"),
        "score_avg")


def survey_mean_by_band_and_gender(responses: DataFrame) -> DataFrame:
    """``(age_band, gender, responses, score_avg)`` for every combination present."""
    return (with_age_band(responses)
            .groupBy("age_band", "gender")
            .agg(F.count(F.lit(1)).alias("responses"), F.avg("score").alias("score_avg")))


def survey_score_distribution(responses: DataFrame) -> DataFrame:
    """``(score, responses)``: rows per score value, null and out-of-range values included."""
    return responses.groupBy("score").agg(F.count(F.lit(1)).alias("responses"))


def survey_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    return survey_summary(load(spark, folder, "survey_responses"))


def survey_mean_by_band_and_gender_at(spark: SparkSession, folder: str) -> DataFrame:
    return survey_mean_by_band_and_gender(load(spark, folder, "survey_responses"))


def survey_score_distribution_at(spark: SparkSession, folder: str) -> DataFrame:
    return survey_score_distribution(load(spark, folder, "survey_responses"))


# ---------------------------------------------------------------- DuckDB statements of the same results

SURVEY_SUMMARY_SQL = """
WITH r AS (SELECT age - age % 10 AS age_band, gender, score FROM survey_responses)
SELECT 'overall' AS level, CAST(NULL AS INT) AS age_band, CAST(NULL AS VARCHAR) AS gender,
       count(*) AS responses, count(score) AS scored, avg(score) AS score_avg FROM r
UNION ALL
SELECT 'age_band', CAST(age_band AS INT), NULL, count(*), count(score), avg(score) FROM r GROUP BY age_band
UNION ALL
SELECT 'gender', NULL, gender, count(*), count(score), avg(score) FROM r GROUP BY gender
"""

SURVEY_MEAN_BY_BAND_AND_GENDER_SQL = """
SELECT CAST(age - age % 10 AS INT) AS age_band, gender, count(*) AS responses, avg(score) AS score_avg
FROM survey_responses GROUP BY 1, 2
"""

SURVEY_SCORE_DISTRIBUTION_SQL = """
SELECT score, count(*) AS responses FROM survey_responses GROUP BY score
"""
