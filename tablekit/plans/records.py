"""Line-oriented record files: date lists and sensor runs.

``record_lines`` holds one row per line of many small files (``file_name``, ``line_no`` from 1).

* ``dates/...`` files list one ``yyyyMMdd`` date per line. A line is valid only when it is
  exactly eight ASCII digits naming a real day; invalid lines are counted and quarantined
  instead of stopping the job.
* ``activity/.../runN/X.txt`` holds sensor feature lines and ``.../runN/y.txt`` one activity
  label per line. The i-th non-blank feature line pairs with the i-th non-blank label line of
  the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.dates import iso_weekday, parse_yyyymmdd
from tablekit.functions.features import (activity_name, parse_label, parse_vector,
                                         try_parse_label)
from tablekit.functions.text import is_blank
from tablekit.operators.classification import fit_gaussian_classes, likeliest_class
from tablekit.operators.regression import fold_of
from tablekit.operators.relational import pair_by_position
from tablekit.session import fresh_folder
from tablekit.sources.tables import load

DATES_PREFIX = "dates/"
ACTIVITY_PREFIX = "activity/"
FEATURES_FILE = "/X.txt"
LABELS_FILE = "/y.txt"


# ---------------------------------------------------------------- date lists

def date_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``dates/`` files with ``date`` parsed strictly (null when invalid)."""
    return (lines.where(F.col("file_name").startswith(DATES_PREFIX))
            .withColumn("date", parse_yyyymmdd("value")))


def count_sundays(lines: DataFrame) -> DataFrame:
    """One row ``(sundays, valid_lines, invalid_lines)``; every line counts, repeats included."""
    dated = date_lines(lines)
    valid = F.col("date").isNotNull()
    return dated.agg(
        F.count_if(valid & (iso_weekday("date") == 7)).alias("sundays"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid).alias("invalid_lines"))


def invalid_date_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, file_name, line_no, value)`` of date lines that are not valid dates."""
    return (date_lines(lines).where(F.col("date").isNull())
            .select("line_id", "file_name", "line_no", "value"))


def count_sundays_with_quarantine(lines: DataFrame, quarantine_path: str,
                                  mode: str = "errorifexists") -> DataFrame:
    """Write the invalid lines (file name and line number) to ``quarantine_path`` and count, in
    one pass: the three counts are observed over every date line while the quarantine is written.
    """
    dated = date_lines(lines)
    valid = F.col("date").isNotNull()
    counts = Observation()
    (dated.observe(counts,
                   F.count_if(valid & (iso_weekday("date") == 7)).alias("sundays"),
                   F.count_if(valid).alias("valid_lines"),
                   F.count_if(~valid).alias("invalid_lines"))
     .where(~valid)
     .select("line_id", "file_name", "line_no", "value")
     .write.mode(mode).parquet(quarantine_path))
    row = counts.get
    return lines.sparkSession.createDataFrame(
        [(row["sundays"], row["valid_lines"], row["invalid_lines"])],
        "sundays long, valid_lines long, invalid_lines long")


def weekday_date_counts(lines: DataFrame) -> DataFrame:
    """``(iso_weekday, dates)``: valid dates per ISO weekday, 1 Monday to 7 Sunday."""
    return (date_lines(lines).where(F.col("date").isNotNull())
            .groupBy(iso_weekday("date").cast("int").alias("iso_weekday"))
            .agg(F.count(F.lit(1)).alias("dates")))


# ---------------------------------------------------------------- sensor runs

def _run_files(lines: DataFrame, suffix: str) -> DataFrame:
    """Non-blank lines of the run files ending in ``suffix``, with ``run`` = name without it."""
    name = F.col("file_name")
    return (lines.where(name.startswith(ACTIVITY_PREFIX) & name.endswith(suffix))
            .where(~is_blank("value"))
            .withColumn("run", F.expr(f"left(file_name, length(file_name) - {len(suffix)})")))


def run_line_counts(lines: DataFrame) -> DataFrame:
    """``(run, feature_lines, label_lines)`` for every run; a missing file counts 0."""
    tagged = (lines.where(F.col("file_name").startswith(ACTIVITY_PREFIX))
              .where(F.col("file_name").endswith(FEATURES_FILE)
                     | F.col("file_name").endswith(LABELS_FILE))
              .withColumn("run", F.expr("left(file_name, length(file_name) - 6)"))
              .withColumn("nonblank", ~is_blank("value")))
    is_x = F.col("file_name").endswith(FEATURES_FILE)
    return tagged.groupBy("run").agg(
        F.count_if(is_x & F.col("nonblank")).alias("feature_lines"),
        F.count_if(~is_x & F.col("nonblank")).alias("label_lines"))


def mismatched_activity_runs(lines: DataFrame) -> DataFrame:
    """Runs whose feature and label files differ in non-blank line count."""
    return (run_line_counts(lines)
            .where(F.col("feature_lines") != F.col("label_lines")))


def activity_training_set(lines: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """``(run, position, label double, features array<double>)`` pairing lines by position.

    Blank lines are dropped and the rest numbered from 1 per run file in line order (chunked,
    so a very long file is not sorted by one task); the i-th feature line pairs with the i-th
    label line. Runs whose files differ in line count (or lack one file) give no rows. A field
    that is not a number fails the job.
    """
    features = _run_files(lines, FEATURES_FILE).select("run", "line_no", "value")
    labels = _run_files(lines, LABELS_FILE).select("run", "line_no", "value")
    pairs = pair_by_position(features, labels, "run", "line_no", chunk_rows)
    return pairs.select("run", "position", parse_label("right_value").alias("label"),
                        parse_vector("left_value").alias("features"))


def write_activity_training_set(lines: DataFrame, table_path: str, report_path: str,
                                mode: str = "errorifexists") -> DataFrame:
    """Write the mismatch report and the labelled set as Parquet tables; return the set read back."""
    mismatched_activity_runs(lines).write.mode(mode).parquet(report_path)
    activity_training_set(lines).write.mode(mode).parquet(table_path)
    return lines.sparkSession.read.parquet(table_path)


def activity_class_names(lines: DataFrame) -> DataFrame:
    """``(line_id, file_name, line_no, label, activity)`` per non-blank label line."""
    labels = _run_files(lines, LABELS_FILE)
    return labels.select("line_id", "file_name", "line_no",
                         try_parse_label("value").alias("label"),
                         activity_name(try_parse_label("value")).alias("activity"))


def activity_class_counts(lines: DataFrame) -> DataFrame:
    """``(label, activity, samples)``: labelled examples per class.

    Every label of a run pairs with a feature line when the run's two files have as many lines, so
    labels are counted without numbering and pairing lines.
    """
    paired = run_line_counts(lines).where("feature_lines = label_lines").select("run")
    labels = _run_files(lines, LABELS_FILE).join(paired, "run", "left_semi")
    return (labels.groupBy(parse_label("value").cast("int").alias("label"))
            .agg(F.count(F.lit(1)).alias("samples"))
            .select("label", activity_name("label").alias("activity"), "samples"))


def recognise_activities(examples: DataFrame, folds: int = 3, seed: int = 11) -> DataFrame:
    """``(run, position, label, fold, prediction)``: each example predicted by a model without it.

    ``examples`` are rows of ``activity_training_set``. Those with equally many features are
    learned together, and the examples of a fold are predicted from the other folds; ``prediction``
    is null where those hold none. The fold depends on run, position and seed alone.
    """
    folded = (examples.withColumn("fold", fold_of(["run", "position"], folds, seed))
              .withColumn("width", F.size("features")))
    models = fit_gaussian_classes(folded, ["width"], "fold", folds)
    return (folded.join(models, ["width", "fold"], "left")
            .select("run", "position", "label", "fold",
                    likeliest_class("features", "classes").alias("prediction")))


# ---------------------------------------------------------------- over a folder of tables

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "record_lines")


def count_sundays_at(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "invalid-dates")
    return count_sundays_with_quarantine(_lines(spark, folder), out)


def invalid_date_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_date_lines(_lines(spark, folder))


def weekday_date_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_date_counts(_lines(spark, folder))


def mismatched_activity_runs_at(spark: SparkSession, folder: str) -> DataFrame:
    return mismatched_activity_runs(_lines(spark, folder))


def activity_training_set_at(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "activity")
    return write_activity_training_set(_lines(spark, folder), f"{out}/examples", f"{out}/mismatched")


def recognise_activities_at(spark: SparkSession, folder: str) -> DataFrame:
    return recognise_activities(activity_training_set_at(spark, folder))


def activity_class_names_at(spark: SparkSession, folder: str) -> DataFrame:
    return activity_class_names(_lines(spark, folder))


def activity_class_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return activity_class_counts(_lines(spark, folder))


# ---------------------------------------------------------------- DuckDB statements of the same results

_DATES = """(SELECT *, CASE WHEN regexp_full_match(value, '[0-9]{8}')
                        THEN try_strptime(value, '%Y%m%d') END AS d
            FROM record_lines WHERE starts_with(file_name, 'dates/'))"""

COUNT_SUNDAYS_SQL = f"""
SELECT count(*) FILTER (WHERE d IS NOT NULL AND isodow(d) = 7) AS sundays,
       count(*) FILTER (WHERE d IS NOT NULL) AS valid_lines,
       count(*) FILTER (WHERE d IS NULL) AS invalid_lines
FROM {_DATES}
"""

INVALID_DATE_LINES_SQL = f"""
SELECT line_id, file_name, line_no, value FROM {_DATES} WHERE d IS NULL
"""

WEEKDAY_DATE_COUNTS_SQL = f"""
SELECT CAST(isodow(d) AS INT) AS iso_weekday, count(*) AS dates FROM {_DATES} WHERE d IS NOT NULL GROUP BY 1
"""

_RUN_LINES = """(SELECT *, left(file_name, length(file_name) - 6) AS run,
                   NOT regexp_full_match(value, '\\s*') AS nonblank,
                   ends_with(file_name, '/X.txt') AS is_x
            FROM record_lines
            WHERE starts_with(file_name, 'activity/')
              AND (ends_with(file_name, '/X.txt') OR ends_with(file_name, '/y.txt')))"""

MISMATCHED_ACTIVITY_RUNS_SQL = f"""
SELECT run, count(*) FILTER (WHERE is_x AND nonblank) AS feature_lines,
       count(*) FILTER (WHERE NOT is_x AND nonblank) AS label_lines
FROM {_RUN_LINES} GROUP BY run
HAVING count(*) FILTER (WHERE is_x AND nonblank) <> count(*) FILTER (WHERE NOT is_x AND nonblank)
"""

ACTIVITY_CLASS_NAMES_SQL = f"""
SELECT line_id, file_name, line_no, TRY_CAST(trim(value) AS INT) AS label,
       CASE TRY_CAST(trim(value) AS INT) WHEN 1 THEN 'WALKING' WHEN 2 THEN 'WALKING_UPSTAIRS'
            WHEN 3 THEN 'WALKING_DOWNSTAIRS' WHEN 4 THEN 'SITTING' WHEN 5 THEN 'STANDING'
            WHEN 6 THEN 'LAYING' END AS activity
FROM {_RUN_LINES} WHERE NOT is_x AND nonblank
"""

_EXAMPLES = f"""(WITH l AS (SELECT * FROM {_RUN_LINES} WHERE nonblank),
  n AS (SELECT run, is_x, value, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position FROM l),
  ok AS ({MISMATCHED_ACTIVITY_RUNS_SQL.replace('<>', '=')})
  SELECT x.run, x.position, CAST(CAST(trim(y.value) AS INT) AS DOUBLE) AS label, x.value AS xv
  FROM n x JOIN n y ON x.run = y.run AND x.position = y.position AND x.is_x AND NOT y.is_x
  WHERE x.run IN (SELECT run FROM ok))"""

ACTIVITY_CLASS_COUNTS_SQL = f"""
SELECT CAST(label AS INT) AS label,
       CASE CAST(label AS INT) WHEN 1 THEN 'WALKING' WHEN 2 THEN 'WALKING_UPSTAIRS'
            WHEN 3 THEN 'WALKING_DOWNSTAIRS' WHEN 4 THEN 'SITTING' WHEN 5 THEN 'STANDING'
            WHEN 6 THEN 'LAYING' END AS activity,
       count(*) AS samples
FROM {_EXAMPLES} e GROUP BY 1
"""

ACTIVITY_TRAINING_SET_SQL = f"""
SELECT run, position, label,
       list_transform(regexp_extract_all(xv, '\\S+'), lambda s: CAST(s AS DOUBLE)) AS features
FROM {_EXAMPLES} e
"""
