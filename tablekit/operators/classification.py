"""Gaussian class models from one aggregation pass, each leaving out one fold of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A feature's variance within a class counts as at least this share of its largest one.
MIN_VARIANCE_SHARE = 1e-6
MIN_VARIANCE = 1e-12


def fit_gaussian_classes(rows: DataFrame, group: Sequence[str], fold: str, folds: int) -> DataFrame:
    """``(*group, fold, classes)``: the classes of each group, learned from all folds but ``fold``.

    ``rows`` hold ``label`` and ``features array<double>``, equally long within a group. A class is
    its label, its log share of the rows, and mean and variance of each feature. The rows are
    read once: what they add per fold and class is small, and is then summed over the other folds.
    """
    of_fold = (rows.select(*group, fold, "label", F.posexplode("features").alias("place", "value"))
               .groupBy(*group, fold, "label", "place")
               .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                    F.var_pop("value").alias("variance")))
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda other: other != F.col(fold))
    total = F.sum("n")
    mean = F.sum(F.col("n") * F.col("mean")) / total
    square = F.sum(F.col("n") * (F.col("variance") + F.col("mean") ** 2)) / total
    features = (of_fold.withColumn(fold, F.explode(others))
                .groupBy(*group, fold, "label", "place")
                .agg(total.alias("n"), mean.alias("mean"), (square - mean ** 2).alias("variance")))
    widest = F.max("variance").over(Window.partitionBy(*group, fold, "place"))
    floored = F.greatest("variance", widest * MIN_VARIANCE_SHARE, F.lit(MIN_VARIANCE))
    classes = (features.withColumn("variance", floored)
               .groupBy(*group, fold, "label")
               .agg(F.max("n").alias("n"),
                    F.array_sort(F.collect_list(F.struct("place", "mean", "variance"))).alias("features")))
    share = F.log(F.col("n") / F.sum("n").over(Window.partitionBy(*group, fold)))
    return (classes.withColumn("log_share", share)
            .groupBy(*group, fold)
            .agg(F.collect_list(F.struct("label", "log_share", "features")).alias("classes")))


def likeliest_class(features: str, classes: str) -> Column:
    """Label of the class under which ``features`` are likeliest; null without classes."""
    def log_density(value: Column, feature: Column) -> Column:
        return -(F.log(feature["variance"]) + (value - feature["mean"]) ** 2 / feature["variance"]) / 2

    def score(known: Column) -> Column:
        densities = F.zip_with(features, known["features"], log_density)
        total = F.aggregate(densities, known["log_share"], lambda so_far, one: so_far + one)
        return F.struct(total.alias("score"), known["label"].alias("label"))

    return F.array_max(F.transform(classes, score))["label"]
