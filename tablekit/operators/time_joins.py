"""Joins by time: the last known value at a moment, and intervals that overlap.

Both cut time into stretches, so neither all rows of a key nor all pairs of a group meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_last_before(rows: DataFrame, history: DataFrame, key: str, at: str, tie: Sequence[str], name: str,
                     stretch: str = "day") -> DataFrame:
    """``rows`` with a struct ``name``: the last row of ``history`` with the same ``key``, not later by ``at``.

    Of ``history`` rows at the same moment the one greatest by ``tie`` counts. ``name`` is null where there
    is no such row or ``key`` is null. Rows are ordered within a ``stretch`` of time only; the last row of
    each stretch is carried over to the next ones in a table of one row per key and stretch.
    """
    moment = F.struct(at, *tie)
    past = history.where(F.col(key).isNotNull()).select(
        key, at, F.lit(0).alias("kind"), moment.alias("moment"), F.struct("*").alias(name))
    asked = rows.select(key, at, F.lit(1).alias("kind"), F.struct("*").alias("row"))
    moments = (past.unionByName(asked.where(F.col(key).isNotNull()), allowMissingColumns=True)
               .withColumn("stretch", F.date_trunc(stretch, at)))
    within = Window.partitionBy(key, "stretch").orderBy(at, "kind", "moment")
    earlier = Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy(key, "stretch").agg(F.max_by(name, "moment").alias("latest"))
               .withColumn("carried", F.last("latest", ignorenulls=True).over(earlier)).drop("latest"))
    found = (moments.withColumn(name, F.last(name, ignorenulls=True).over(within)).where("kind = 1")
             .join(carried, [key, "stretch"]).select("row.*", F.coalesce(name, "carried").alias(name)))
    return found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)


def overlapping_pairs(intervals: DataFrame, group: str, key: str, start: str, end: str,
                      stretch: str = "year") -> DataFrame:
    """Each unordered pair of rows with the same ``group`` whose dates [``start``, ``end``) overlap, once.

    Returns ``group``, the smaller and greater ``key`` as ``key1`` and ``key2``, and the common
    ``start`` and ``end``; a null ``end`` is open. The later of two overlapping intervals begins inside
    the other, so an interval is looked up in each ``stretch`` it reaches in which one of its group begins.
    """
    rows = intervals.select(F.col(group).alias("g"), F.col(key).alias("k"), F.col(start).alias("a"), F.col(end).alias("b"))
    stretch_of = lambda date: F.date_trunc(stretch, date)
    second = rows.select("g", F.struct("k", "a", "b").alias("two"), stretch_of("a").alias("at"))
    # Long intervals meet many stretches, which Spark can't foresee: neither join may be a broadcast.
    first = (rows.join(second.select("g", "at").distinct().hint("merge"), "g")
             .where((F.col("at") >= stretch_of("a")) & (F.col("b").isNull() | (F.col("at") < F.col("b"))))
             .select("g", F.struct("k", "a", "b").alias("one"), "at").hint("merge"))
    later = F.struct("two.a", "two.k") > F.struct("one.a", "one.k")
    return (first.join(second, ["g", "at"])
            .where(later & (F.col("one.b").isNull() | (F.col("two.a") < F.col("one.b"))))
            .select(F.col("g").alias(group), F.least("one.k", "two.k").alias(f"{key}1"),
                    F.greatest("one.k", "two.k").alias(f"{key}2"), F.col("two.a").alias(start),
                    F.least("one.b", "two.b").alias(end)))
