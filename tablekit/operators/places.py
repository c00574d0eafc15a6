"""Nearest places on the globe, found through cells that grow until they are sure to hold the answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import checkpoint_root

EARTH_KM = 6371.0
# Cells have edges of 2^-FINEST earth radii at first (1.6 km) and four times the edge in every further round.
FINEST = 12
SPOT = ["x", "y", "z"]


def on_sphere(lon: str, lat: str) -> list[Column]:
    """Coordinates in space, in earth radii, of a point given in degrees."""
    east, north = F.radians(lon), F.radians(lat)
    # Adding 0.0 turns -0.0 into 0.0, so equal points have equal coordinates.
    return [(value + 0.0).alias(axis) for axis, value in
            zip(SPOT, (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north)))]


def nearest_of_another_group(points: DataFrame) -> DataFrame:
    """``(id, nearest, distance_km)`` for each row of ``points(id, group, lon, lat)``.

    ``nearest`` is the id of the closest point of another group, along the surface of the earth; the smallest
    id wins among points equally near (to a micrometre). Both are null if there is no other group.

    A point is compared with those of its own and all adjacent cells. What is found within one cell's edge
    cannot be beaten from outside, so the point is done; the others go on with larger cells, at most
    until a cell spans the earth. Points of a group at one spot are looked up once, and a spot offers only
    its two smallest ids of different groups, so crowds at one spot cost no more than single points.
    """
    checkpoint_root(points.sparkSession)
    placed = points.select("id", "group", *on_sphere("lon", "lat")).checkpoint()
    spots = placed.groupBy("group", *SPOT).agg(F.min("id").alias("id")).checkpoint()
    offered = (spots.withColumn("rank", F.row_number().over(Window.partitionBy(*SPOT).orderBy("id")))
               .where("rank <= 2")
               .select(F.col("group").alias("other"), F.col("id").alias("nearest"), F.struct(*SPOT).alias("there"))
               .checkpoint())
    chord = F.sqrt(sum((F.pow(F.col(axis) - F.col("there")[axis], F.lit(2.0)) for axis in SPOT), F.lit(0.0)))
    distance = 2 * EARTH_KM * F.asin(F.least(F.col("chord") / 2, F.lit(1.0)))
    steps = F.lit([-1, 0, 1])
    open_spots, found = spots.drop("id"), []
    for power in range(-FINEST, 3, 2):
        edge = 2.0 ** power
        asked = open_spots
        for axis in SPOT:
            asked = (asked.withColumn("step", F.explode(steps))
                     .withColumn(f"c{axis}", F.floor(F.col(axis) / edge) + F.col("step")).drop("step"))
        cells = offered.select("*", *[F.floor(F.col("there")[axis] / edge).alias(f"c{axis}") for axis in SPOT])
        best = (asked.join(cells, [f"c{axis}" for axis in SPOT]).where(F.col("group") != F.col("other"))
                .withColumn("chord", chord).withColumn("distance_km", distance)
                .groupBy("group", *SPOT)
                .agg(F.min(F.struct(F.round("distance_km", 9).alias("rounded"), "nearest", "distance_km", "chord"))
                     .alias("best"))
                # A hair less than the edge, so that points as near just outside cannot matter either.
                .where(F.col("best.chord") <= edge * (1 - 1e-9))
                .select("group", *SPOT, "best.nearest", "best.distance_km").checkpoint())
        found.append(best)
        open_spots = open_spots.join(best, ["group", *SPOT], "left_anti").checkpoint()
        if open_spots.isEmpty():
            break
    answers = found[0]
    for more in found[1:]:
        answers = answers.unionByName(more)
    return placed.join(answers, ["group", *SPOT], "left").select("id", "nearest", "distance_km")
