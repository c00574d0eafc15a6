"""Nearest stations outside the interchange, against SQL and against all pairs."""

from __future__ import annotations

import math
import random

import pytest

from tablekit.operators.places import nearest_of_another_group
from tablekit.plans import rail
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(rail.nearest_alternative_station_at(spark, folder), folder, rail.NEAREST_ALTERNATIVE_STATION_SQL)


def kilometres(a, b):
    (lon1, lat1), (lon2, lat2) = (map(math.radians, point) for point in (a, b))
    half = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def test_places_all_over_the_globe(spark):
    rng = random.Random(4)
    # A large group around one spot, lone places anywhere, and places at the date line and the poles.
    rows = [(i, 1, 139 + rng.choice((0.0, 0.01)), 35.0) for i in range(60)]
    rows += [(100 + i, 100 + i // 2, rng.uniform(-180, 180), rng.uniform(-90, 90)) for i in range(60)]
    rows += [(200, 200, 179.999, 10.0), (201, 201, -179.999, 10.0), (202, 202, 0.0, 90.0), (203, 203, 77.0, 90.0),
             (205, 205, 20.0, 20.0), (204, 204, 20.0, 20.0), (206, 205, 20.0, 20.0), (207, 207, 20.0, 20.0)]
    got = {row["id"]: row for row in nearest_of_another_group(
        spark.createDataFrame(rows, "id long, group long, lon double, lat double")).collect()}
    assert len(got) == len(rows)
    for number, group, *place in rows:
        want = min((round(kilometres(place, other[2:]), 6), other[0]) for other in rows if other[1] != group)
        assert (got[number]["nearest"], got[number]["distance_km"]) == (want[1], pytest.approx(want[0], abs=1e-5))


def test_without_another_group_there_is_no_nearest_place(spark):
    rows = spark.createDataFrame([(1, 1, 0.0, 0.0), (2, 1, 9.0, 9.0)], "id long, group long, lon double, lat double")
    assert sorted(map(tuple, nearest_of_another_group(rows).collect())) == [(1, None, None), (2, None, None)]
    assert nearest_of_another_group(rows.limit(0)).count() == 0
