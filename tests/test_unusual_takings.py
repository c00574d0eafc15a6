"""Unusual days against a least-squares fit per shop with numpy."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.plans import forecast
from tablekit.sources.tables import load


def plain_days(rows):
    shops = defaultdict(list)
    for row in rows:
        if np.isfinite([row["label"], *row["features"]]).all():
            shops[row["shop_id"]].append(row)
    found = {}
    for shop, days in shops.items():
        x = np.array([[1, *day["features"]] for day in days])
        y = np.array([day["label"] for day in days])
        expected = x @ np.linalg.lstsq(x, y, rcond=None)[0]
        usual = np.sqrt(((y - expected) ** 2).mean())
        for day, value in zip(days, expected):
            if abs(day["label"] - value) > max(3 * usual, 0.01):
                found[shop, day["date"]] = (day["label"], value, (day["label"] - value) / usual)
    return found


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_days_of_stored_shops(spark, request, which):
    folder = request.getfixturevalue(which)
    weather, sales = load(spark, folder, "weather_daily"), load(spark, folder, "shop_daily_sales")
    # One more shop per case: few days, and takings far larger than usual.
    sales = (sales.unionByName(sales.where("date < '2019-01-03'").withColumn("shop_id", F.lit(-1).cast("long")))
             .unionByName(sales.withColumn("shop_id", -F.col("shop_id") - 10).withColumn("sale", F.col("sale") * 1e6)))
    wanted = plain_days(forecast.weather_sales_features(weather, sales).collect())
    got = {(row[0], row[1]): row[2:] for row in forecast.unusual_takings_days(weather, sales).collect()}
    assert got.keys() == wanted.keys() and len(got) > 0
    for key, values in wanted.items():
        assert got[key] == pytest.approx(values, rel=1e-6)
