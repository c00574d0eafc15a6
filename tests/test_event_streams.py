"""Event streams that stop and go on: results come once they are final, and only once."""

from __future__ import annotations

from datetime import datetime, timedelta

from tablekit.streaming import events as live

EVENT = "event_id long, user_id long, ts timestamp_ntz, event_type string"
START = datetime(2024, 3, 1)


def at(minutes):
    return START + timedelta(minutes=minutes)


def arrive(spark, folder, rows):
    spark.createDataFrame([(i, user, None if m is None else at(m), kind) for i, user, m, kind in rows], EVENT).coalesce(1).write.mode("append").parquet(folder)


def test_visits_are_delivered_when_they_are_over(spark, scratch):
    def delivered():
        live.user_visits(spark.readStream.schema(EVENT).parquet(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/state")
        return sorted(tuple(row) for row in live.read_delivered(spark, f"{scratch}/out", live.VISITS).collect())

    # Made-up events: one redelivered, one without a user, one without a time, two exactly 30 minutes apart.
    arrive(spark, f"{scratch}/in", [(1, 7, 0, "view"), (1, 7, 0, "view"), (2, 7, 30, "purchase"), (3, None, 5, "view"),
                                    (4, 7, None, "view"), (5, 8, 35, "view")])
    assert delivered() == []
    arrive(spark, f"{scratch}/in", [(6, 8, 60, "view"), (6, 9, 90, "view")])
    first = (7, at(0), at(30), 2, 1)
    assert delivered() == [first]
    arrive(spark, f"{scratch}/in", [(9, 9, 500, "view")])
    assert delivered() == [first, (8, at(35), at(60), 2, 0), (9, at(90), at(90), 1, 0)]


def test_purchases_wait_for_their_clicks(spark, scratch):
    def delivered():
        stream = lambda kind: spark.readStream.schema(EVENT).parquet(f"{scratch}/in").where(f"event_type = '{kind}'")
        live.purchase_clicks(stream("purchase"), stream("click"), f"{scratch}/out", f"{scratch}/state", span="1 hour")
        rows = live.read_delivered(spark, f"{scratch}/out", live.PURCHASE_CLICKS).collect()
        return sorted((row.purchase_id, row.click_id or 0, row.clicked_at or START) for row in rows)

    arrive(spark, f"{scratch}/in", [(1, 7, 0, "click"), (2, 7, 60, "purchase"), (3, 7, 61, "purchase"), (4, 7, 61, "click")])
    assert delivered() == [(2, 1, at(0)), (3, 4, at(61))]
    arrive(spark, f"{scratch}/in", [(5, 8, 62, "purchase"), (5, 8, 62, "purchase"), (6, 7, 62, "click")])
    assert delivered() == [(2, 1, at(0)), (3, 4, at(61))]
    arrive(spark, f"{scratch}/in", [(7, 1, 900, "click"), (8, 2, 900, "purchase")])
    assert delivered() == [(2, 1, at(0)), (3, 4, at(61)), (5, 0, START)]
