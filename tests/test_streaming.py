"""Stream jobs: results against SQL over replayed tables, restarts, replays and redeliveries."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest


def _drop(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (time.time(), time.time()))
    time.sleep(0.05)


def _message_rows(rows):
    return [(t, p, o, dt.datetime(2019, 1, 1, 0, 0, s), None if k is None else k.encode(),
             None if v is None else v.encode()) for t, p, o, s, k, v in rows]


def test_interval_boundaries(spark):
    from tablekit.functions.dates import floor_to_seconds
    df = spark.createDataFrame([(dt.datetime(2019, 1, 1, 0, 0, 9, 999999),),
                                (dt.datetime(2019, 1, 1, 0, 0, 10),), (dt.datetime(1969, 12, 31, 23, 59, 55),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(floor_to_seconds("t", 10)).collect()]
    assert got == [dt.datetime(2019, 1, 1, 0, 0, 0), dt.datetime(2019, 1, 1, 0, 0, 10),
                   dt.datetime(1969, 12, 31, 23, 59, 50)]
