"""Strict date and time parsing.

Text that does not have exactly the expected shape, or names a day or clock time that does not
exist, yields null instead of failing the job, so callers can quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly eight ASCII digits, no white space.
YYYYMMDD_SHAPE = r"\A[0-9]{8}\z"
# `yyyy-MM-dd HH:mm:ss` with ASCII digits, nothing before or after.
DATETIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(col) -> Column:
    """Date for exactly eight digits naming a real calendar day as yyyyMMdd, else null."""
    c = _col(col)
    return F.when(c.rlike(YYYYMMDD_SHAPE), F.try_to_date(c, "yyyyMMdd"))


def parse_date(col, fmt: str = "yyyyMMdd", strict: bool = True) -> Column:
    """Date parsed with ``fmt``. ``strict``: a line that does not parse fails the job (in any
    ANSI setting); otherwise it becomes null, for jobs that count or quarantine bad lines."""
    c = _col(col)
    parsed = F.try_to_date(c, fmt)
    if not strict:
        return parsed
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"not a {fmt} date: "), c))).otherwise(parsed)


def parse_datetime(col) -> Column:
    """``timestamp_ntz`` for text exactly `yyyy-MM-dd HH:mm:ss` naming a real clock time, else null.

    Built from the digit fields rather than parsed through the session time zone, so the
    result never shifts with the zone and a second of 60 is rejected rather than rolled over.
    """
    c = _col(col)

    def field(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    hour, minute, second = field(12, 2), field(15, 2), field(18, 2)
    clock_ok = (hour < 24) & (minute < 60) & (second < 60)
    return F.when(
        c.rlike(DATETIME_SHAPE) & clock_ok,
        F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), hour, minute, second))


def iso_weekday(date_col) -> Column:
    """ISO weekday, 1 for Monday to 7 for Sunday. (``dayofweek`` instead gives Sunday 1.)"""
    return F.weekday(_col(date_col)) + F.lit(1)


def offset_time(start: str, seconds_col, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """``start`` (text in ``fmt``) plus ``seconds_col`` seconds, formatted back with ``fmt``."""
    base = F.to_timestamp_ntz(F.lit(start), F.lit(fmt))
    shifted = F.timestamp_add("SECOND", _col(seconds_col), base)
    return F.date_format(shifted, fmt)


EPOCH_NTZ = "1970-01-01 00:00:00"


def floor_to_seconds(ts_col, seconds: int) -> Column:
    """``timestamp_ntz`` rounded down to a multiple of ``seconds`` since 1970-01-01 00:00:00.

    Pure microsecond arithmetic on the wall-clock value, so no time zone is involved.
    """
    epoch = F.to_timestamp_ntz(F.lit(EPOCH_NTZ))
    micros = F.timestamp_diff("MICROSECOND", epoch, _col(ts_col))
    step = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, step), epoch)
