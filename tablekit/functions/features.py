"""Column expressions that turn raw fields into model inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean day-name suffix and the two weekend day letters (Saturday, Sunday).
DAY_SUFFIX = "요일"
WEEKEND_MARKERS = ("토", "일")

# Activity classes of the sensor runs, by label code.
ACTIVITY_NAMES = {
    1: "WALKING",
    2: "WALKING_UPSTAIRS",
    3: "WALKING_DOWNSTAIRS",
    4: "SITTING",
    5: "STANDING",
    6: "LAYING",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A number in plain or exponent form. A cast alone would also take ``NaN`` and ``12d``.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _strict(text: Column, type_name: str, form: str = "") -> Column:
    """``text`` cast to ``type_name``; text that does not convert, or does not match ``form``, fails
    the job with its value, whether or not the session runs in ANSI mode."""
    value = F.when(text.rlike(form), text.try_cast(type_name))
    return F.when(text.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"not a valid {type_name}: "), text))).otherwise(value)


def weekend_flag(col, markers=WEEKEND_MARKERS) -> Column:
    """1.0 when a Korean day name marks Saturday or Sunday, else 0.0; null stays null.

    One trailing ``요일`` is removed first: every full day name ends in it, and its ``일`` would
    otherwise mark every day as a weekend. ``Sat`` and other spellings give 0.0.
    """
    stem = F.regexp_replace(_col(col), DAY_SUFFIX + r"\z", "")
    hit = None
    for m in markers:
        cond = stem.contains(m)
        hit = cond if hit is None else (hit | cond)
    return hit.cast("double")


def parse_vector(col) -> Column:
    """White-space separated numbers (plain or exponent form) as ``array<double>``.

    Any amount of spaces or tabs separates fields; leading and trailing ones are ignored. A
    field that is not a number fails the job, rather than silently becoming null.
    """
    fields = F.regexp_extract_all(_col(col), F.lit(r"\S+"), F.lit(0))
    return F.transform(fields, lambda x: _strict(x, "double", NUMBER))


def parse_label(col) -> Column:
    """Trimmed integer text as a double label; text that is not an integer fails the job."""
    return _strict(F.trim(_col(col)), "int").cast("double")


def try_parse_label(col) -> Column:
    """Trimmed integer text as an int; null when it is not an integer."""
    return F.trim(_col(col)).try_cast("int")


def activity_name(col) -> Column:
    """Activity name of a label code; null outside 1-6 and for null."""
    pairs = []
    for code, name in ACTIVITY_NAMES.items():
        pairs += [F.lit(code), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), _col(col).cast("int"))
