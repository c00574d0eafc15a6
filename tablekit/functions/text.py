"""Column expressions over text. All run inside Spark's generated code; no Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the batch word jobs: every single space, comma and full stop. A tab is not one.
BATCH_SEPARATORS = r"[ ,.]"
# Separator of the stream word jobs: a single space; punctuation and tabs stay in tokens.
STREAM_SEPARATOR = " "

# A token made wholly of ASCII letters and digits. \A and \z anchor the whole string; `$`
# would also accept a trailing newline.
ASCII_ALNUM = r"\A[A-Za-z0-9]+\z"
# Runs of three or more of one Unicode letter, and runs of spaces or tabs.
LETTER_RUN = r"(\p{L})\1{2,}"
BLANK_RUN = r"[ \t]+"
# Maximal runs of Unicode letters, or of decimal digits.
LETTER_OR_DIGIT_RUN = r"\p{L}+|\p{Nd}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(col, pattern: str = BATCH_SEPARATORS) -> Column:
    """Array of tokens split on ``pattern``; consecutive separators give empty tokens."""
    return F.split(_col(col), pattern, -1)


def is_ascii_alnum(col) -> Column:
    """True when the token is one or more ASCII letters or digits and nothing else."""
    return _col(col).rlike(ASCII_ALNUM)


def is_nonempty(col) -> Column:
    return _col(col) != F.lit("")


def normalize_text(col) -> Column:
    """Shorten runs of one letter to two, collapse spaces and tabs to one space, trim the ends."""
    shortened = F.regexp_replace(_col(col), LETTER_RUN, "$1$1")
    collapsed = F.regexp_replace(shortened, BLANK_RUN, " ")
    return F.btrim(collapsed, F.lit(" "))


def letter_digit_tokens(col) -> Column:
    """Array of the maximal letter runs and digit runs of ``col``, in order."""
    return F.regexp_extract_all(_col(col), F.lit(LETTER_OR_DIGIT_RUN), F.lit(0))


def is_blank(col) -> Column:
    """True for an empty line or one of only spaces and tabs (and other white space)."""
    return _col(col).rlike(r"\A\s*\z")
