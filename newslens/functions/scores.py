"""Parsing of sentiment scores stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid score, once surrounding spaces are trimmed: a decimal number with '.' as
# the point, an optional sign and an optional exponent.  'n/a', decimal commas and
# empty strings are not valid.
SCORE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(score) -> Column:
    return F.btrim(_col(score), F.lit(" "))


def parse_score(score) -> Column:
    """The score as a double, or null when it is null or malformed (never raises)."""
    t = _trimmed(score)
    return F.when(t.rlike(SCORE_PATTERN), t.try_cast("double"))


def is_valid_score(score) -> Column:
    """True when the text is a valid score; null when the text is null."""
    return _trimmed(score).rlike(SCORE_PATTERN)


def is_padded_score(score) -> Column:
    """True for a valid score written with surrounding spaces."""
    return is_valid_score(score) & (_trimmed(score) != _col(score))
