"""Text expressions: tokens, publication day and normalised title keys."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Split a text on each single space (U+0020).

    Empty tokens are kept: a doubled space gives an empty word and an empty text
    gives one empty token.  Case, punctuation and Unicode form are untouched, so
    'Oil', 'oil' and 'oil,' are different words.  A null text gives null.
    """
    return F.split(_col(text), " ", -1)


def text_contains(text, word) -> Column:
    """Literal, case-sensitive substring test: 'oil' is in 'soil' and the empty
    word is in every text.  No pattern syntax is interpreted."""
    return F.instr(_col(text), word) > 0


def publish_day(date) -> Column:
    """The text of a publication date before its first space.

    A value without a space is its own day (so a 'T'-separated timestamp stays
    whole); null stays null.  The date is never parsed.
    """
    return F.substring_index(_col(date), " ", 1)


_TS_FORMAT = "yyyy-MM-dd HH:mm:ssX"


def published_at(date) -> Column:
    """Timestamp of a date written exactly 'YYYY-MM-DD HH:MM:SS' (read as UTC) or
    'YYYY-MM-DD' (midnight UTC); null for any other form and for invalid dates."""
    d = _col(date)
    return (
        F.when(d.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
               F.try_to_timestamp(F.concat(d, F.lit("Z")), F.lit(_TS_FORMAT)))
        .when(d.rlike(r"^\d{4}-\d{2}-\d{2}$"),
              F.try_to_timestamp(F.concat(d, F.lit(" 00:00:00Z")), F.lit(_TS_FORMAT)))
    )


def published_at_exact(date) -> Column:
    """Timestamp (UTC) only when the date is exactly 'YYYY-MM-DD HH:MM:SS'."""
    d = _col(date)
    return F.when(d.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                  F.try_to_timestamp(F.concat(d, F.lit("Z")), F.lit(_TS_FORMAT)))


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normal form, so composed and decomposed accents compare equal.

    Spark has no built-in Unicode normaliser; this Arrow-batched helper does only
    the per-string normalisation and leaves all grouping and joining to Spark.
    """
    return text.str.normalize("NFC")


def title_key(title) -> Column:
    """Normalised title: NFC form, lower-cased, white-space runs collapsed, trimmed."""
    return F.trim(F.regexp_replace(F.lower(nfc(_col(title))), r"\s+", " "))


def word_set(text) -> Column:
    """Distinct words of an NFC-normalised, lower-cased text split on white space."""
    norm = F.trim(F.regexp_replace(F.lower(nfc(_col(text))), r"\s+", " "))
    return F.when(norm == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.split(norm, " ", -1)))


def clean_word(word) -> Column:
    """Lower-cased word with leading and trailing characters that are not letters
    or digits removed (an empty result means the token had no letter or digit)."""
    return F.regexp_replace(F.lower(_col(word)), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
