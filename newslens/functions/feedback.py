"""Expressions over feedback series and poll records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslens.config import SLICES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def platform_of(source_file) -> Column:
    """Platform named by a feedback file: the part before the first '_'."""
    return F.substring_index(_col(source_file), "_", 1)


def topic_of(source_file) -> Column:
    """Topic named by a feedback file: the part after the first '_', lower-cased.

    Null when the name has no '_'.
    """
    sf = _col(source_file)
    return F.when(F.instr(sf, "_") > 0, F.lower(F.substring(sf, F.instr(sf, "_") + 1, 1 << 20)))


def slice_array(n_slices: int = SLICES, stride: int = 1) -> Column:
    """The slice columns TS<stride> ... TS<n_slices> as one array column."""
    return F.array(*[F.col(f"TS{k}") for k in range(stride, n_slices + 1, stride)])


def normalize_platform(platform) -> Column:
    """Canonical platform name; null for an unknown platform.

    Trimmed and case-insensitive: 'facebook' -> 'Facebook', 'googleplus' or
    'google+' -> 'GooglePlus', 'linkedin' -> 'LinkedIn'.
    """
    p = F.lower(F.trim(_col(platform)))
    return (
        F.when(p == "facebook", F.lit("Facebook"))
        .when(p.isin("googleplus", "google+"), F.lit("GooglePlus"))
        .when(p == "linkedin", F.lit("LinkedIn"))
    )


def decimal_text(value) -> Column:
    """A double written in plain decimal notation that reads back as the same double.

    Spark's own cast is the shortest round-trip form but switches to exponent
    notation outside [1e-3, 1e7); those values are written through a decimal
    with trailing zeros removed instead.
    """
    v = _col(value)
    plain = v.cast("string")
    wide = F.regexp_replace(
        F.regexp_replace(v.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0")
    return F.when(v.isNull(), F.lit(None).cast("string")).when(
        (F.abs(v) >= 1e7) | ((F.abs(v) < 1e-3) & (v != 0)), wide).otherwise(plain)


def article_label(idlink) -> Column:
    """'ID' followed by the article id in decimal, as in the popularity reports."""
    return F.concat(F.lit("ID"), _col(idlink).cast("string"))
