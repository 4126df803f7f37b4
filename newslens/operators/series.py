"""Shape and quality of the 48-hour feedback series.

A series is cumulative popularity at the end of each 20-minute slice; -1 means
"not observed".  These operators reshape it (long form), check it (quality,
duplicate keys) and derive per-hour gains from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.config import HOUR_STRIDE, PLATFORMS, SLICES
from newslens.functions.feedback import platform_of, slice_array, topic_of
from newslens.operators.popularity import tag_files


def slices_long(feedback: DataFrame, stride: int = HOUR_STRIDE, n_slices: int = SLICES,
                value_name: str = "value") -> DataFrame:
    """One row per feedback row and sampled slice k = stride, 2*stride, ... n_slices:
    (platform, topic, IDLink, slice, value); repeated rows and nulls kept."""
    cells = F.array(*[F.struct(F.lit(k).alias("slice"), F.col(f"TS{k}").alias(value_name))
                      for k in range(stride, n_slices + 1, stride)])
    return tag_files(feedback).select("platform", "topic", "IDLink", F.inline(cells)).select(
        "platform", "topic", "IDLink", F.col("slice").cast("int").alias("slice"),
        F.col(value_name).cast("bigint").alias(value_name))


def valid_platform_file(source_file="source_file", platforms=PLATFORMS) -> F.Column:
    """True when a file name has a '_' and names a known platform before it."""
    sf = F.col(source_file)
    return (F.instr(sf, "_") > 0) & platform_of(sf).isin(list(platforms))


def feedback_long(feedback: DataFrame, platforms=PLATFORMS, n_slices: int = SLICES) -> DataFrame:
    """Every slice of every row of a known platform's file, as
    (platform, topic, IDLink, slice, popularity); 144 rows per input row."""
    ok = feedback.where(valid_platform_file("source_file", platforms))
    return slices_long(ok, 1, n_slices, "popularity")


def feedback_quarantine(feedback: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Rows of files that name no known platform, with the reason."""
    sf = F.col("source_file")
    bad = feedback.where(~F.coalesce(valid_platform_file("source_file", platforms), F.lit(False)))
    return bad.withColumn("reason", F.when(F.instr(sf, "_") == 0, "file name has no '_'")
                          .otherwise("unknown platform"))


def _unique_keys(feedback: DataFrame, n_slices: int = SLICES) -> DataFrame:
    """Rows whose (source_file, IDLink) occurs exactly once, with the series as
    ``ts`` (array of n_slices values)."""
    per_key = feedback.groupBy("source_file", "IDLink").agg(
        F.count(F.lit(1)).alias("_n"), F.any_value(slice_array(n_slices)).alias("ts"))
    return per_key.where(F.col("_n") == 1).select(
        platform_of("source_file").alias("platform"), topic_of("source_file").alias("topic"),
        "IDLink", "ts")


def _hour_gains(hours: int):
    """Array of (hour, gain) with gain = TS(3h) - TS(3h-3), TS0 = 0, null when
    either value is -1 or null."""
    def gain(h):
        cur = F.col("ts")[HOUR_STRIDE * h - 1]
        prev = F.lit(0).cast("bigint") if h == 1 else F.col("ts")[HOUR_STRIDE * (h - 1) - 1]
        return F.when((cur != -1) & (prev != -1), cur - prev)
    return F.array(*[F.struct(F.lit(h).alias("hour"), gain(h).alias("gain"))
                     for h in range(1, hours + 1)])


def popularity_increments(feedback: DataFrame, n_slices: int = SLICES) -> DataFrame:
    """Popularity gained in each hour by keys that occur once in their file:
    (platform, topic, IDLink, hour, gain); drops (negative gains) are kept."""
    hours = n_slices // HOUR_STRIDE
    return _unique_keys(feedback, n_slices).select(
        "platform", "topic", "IDLink", F.inline(_hour_gains(hours))).select(
        "platform", "topic", "IDLink", F.col("hour").cast("int").alias("hour"),
        F.col("gain").cast("bigint").alias("gain"))


def peak_hour(feedback: DataFrame, n_slices: int = SLICES) -> DataFrame:
    """Hour with the largest gain per key with at least one gain (ties to the
    earliest hour), computed row by row from the series."""
    hours = n_slices // HOUR_STRIDE
    known = F.filter(_hour_gains(hours), lambda x: x["gain"].isNotNull())
    best = F.array_max(F.transform(known, lambda x: F.struct(x["gain"].alias("g"),
                                                             (-x["hour"]).alias("nh"))))
    rows = _unique_keys(feedback, n_slices).select("platform", "topic", "IDLink",
                                                   best.alias("b"))
    return rows.where(F.col("b").isNotNull()).select(
        "platform", "topic", "IDLink", (-F.col("b.nh")).cast("int").alias("peak_hour"),
        F.col("b.g").cast("bigint").alias("peak_gain"))


def first_observed_slice(feedback: DataFrame, n_slices: int = SLICES) -> DataFrame:
    """First observed slice and the values at 24 and 48 hours, per key that occurs
    once in its file."""
    observed = F.transform("ts", lambda x: F.coalesce(x != -1, F.lit(False)))
    pos = F.array_position(observed, True)
    return _unique_keys(feedback, n_slices).select(
        "platform", "topic", "IDLink",
        F.when(pos > 0, pos).cast("int").alias("first_slice"),
        F.col("ts")[71].alias("at_24h"), F.col("ts")[n_slices - 1].alias("at_48h"))


def feedback_quality(feedback: DataFrame, n_slices: int = SLICES) -> DataFrame:
    """Per file: rows, all-unobserved rows, late starts, rows with nulls and rows
    whose observed values decrease somewhere."""
    ts = slice_array(n_slices)
    seen = F.filter(ts, lambda x: x.isNotNull() & (x != -1))
    n_prev = F.greatest(F.size(seen) - 1, F.lit(0))
    drops = F.exists(F.zip_with(F.slice(seen, 2, n_prev), F.slice(seen, 1, n_prev),
                                lambda cur, prev: cur < prev), lambda d: d)
    rows = feedback.select(
        "source_file",
        F.forall(ts, lambda x: x == -1).alias("all_unobserved"),
        ((F.col("TS1") == -1) & F.exists(F.slice(ts, 2, n_slices - 1), lambda x: x != -1))
        .alias("late_start"),
        F.exists(ts, lambda x: x.isNull()).alias("with_null"),
        drops.alias("decreasing"),
    )
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.coalesce("all_unobserved", F.lit(False))).cast("bigint")
        .alias("n_all_unobserved"),
        F.count_if(F.coalesce("late_start", F.lit(False))).cast("bigint").alias("n_late_start"),
        F.count_if("with_null").cast("bigint").alias("n_with_null"),
        F.count_if("decreasing").cast("bigint").alias("n_decreasing"),
    )


def duplicate_ids(feedback: DataFrame, n_slices: int = SLICES) -> DataFrame:
    """(source_file, IDLink) keys with more than one row: rows, distinct rows
    (nulls equal) and whether the copies conflict."""
    per_key = feedback.groupBy("source_file", "IDLink").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(slice_array(n_slices)).cast("bigint").alias("n_distinct"))
    return per_key.where(F.col("n_rows") > 1).withColumn(
        "conflicting", F.col("n_distinct") > 1)


# Reference SQL (DuckDB) over a ``feedback`` view.
_PLATFORM_SQL = "split_part(source_file, '_', 1)"
_TOPIC_SQL = ("CASE WHEN strpos(source_file, '_') > 0 "
              "THEN lower(substr(source_file, strpos(source_file, '_') + 1)) END")
_ALL = [f"TS{k}" for k in range(1, SLICES + 1)]
_UNIQUE_SQL = f"""
SELECT {_PLATFORM_SQL} AS platform, {_TOPIC_SQL} AS topic, IDLink,
       [{', '.join(_ALL)}] AS ts
FROM feedback
QUALIFY count(*) OVER (PARTITION BY source_file, IDLink) = 1
"""

FEEDBACK_LONG_SQL = f"""
SELECT {_PLATFORM_SQL} AS platform, {_TOPIC_SQL} AS topic, IDLink,
       CAST(3 * unnest(range(1, 49)) AS INTEGER) AS slice,
       CAST(unnest([{', '.join(f'TS{k}' for k in range(3, SLICES + 1, 3))}]) AS BIGINT) AS value
FROM feedback
"""

FIRST_OBSERVED_SLICE_SQL = f"""
SELECT platform, topic, IDLink,
       CAST(nullif(list_position(list_transform(ts, lambda x: coalesce(x <> -1, false)), true), 0)
            AS INTEGER) AS first_slice,
       ts[72] AS at_24h, ts[144] AS at_48h
FROM ({_UNIQUE_SQL})
"""

POPULARITY_INCREMENTS_SQL = f"""
SELECT platform, topic, IDLink, CAST(h AS INTEGER) AS hour,
       CAST(CASE WHEN cur <> -1 AND prev <> -1 THEN cur - prev END AS BIGINT) AS gain
FROM (SELECT platform, topic, IDLink, h, ts[3 * h] AS cur,
             CASE WHEN h = 1 THEN 0 ELSE ts[3 * h - 3] END AS prev
      FROM (SELECT *, unnest(range(1, 49)) AS h FROM ({_UNIQUE_SQL})))
"""

PEAK_HOUR_SQL = f"""
SELECT platform, topic, IDLink, CAST(arg_max(hour, struct_pack(g := gain, nh := -hour)) AS INTEGER)
       AS peak_hour, max(gain) AS peak_gain
FROM ({POPULARITY_INCREMENTS_SQL}) WHERE gain IS NOT NULL
GROUP BY platform, topic, IDLink
"""

FEEDBACK_QUALITY_SQL = f"""
WITH r AS (SELECT source_file, TS1, [{', '.join(_ALL)}] AS ts FROM feedback),
s AS (SELECT source_file, TS1, ts, list_filter(ts, lambda x: x IS NOT NULL AND x <> -1) AS seen FROM r)
SELECT source_file, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE list_bool_and(list_transform(ts, lambda x: coalesce(x = -1, false))))
       AS BIGINT) AS n_all_unobserved,
  CAST(count(*) FILTER (WHERE TS1 = -1 AND list_bool_or(list_transform(ts[2:], lambda x: coalesce(x <> -1, false))))
       AS BIGINT) AS n_late_start,
  CAST(count(*) FILTER (WHERE list_bool_or(list_transform(ts, lambda x: x IS NULL))) AS BIGINT)
       AS n_with_null,
  CAST(count(*) FILTER (WHERE len(seen) > 1 AND
       list_bool_or(list_transform(range(2, len(seen) + 1), lambda i: seen[i] < seen[i - 1])))
       AS BIGINT) AS n_decreasing
FROM s GROUP BY source_file
"""

FEEDBACK_DUPLICATE_IDS_SQL = f"""
SELECT source_file, IDLink, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT [{', '.join(_ALL)}]) AS BIGINT) AS n_distinct,
       count(DISTINCT [{', '.join(_ALL)}]) > 1 AS conflicting
FROM feedback GROUP BY source_file, IDLink HAVING count(*) > 1
"""

FEEDBACK_INGEST_SQL = f"""
SELECT {_PLATFORM_SQL} AS platform, {_TOPIC_SQL} AS topic, IDLink,
       CAST(unnest(range(1, {SLICES + 1})) AS INTEGER) AS slice,
       CAST(unnest([{', '.join(_ALL)}]) AS BIGINT) AS popularity
FROM feedback
WHERE strpos(source_file, '_') > 0 AND {_PLATFORM_SQL} IN ('Facebook', 'GooglePlus', 'LinkedIn')
"""
