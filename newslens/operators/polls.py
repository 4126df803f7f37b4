"""The poll log: deduplication, current popularity, series and alerts.

Polls are delivered at least once: a poll_id may arrive several times (exact
replays and later redeliveries).  The clean log keeps each poll_id's earliest
arrival and a canonical platform name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.config import SLICES
from newslens.functions.feedback import normalize_platform
from newslens.functions.text import published_at_exact
from newslens.operators.articles import last_rows

POLL_COLUMNS = ("poll_id", "IDLink", "platform", "polled_at", "popularity", "received_at")
_SLICE_MICROS = 20 * 60 * 1_000_000
_DAY_MICROS = 24 * 3600 * 1_000_000


def first_arrivals(polls: DataFrame) -> DataFrame:
    """One row per poll_id: the copy with the earliest received_at, columns unchanged."""
    others = [c for c in POLL_COLUMNS if c != "poll_id"]
    agg = polls.groupBy("poll_id").agg(
        F.min_by(F.struct(*others), F.col("received_at")).alias("p"))
    return agg.select("poll_id", *[F.col(f"p.{c}").alias(c) for c in others])


def with_platform(polls: DataFrame) -> DataFrame:
    """Replace ``platform`` by its canonical name (null when unknown)."""
    return polls.withColumn("platform", normalize_platform("platform"))


def clean_polls(polls: DataFrame) -> DataFrame:
    """Deduplicated polls with canonical platforms; unknown platforms are left
    out (see ``poll_quarantine``)."""
    return with_platform(first_arrivals(polls)).where(F.col("platform").isNotNull())


def poll_quarantine(polls: DataFrame) -> DataFrame:
    """Deduplicated polls whose platform is unknown, with the stored name."""
    firsts = first_arrivals(polls)
    return firsts.where(normalize_platform("platform").isNull()).withColumn(
        "reason", F.lit("unknown platform"))


def latest_popularity(clean: DataFrame) -> DataFrame:
    """Per (IDLink, platform) with a non-null reading: the latest reading (ties
    to the largest value), the largest reading and the number of polls.

    Every figure is a max or a count of distinct polls, so merging batches in any
    order, or merging one twice, gives the same table."""
    readings = clean.where(F.col("popularity").isNotNull())
    agg = readings.groupBy("IDLink", "platform").agg(
        F.max(F.struct("polled_at", "popularity")).alias("last"),
        F.max("popularity").alias("max_popularity"),
        F.count(F.lit(1)).cast("bigint").alias("n_polls"))
    return agg.select("IDLink", "platform", F.col("last.polled_at").alias("latest_polled_at"),
                      F.col("last.popularity").alias("popularity"), "max_popularity", "n_polls")


def article_starts(news: DataFrame) -> DataFrame:
    """Publication time of each IDLink's last row (file order) when written
    exactly 'YYYY-MM-DD HH:MM:SS': (IDLink, start)."""
    latest = last_rows(news, ("IDLink", "PublishDate"), with_count=False)
    return latest.select("IDLink", published_at_exact("PublishDate").alias("start")).where(
        F.col("start").isNotNull())


def series_from_polls(clean: DataFrame, starts: DataFrame, n_slices: int = SLICES) -> DataFrame:
    """Rebuild 20-minute slices from readings: slice k covers
    (start + 20(k-1) min, start + 20k min]; per (IDLink, platform, slice) the
    latest reading (ties to the largest) and the number of readings.

    Articles meet their polls by IDLink and day: each article has a row for every
    day that its slices can touch, so a heavily polled article is spread over
    several tasks and polls outside its days drop out in the join."""
    day = lambda c: F.floor(F.unix_micros(c) / F.lit(_DAY_MICROS))
    days = -(-n_slices * _SLICE_MICROS // _DAY_MICROS)
    readings = clean.where(F.col("popularity").isNotNull()).withColumn("day", day("polled_at"))
    spread = starts.withColumn("day", F.explode(F.sequence(day("start"), day("start") + days)))
    joined = readings.join(spread, ["IDLink", "day"])
    diff = F.unix_micros("polled_at") - F.unix_micros("start")
    k = F.floor((diff + F.lit(_SLICE_MICROS - 1)) / F.lit(_SLICE_MICROS))
    sliced = joined.withColumn("slice", k).where(
        (F.col("slice") >= 1) & (F.col("slice") <= n_slices))
    agg = sliced.groupBy("IDLink", "platform", "slice").agg(
        F.max(F.struct("polled_at", "popularity")).alias("last"),
        F.count(F.lit(1)).cast("bigint").alias("n_readings"))
    return agg.select("IDLink", "platform", F.col("slice").cast("int").alias("slice"),
                      F.col("last.popularity").alias("popularity"), "n_readings")


def late_polls(polls: DataFrame, max_delay_seconds: int = 6 * 3600) -> DataFrame:
    """Readings received more than ``max_delay_seconds`` after they were taken,
    repeats included, with the delay in whole seconds."""
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("polled_at")) / F.lit(1_000_000))
    return polls.select("poll_id", "IDLink", "platform", "polled_at", "received_at",
                        delay.cast("bigint").alias("delay_seconds")).where(
        (F.unix_micros("received_at") - F.unix_micros("polled_at"))
        > F.lit(max_delay_seconds * 1_000_000))


def viral_alerts(clean: DataFrame, rise: int = 1000, window_seconds: int = 3600) -> DataFrame:
    """Readings whose value exceeds the smallest reading of the same article and
    platform in the preceding window [t - window, t) by at least ``rise``.

    Readings are split into window-long time buckets; each bucket also receives
    the previous bucket's readings as context, so a window never needs rows
    from further back and one heavily polled article is spread over many tasks."""
    span = window_seconds * 1_000_000
    readings = clean.where(F.col("popularity").isNotNull()).select(
        "IDLink", "platform", "poll_id", "polled_at", "popularity",
        F.unix_micros("polled_at").alias("t"))
    bucket = F.floor(F.col("t") / F.lit(span))
    copies = readings.select("*", F.explode(F.array(
        F.struct(bucket.alias("bucket"), F.lit(True).alias("target")),
        F.struct((bucket + 1).alias("bucket"), F.lit(False).alias("target")))).alias("c")).select(
        "IDLink", "platform", "poll_id", "polled_at", "popularity", "t",
        F.col("c.bucket").alias("bucket"), F.col("c.target").alias("target"))
    w = Window.partitionBy("IDLink", "platform", "bucket").orderBy("t").rangeBetween(-span, -1)
    low = copies.withColumn("low", F.min("popularity").over(w)).where(F.col("target"))
    return low.where(F.col("popularity") - F.col("low") >= rise).select(
        "IDLink", "platform", "poll_id", "polled_at",
        (F.col("popularity") - F.col("low")).cast("bigint").alias("rise"))


def poll_outages(clean: DataFrame, longest_micros: int = _SLICE_MICROS) -> DataFrame:
    """Periods of more than ``longest_micros`` between two readings of a platform that follow
    each other: (platform, started_at, ended_at, duration_seconds, n_failed).

    ``n_failed`` counts the failed polls in between.  Two readings in the same stretch of
    ``longest_micros`` are never too far apart, so the first and last reading of each stretch
    tell all outages: what is sorted grows with the time covered, not with the polls."""
    stretch = lambda c: F.floor(F.unix_micros(c) / F.lit(longest_micros))
    moments = clean.groupBy("platform", "polled_at").agg(
        F.count("popularity").alias("n_read"), F.count_if(F.col("popularity").isNull()).alias("n_failed"))
    ends = moments.where(F.col("n_read") > 0).groupBy("platform", stretch("polled_at").alias("stretch")).agg(
        F.min("polled_at").alias("ended_at"), F.max("polled_at").alias("last"))
    before = Window.partitionBy("platform").orderBy("stretch")
    length = F.unix_micros("ended_at") - F.unix_micros("started_at")
    outages = ends.select("platform", F.lag("last").over(before).alias("started_at"), "ended_at").where(length > longest_micros)

    # Failed polls meet the outages by stretch, so a long outage is several small groups.
    failed = moments.where(F.col("n_failed") > 0).select("platform", stretch("polled_at").alias("stretch"), "polled_at", "n_failed")
    spread = outages.select("platform", "started_at", "ended_at", F.explode(
        F.sequence(stretch("started_at"), stretch("ended_at"))).alias("stretch"))
    within = failed.join(spread, ["platform", "stretch"]).where(
        (F.col("polled_at") > F.col("started_at")) & (F.col("polled_at") < F.col("ended_at"))).groupBy(
        "platform", "started_at").agg(F.sum("n_failed").alias("n_failed"))
    return outages.join(within, ["platform", "started_at"], "left").select(
        "platform", "started_at", "ended_at", F.floor(length / F.lit(1_000_000)).cast("bigint").alias("duration_seconds"),
        F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"))


# Reference SQL (DuckDB) over a ``popularity_polls`` view.
_PLATFORM_SQL = ("CASE WHEN lower(trim(platform)) = 'facebook' THEN 'Facebook' "
                 "WHEN lower(trim(platform)) IN ('googleplus', 'google+') THEN 'GooglePlus' "
                 "WHEN lower(trim(platform)) = 'linkedin' THEN 'LinkedIn' END")
CLEAN_POLLS_SQL = f"""
SELECT poll_id, IDLink, {_PLATFORM_SQL} AS platform, polled_at, popularity, received_at
FROM (SELECT * FROM popularity_polls
      QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY received_at) = 1)
WHERE {_PLATFORM_SQL} IS NOT NULL
"""

LATEST_POPULARITY_SQL = f"""
SELECT IDLink, platform, max(polled_at) AS latest_polled_at,
       arg_max(popularity, struct_pack(t := polled_at, p := popularity)) AS popularity,
       max(popularity) AS max_popularity, CAST(count(*) AS BIGINT) AS n_polls
FROM ({CLEAN_POLLS_SQL}) WHERE popularity IS NOT NULL
GROUP BY IDLink, platform
"""

LATE_POLLS_SQL = """
SELECT poll_id, IDLink, platform, polled_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(polled_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM popularity_polls WHERE epoch_us(received_at) - epoch_us(polled_at) > CAST(6 * 3600 AS BIGINT) * 1000000
"""

POLL_OUTAGES_SQL = f"""
WITH c AS ({CLEAN_POLLS_SQL}),
o AS (SELECT platform, polled_at AS started_at,
             lead(polled_at) OVER (PARTITION BY platform ORDER BY polled_at) AS ended_at
      FROM c WHERE popularity IS NOT NULL)
SELECT o.platform, started_at, ended_at,
       CAST(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS duration_seconds,
       CAST(count(f.poll_id) AS BIGINT) AS n_failed
FROM o LEFT JOIN c f ON f.platform = o.platform AND f.popularity IS NULL
                    AND f.polled_at > started_at AND f.polled_at < ended_at
WHERE epoch_us(ended_at) - epoch_us(started_at) > 1200000000
GROUP BY o.platform, started_at, ended_at
"""

VIRAL_ALERTS_SQL = f"""
SELECT r.IDLink, r.platform, r.poll_id, r.polled_at,
       CAST(r.popularity - min(o.popularity) AS BIGINT) AS rise
FROM ({CLEAN_POLLS_SQL}) r JOIN ({CLEAN_POLLS_SQL}) o
  ON o.IDLink = r.IDLink AND o.platform = r.platform
 AND o.polled_at >= r.polled_at - INTERVAL 1 HOUR AND o.polled_at < r.polled_at
WHERE r.popularity IS NOT NULL AND o.popularity IS NOT NULL
GROUP BY r.IDLink, r.platform, r.poll_id, r.polled_at, r.popularity
HAVING r.popularity - min(o.popularity) >= 1000
"""

# Reference SQL (DuckDB); the ``news`` view must expose ``file_row_number``.
POLL_SERIES_RECONSTRUCTION_SQL = f"""
WITH s AS (SELECT IDLink, CASE WHEN regexp_full_match(PublishDate,
                  '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN timezone('UTC', try_strptime(PublishDate, '%Y-%m-%d %H:%M:%S')) END AS start
           FROM news QUALIFY row_number() OVER (PARTITION BY IDLink ORDER BY file_row_number DESC) = 1),
r AS (SELECT c.*, CAST(ceil((epoch_us(c.polled_at) - epoch_us(s.start)) / 1200000000.0) AS BIGINT) AS slice
      FROM ({CLEAN_POLLS_SQL}) c JOIN s USING (IDLink)
      WHERE s.start IS NOT NULL AND c.popularity IS NOT NULL)
SELECT IDLink, platform, CAST(slice AS INTEGER) AS slice,
       arg_max(popularity, struct_pack(t := polled_at, p := popularity)) AS popularity,
       CAST(count(*) AS BIGINT) AS n_readings
FROM r WHERE slice BETWEEN 1 AND {SLICES} GROUP BY IDLink, platform, slice
"""

FIRST_ARRIVALS_SQL = """
SELECT poll_id, IDLink, platform, polled_at, popularity, received_at FROM popularity_polls
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY received_at) = 1
"""
