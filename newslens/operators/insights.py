"""Figures for editors and operators: when to publish, how long news lasts, whether tone
relates to reach, and how healthy the poll log is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.config import SLICES
from newslens.functions.scores import parse_score
from newslens.operators.articles import last_rows
from newslens.operators.polls import article_starts
from newslens.operators.popularity import (
    POPULARITY_DAILY_SQL,
    POPULARITY_DECILES_SQL,
    popularity_daily,
    popularity_deciles,
    tag_files,
)
from newslens.operators.ranking import global_positions


def attention_half_life(feedback: DataFrame, n_slices: int = SLICES) -> DataFrame:
    """Quartiles of the slice in which series reach half of their last value:
    (platform, topic, n_series, n_popular, p25, p50, p75).

    Series whose last value is null or not above 0 only count in ``n_series``.  There
    are at most ``n_slices`` different half-lives, so exact quartiles come from their
    counts, however many series there are."""
    last = F.col(f"TS{n_slices}")
    reached = [F.when(2 * F.col(f"TS{k}") >= last, k) for k in range(1, n_slices + 1)]
    half = F.when(last > 0, F.coalesce(*reached)).alias("half")
    counts = tag_files(feedback).select("platform", "topic", half).groupBy("platform", "topic", "half").agg(
        F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("platform", "topic")
    popular = F.when(F.col("half").isNotNull(), F.col("n")).otherwise(0)
    ranked = counts.select("*", F.sum(popular).over(group.orderBy(F.asc_nulls_last("half"))).alias("upto"),
                           F.sum(popular).over(group).alias("n_popular"))
    quartile = lambda k: F.min(F.when(4 * F.col("upto") >= k * F.col("n_popular"), F.col("half")))
    return ranked.groupBy("platform", "topic").agg(
        F.sum("n").alias("n_series"), F.max("n_popular").alias("n_popular"),
        *[quartile(k).cast("int").alias(f"p{25 * k}") for k in (1, 2, 3)])


def utc_day(time: str) -> F.Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def popularity_by_publish_hour(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Mean and median daily popularity by weekday (1 = Monday) and hour of publication:
    (platform, weekday, hour, n_articles, mean_popularity, median_popularity).

    ``news`` needs file positions.  Articles without an exact publication time are left
    out.  The median is picked by position in a distributed sort."""
    daily = popularity_daily(feedback).where(F.col("avg_popularity").isNotNull())
    by = ["platform", "weekday", "hour"]
    hour = F.pmod(F.floor(F.unix_seconds("start") / 3600), F.lit(24)).cast("int")
    rows = daily.join(article_starts(news), "IDLink").select(
        "platform", (F.weekday(utc_day("start")) + 1).alias("weekday"), hour.alias("hour"), "avg_popularity")
    ranked = global_positions(rows, by, ["avg_popularity"])
    middle = F.abs(2 * F.col("position") - F.col("group_size") - 1) <= 1
    return ranked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_articles"), F.avg("avg_popularity").alias("mean_popularity"),
        F.avg(F.when(middle, F.col("avg_popularity"))).alias("median_popularity"))


def sentiment_by_reach(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Mean title sentiment of each platform's popularity deciles: (platform, decile,
    n_articles, n_scored, title_avg).  ``news`` needs file positions; an article's last
    row gives its score."""
    scores = last_rows(news, ("IDLink", "SentimentTitle"), with_count=False).select(
        "IDLink", parse_score("SentimentTitle").alias("score"))
    return popularity_deciles(feedback).join(scores, "IDLink", "left").groupBy("platform", "decile").agg(
        F.count(F.lit(1)).alias("n_articles"), F.count("score").alias("n_scored"), F.avg("score").alias("title_avg"))


def poll_log_quality(polls: DataFrame, news: DataFrame, late_seconds: int = 6 * 3600) -> DataFrame:
    """Daily health of the poll log per platform name as stored: (day, platform, n_rows,
    n_polls, n_failed, n_unobserved, n_late, n_orphans, max_delay_seconds).

    Polls are counted per article and day before they meet the articles, so a heavily
    polled article is one row a day in that join."""
    delay = F.unix_micros("received_at") - F.unix_micros("polled_at")
    by = ["day", "platform"]
    rows = polls.withColumn("day", utc_day("polled_at"))
    per_article = rows.groupBy(*by, "IDLink").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("popularity").isNull()).alias("n_failed"),
        F.count_if(F.col("popularity") == -1).alias("n_unobserved"),
        F.count_if(delay > late_seconds * 1_000_000).alias("n_late"), F.max(delay).alias("delay"))
    known = news.select("IDLink", F.lit(True).alias("known")).distinct()
    sums = per_article.join(known, "IDLink", "left").groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_failed", "n_unobserved", "n_late")],
        F.sum(F.when(F.col("known").isNull(), F.col("n_rows")).otherwise(0)).alias("n_orphans"),
        F.floor(F.max("delay") / 1_000_000).alias("max_delay_seconds"))
    distinct = rows.select(*by, "poll_id").distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("n_polls"))
    return sums.join(distinct, by).select(*by, "n_rows", "n_polls", "n_failed", "n_unobserved", "n_late",
                                          "n_orphans", "max_delay_seconds")


# Reference SQL (DuckDB) over ``feedback``, ``popularity_polls`` and ``news`` views.
_HALF_SQL = "CASE " + " ".join(f"WHEN 2 * TS{k} >= TS{SLICES} THEN {k}" for k in range(1, SLICES + 1)) + " END"
ATTENTION_HALF_LIFE_SQL = f"""
WITH s AS (SELECT split_part(source_file, '_', 1) AS platform,
                  CASE WHEN strpos(source_file, '_') > 0
                       THEN lower(substr(source_file, strpos(source_file, '_') + 1)) END AS topic,
                  CASE WHEN TS{SLICES} > 0 THEN {_HALF_SQL} END AS half FROM feedback)
SELECT platform, topic, CAST(count(*) AS BIGINT) AS n_series, CAST(count(half) AS BIGINT) AS n_popular,
       CAST(quantile_disc(half, 0.25) AS INTEGER) AS p25, CAST(quantile_disc(half, 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(half, 0.75) AS INTEGER) AS p75
FROM s GROUP BY platform, topic
"""

POLL_LOG_QUALITY_SQL = """
WITH p AS (SELECT *, epoch_us(received_at) - epoch_us(polled_at) AS delay,
                  CAST(make_timestamp(epoch_us(polled_at)) AS DATE) AS day FROM popularity_polls)
SELECT day, platform, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT poll_id) AS BIGINT) AS n_polls,
       CAST(count(*) FILTER (WHERE popularity IS NULL) AS BIGINT) AS n_failed,
       CAST(count(*) FILTER (WHERE popularity = -1) AS BIGINT) AS n_unobserved,
       CAST(count(*) FILTER (WHERE delay > 21600000000) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE IDLink NOT IN (SELECT IDLink FROM news)) AS BIGINT) AS n_orphans,
       CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM p GROUP BY day, platform
"""

# Reference SQL (DuckDB); the ``news`` view must expose ``file_row_number``.
_LAST_NEWS_SQL = """SELECT * FROM news
      QUALIFY row_number() OVER (PARTITION BY IDLink ORDER BY file_row_number DESC) = 1"""
POPULARITY_BY_PUBLISH_HOUR_SQL = f"""
WITH l AS ({_LAST_NEWS_SQL}),
s AS (SELECT IDLink, try_strptime(PublishDate, '%Y-%m-%d %H:%M:%S') AS start FROM l
      WHERE regexp_full_match(PublishDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
SELECT platform, CAST(isodow(start) AS INTEGER) AS weekday, CAST(hour(start) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_articles, avg(avg_popularity) AS mean_popularity,
       median(avg_popularity) AS median_popularity
FROM ({POPULARITY_DAILY_SQL}) JOIN s USING (IDLink)
WHERE avg_popularity IS NOT NULL AND start IS NOT NULL GROUP BY ALL
"""

SENTIMENT_BY_REACH_SQL = f"""
WITH l AS ({_LAST_NEWS_SQL}),
s AS (SELECT IDLink, CASE WHEN regexp_full_match(trim(SentimentTitle, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                          THEN CAST(trim(SentimentTitle, ' ') AS DOUBLE) END AS score FROM l)
SELECT platform, decile, CAST(count(*) AS BIGINT) AS n_articles, CAST(count(score) AS BIGINT) AS n_scored,
       avg(score) AS title_avg
FROM ({POPULARITY_DECILES_SQL}) LEFT JOIN s USING (IDLink) GROUP BY platform, decile
"""
