"""Sentiment totals and means.

Scores are stored as text; only valid decimal numbers count (see
``functions.parse_score``).  Every figure of one report is computed in one
aggregate over one scan, grouped by the topic itself, so a figure can never be
labelled with another topic's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.config import TRACKED_TOPICS
from newslens.functions.scores import is_padded_score, parse_score
from newslens.functions.text import publish_day


def _scored(news: DataFrame, topics) -> DataFrame:
    return news.where(F.col("Topic").isin(list(topics))).select(
        F.col("Topic").alias("topic"),
        parse_score("SentimentTitle").alias("title_score"),
        parse_score("SentimentHeadline").alias("headline_score"))


def _mean(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def sentiment_summary(news: DataFrame, topics=TRACKED_TOPICS) -> DataFrame:
    """One row per tracked topic present: article count, valid-score counts, sums
    (0 when no valid score) and means (null when no valid score) of title and
    headline sentiment."""
    agg = _scored(news, topics).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count("title_score").alias("n_title"),
        F.coalesce(F.sum("title_score"), F.lit(0.0)).alias("title_sum"),
        F.count("headline_score").alias("n_headline"),
        F.coalesce(F.sum("headline_score"), F.lit(0.0)).alias("headline_sum"),
    )
    return agg.select(
        "topic",
        F.col("n_articles").cast("bigint").alias("n_articles"),
        F.col("n_title").cast("bigint").alias("n_title"),
        "title_sum",
        _mean("title_sum", "n_title").alias("title_avg"),
        F.col("n_headline").cast("bigint").alias("n_headline"),
        "headline_sum",
        _mean("headline_sum", "n_headline").alias("headline_avg"),
    )


def title_sentiment_sum(news: DataFrame, topics=TRACKED_TOPICS) -> DataFrame:
    return sentiment_summary(news, topics).select("topic", "title_sum")


def headline_sentiment_sum(news: DataFrame, topics=TRACKED_TOPICS) -> DataFrame:
    return sentiment_summary(news, topics).select("topic", "headline_sum")


def topic_article_counts(news: DataFrame, topics=TRACKED_TOPICS) -> DataFrame:
    return sentiment_summary(news, topics).select("topic", "n_articles")


def title_sentiment_avg(news: DataFrame, topics=TRACKED_TOPICS) -> DataFrame:
    return sentiment_summary(news, topics).select("topic", "title_avg")


def headline_sentiment_avg(news: DataFrame, topics=TRACKED_TOPICS) -> DataFrame:
    return sentiment_summary(news, topics).select("topic", "headline_avg")


def sentiment_report(news: DataFrame, topics=TRACKED_TOPICS) -> DataFrame:
    """Per field, the sums followed by the means: (field, stat, topic, value)."""
    return sentiment_long(sentiment_summary(news, topics))


def sentiment_long(summary: DataFrame) -> DataFrame:
    """The summary as labelled values: (field, stat, topic, value), sums before means."""
    return summary.select(
        "topic",
        F.inline(F.array(
            F.struct(F.lit("title").alias("field"), F.lit("sum").alias("stat"),
                     F.col("title_sum").alias("value")),
            F.struct(F.lit("headline").alias("field"), F.lit("sum").alias("stat"),
                     F.col("headline_sum").alias("value")),
            F.struct(F.lit("title").alias("field"), F.lit("avg").alias("stat"),
                     F.col("title_avg").alias("value")),
            F.struct(F.lit("headline").alias("field"), F.lit("avg").alias("stat"),
                     F.col("headline_avg").alias("value")),
        )),
    ).select("field", "stat", "topic", "value")


def sentiment_by_day(news: DataFrame, topics=TRACKED_TOPICS) -> DataFrame:
    """Per tracked topic and publication day: articles and mean valid scores."""
    rows = news.where(F.col("Topic").isin(list(topics)) & F.col("PublishDate").isNotNull()).select(
        F.col("Topic").alias("topic"), publish_day("PublishDate").alias("day"),
        parse_score("SentimentTitle").alias("t"), parse_score("SentimentHeadline").alias("h"))
    return rows.groupBy("topic", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_articles"),
        F.avg("t").alias("title_avg"), F.avg("h").alias("headline_avg"))


def sentiment_by_source(news: DataFrame, min_articles: int = 20) -> DataFrame:
    """Per outlet with at least ``min_articles`` rows: count and mean valid scores."""
    rows = news.where(F.col("Source").isNotNull()).select(
        F.col("Source").alias("source"), parse_score("SentimentTitle").alias("t"),
        parse_score("SentimentHeadline").alias("h"))
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_articles"),
        F.avg("t").alias("title_avg"), F.avg("h").alias("headline_avg"),
    ).where(F.col("n_articles") >= min_articles)


def score_quality(news: DataFrame) -> DataFrame:
    """Per topic value (null a group) and field: rows, null scores, malformed
    scores and valid scores padded with spaces."""
    fields = F.array(
        F.struct(F.lit("title").alias("field"), F.col("SentimentTitle").alias("s")),
        F.struct(F.lit("headline").alias("field"), F.col("SentimentHeadline").alias("s")),
    )
    rows = news.select(F.col("Topic").alias("topic"), F.inline(fields))
    return rows.groupBy("topic", "field").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("s").isNull()).cast("bigint").alias("n_null"),
        F.count_if(F.col("s").isNotNull() & parse_score("s").isNull()).cast("bigint")
        .alias("n_invalid"),
        F.count_if(F.coalesce(is_padded_score("s"), F.lit(False))).cast("bigint").alias("n_padded"),
    )


# Reference SQL (DuckDB).  The score pattern is the one of ``parse_score``.
_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _score_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}, ' '), '{_PATTERN}') "
            f"THEN CAST(trim({col}, ' ') AS DOUBLE) END")


_TRACKED = ", ".join(f"'{t}'" for t in TRACKED_TOPICS)

SENTIMENT_SUMMARY_SQL = f"""
SELECT topic, CAST(count(*) AS BIGINT) AS n_articles,
       CAST(count(t) AS BIGINT) AS n_title, coalesce(sum(t), 0.0) AS title_sum,
       CASE WHEN count(t) > 0 THEN coalesce(sum(t), 0.0) / count(t) END AS title_avg,
       CAST(count(h) AS BIGINT) AS n_headline, coalesce(sum(h), 0.0) AS headline_sum,
       CASE WHEN count(h) > 0 THEN coalesce(sum(h), 0.0) / count(h) END AS headline_avg
FROM (SELECT Topic AS topic, {_score_sql('SentimentTitle')} AS t,
             {_score_sql('SentimentHeadline')} AS h
      FROM news WHERE Topic IN ({_TRACKED}))
GROUP BY topic
"""

SENTIMENT_REPORT_LONG_SQL = f"""
WITH s AS ({SENTIMENT_SUMMARY_SQL})
SELECT 'title' AS field, 'sum' AS stat, topic, title_sum AS value FROM s
UNION ALL SELECT 'headline', 'sum', topic, headline_sum FROM s
UNION ALL SELECT 'title', 'avg', topic, title_avg FROM s
UNION ALL SELECT 'headline', 'avg', topic, headline_avg FROM s
"""

SENTIMENT_BY_DAY_SQL = f"""
SELECT Topic AS topic, split_part(PublishDate, ' ', 1) AS day,
       CAST(count(*) AS BIGINT) AS n_articles,
       avg({_score_sql('SentimentTitle')}) AS title_avg,
       avg({_score_sql('SentimentHeadline')}) AS headline_avg
FROM news WHERE Topic IN ({_TRACKED}) AND PublishDate IS NOT NULL
GROUP BY topic, day
"""

SENTIMENT_BY_SOURCE_SQL = f"""
SELECT Source AS source, CAST(count(*) AS BIGINT) AS n_articles,
       avg({_score_sql('SentimentTitle')}) AS title_avg,
       avg({_score_sql('SentimentHeadline')}) AS headline_avg
FROM news WHERE Source IS NOT NULL
GROUP BY Source HAVING count(*) >= 20
"""

SENTIMENT_SCORE_QUALITY_SQL = f"""
WITH r AS (SELECT Topic AS topic, 'title' AS field, SentimentTitle AS s FROM news
           UNION ALL SELECT Topic, 'headline', SentimentHeadline FROM news)
SELECT topic, field, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE s IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE s IS NOT NULL
            AND NOT regexp_full_match(trim(s, ' '), '{_PATTERN}')) AS BIGINT) AS n_invalid,
       CAST(count(*) FILTER (WHERE regexp_full_match(trim(s, ' '), '{_PATTERN}')
            AND trim(s, ' ') <> s) AS BIGINT) AS n_padded
FROM r GROUP BY topic, field
"""
