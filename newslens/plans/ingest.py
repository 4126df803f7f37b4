"""Ingest jobs: raw article and feedback files into typed tables.

Rows that cannot be typed are kept in a quarantine table with a reason, never
dropped silently: passing rows plus quarantined rows equal the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.config import PLATFORMS, TRACKED_TOPICS
from newslens.functions.scores import parse_score
from newslens.functions.text import publish_day, published_at
from newslens.operators.series import feedback_long, feedback_quarantine
from newslens.sources.feedback import read_feedback_files
from newslens.sources.news import read_news


def typed_news(raw: DataFrame) -> DataFrame:
    """Typed article rows (all input rows, before the pass test)."""
    def as_long(c):
        # Text columns (from CSV) are cast as whole numbers; fractions become null.
        d = F.trim(F.col(c).cast("string")).try_cast("decimal(38,10)")
        return F.when(d == F.floor(d), d.cast("bigint"))

    return raw.select(
        as_long("IDLink").alias("IDLink"),
        F.col("Title").alias("title"), F.col("Headline").alias("headline"),
        F.col("Source").alias("source"), F.col("Topic").alias("topic"),
        publish_day("PublishDate").alias("publish_day"),
        published_at("PublishDate").alias("published_at"),
        parse_score("SentimentTitle").alias("sentiment_title"),
        parse_score("SentimentHeadline").alias("sentiment_headline"),
        as_long("Facebook").alias("facebook"), as_long("GooglePlus").alias("googleplus"),
        as_long("LinkedIn").alias("linkedin"),
    )


def _reason(raw: DataFrame) -> F.Column:
    d = F.trim(F.col("IDLink").cast("string")).try_cast("decimal(38,10)")
    return (F.when(F.col("IDLink").isNull(), "missing IDLink")
            .when(d.isNull() | (d != F.floor(d)), "IDLink is not a whole number")
            .when(F.col("Title").isNull(), "missing Title"))


def split_news(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed passing rows, quarantined raw rows with ``reason``)."""
    tagged = raw.withColumn("_reason", _reason(raw))
    passing = typed_news(tagged.where(F.col("_reason").isNull()))
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return passing, quarantine


def ingest_news(spark: SparkSession, path: str, out_dir: str, **csv_options) -> dict:
    """Read an article CSV (by header name, all text, doubled quotes as escapes),
    fail on missing required columns, and write ``articles`` and ``quarantine``
    Parquet tables under ``out_dir``.  Returns the row counts written."""
    raw = read_news(spark, path, fmt="csv", raw=True, **csv_options)
    passing, quarantine = split_news(raw)
    passing.write.mode("overwrite").parquet(f"{out_dir}/articles")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    written = spark.read.parquet(f"{out_dir}/articles").count()
    held = spark.read.parquet(f"{out_dir}/quarantine").count()
    return {"articles": written, "quarantine": held}


def ingest_feedback(spark: SparkSession, base: str, out_dir: str, platforms=PLATFORMS,
                    topics=TRACKED_TOPICS, **csv_options) -> dict:
    """Read the twelve '<Platform>_<Topic>.csv' files (a missing file is an
    error; fractional IDs or slices fail the job) and write the long table
    partitioned by platform and topic, plus a quarantine of unknown files."""
    wide = read_feedback_files(spark, base, platforms, topics, **csv_options)
    long = feedback_long(wide, platforms)
    long.write.mode("overwrite").partitionBy("platform", "topic").parquet(f"{out_dir}/feedback_long")
    feedback_quarantine(wide, platforms).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return {"feedback_long": spark.read.parquet(f"{out_dir}/feedback_long").count()}


# Reference SQL (DuckDB) of the typed article rows that pass validation.
_SCORE_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _score_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}, ' '), '{_SCORE_PATTERN}') "
            f"THEN CAST(trim({col}, ' ') AS DOUBLE) END")


NEWS_INGEST_SQL = f"""
SELECT IDLink, Title AS title, Headline AS headline, Source AS source, Topic AS topic,
       split_part(PublishDate, ' ', 1) AS publish_day,
       CASE WHEN regexp_full_match(PublishDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN timezone('UTC', try_strptime(PublishDate, '%Y-%m-%d %H:%M:%S'))
            WHEN regexp_full_match(PublishDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN timezone('UTC', try_strptime(PublishDate, '%Y-%m-%d')) END AS published_at,
       {_score_sql('SentimentTitle')} AS sentiment_title,
       {_score_sql('SentimentHeadline')} AS sentiment_headline,
       Facebook AS facebook, GooglePlus AS googleplus, LinkedIn AS linkedin
FROM news WHERE IDLink IS NOT NULL AND Title IS NOT NULL
"""
