"""What an outlet's other articles had reached when a new one appeared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.config import PLATFORMS
from newslens.functions.text import published_at_exact
from newslens.operators.articles import last_rows
from newslens.operators.polls import CLEAN_POLLS_SQL

_DAY_MICROS = 24 * 3600 * 1_000_000
_READING = "struct<polled_at:timestamp,popularity:bigint,IDLink:bigint>"


def _latest_two(moments: DataFrame, readings: DataFrame, by: list[str]) -> DataFrame:
    """``moments`` (by, at, ...) with the latest reading strictly before ``at`` as ``latest``
    and the latest one of any other article as ``other``.  ``readings`` has (by, at, reading).

    One sort serves both: the reading before a run of readings of one article is the latest
    of another one for as long as the run lasts."""
    rows = moments.unionByName(readings, allowMissingColumns=True)
    order = Window.partitionBy(*by).orderBy(
        "at", F.col("reading").isNotNull(), F.col("reading.popularity"), F.col("reading.IDLink").desc())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("latest", F.last("reading", ignorenulls=True).over(before))
    new_run = F.when(F.col("reading.IDLink") != F.col("latest.IDLink"), F.col("latest"))
    return rows.withColumn("new_run", new_run).withColumn("other", F.last("new_run", ignorenulls=True).over(before)).where(
        F.col("reading").isNull()).drop("reading", "new_run")


def outlet_reach_at_publication(news: DataFrame, polls: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """(IDLink, platform, source, published_at, read_IDLink, polled_at, popularity): for each
    article and platform the latest reading of another article of the same outlet before the
    article appeared; ties go to the greatest popularity, then the smallest IDLink.

    ``news`` needs file positions; ``polls`` are clean.  Articles without an outlet or an
    exact publication time are left out.  The readings of an outlet are sorted by day, so a
    large outlet is spread over many tasks.  What a day needs from earlier ones is two
    readings, found among the last two articles read on each day."""
    latest = last_rows(news, ("IDLink", "Source", "PublishDate"), with_count=False).where(F.col("Source").isNotNull())
    outlets = latest.select("IDLink", F.col("Source").alias("source"), published_at_exact("PublishDate").alias("published_at"))
    day = F.floor(F.col("at") / F.lit(_DAY_MICROS)).alias("day")
    articles = outlets.where(F.col("published_at").isNotNull()).select(
        "*", F.explode(F.array(*map(F.lit, platforms))).alias("platform"), F.unix_micros("published_at").alias("at")).select("*", day)
    readings = polls.where(F.col("popularity") != -1).join(outlets.select("IDLink", "source"), "IDLink").select(
        "source", "platform", F.unix_micros("polled_at").alias("at"),
        F.struct("polled_at", "popularity", "IDLink").cast(_READING).alias("reading")).select("*", day)

    group = ["source", "platform"]
    per_article = readings.groupBy(*group, "day", "reading.IDLink").agg(
        F.max(F.struct("at", "reading.popularity")).alias("last"), F.max_by("reading", F.struct("at", "reading.popularity")).alias("reading"))
    newest = Window.partitionBy(*group, "day").orderBy(F.desc("last"), "IDLink")
    ends = per_article.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= 2).select(
        *group, F.col("last.at").alias("at"), "reading")
    days = articles.select(*group, "day").distinct().withColumn("at", F.col("day") * F.lit(_DAY_MICROS))
    earlier = _latest_two(days, ends, group).select(*group, "day", F.explode(F.array("latest", "other")).alias("reading")).where(
        F.col("reading").isNotNull()).withColumn("at", F.unix_micros("reading.polled_at"))

    found = _latest_two(articles, readings.unionByName(earlier), [*group, "day"])
    read = F.when(F.col("latest.IDLink") == F.col("IDLink"), F.col("other")).otherwise(F.col("latest"))
    return found.withColumn("read", read).select(
        "IDLink", "platform", "source", "published_at", F.col("read.IDLink").alias("read_IDLink"),
        F.col("read.polled_at").alias("polled_at"), F.col("read.popularity").alias("popularity"))


# Reference SQL (DuckDB); the ``news`` view must expose ``file_row_number``.
OUTLET_REACH_AT_PUBLICATION_SQL = f"""
WITH a AS (SELECT IDLink, Source AS source, CASE WHEN regexp_full_match(PublishDate,
                  '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN timezone('UTC', try_strptime(PublishDate, '%Y-%m-%d %H:%M:%S')) END AS published_at
           FROM news QUALIFY row_number() OVER (PARTITION BY IDLink ORDER BY file_row_number DESC) = 1),
r AS (SELECT c.*, a.source FROM ({CLEAN_POLLS_SQL}) c JOIN a USING (IDLink) WHERE c.popularity <> -1)
SELECT a.IDLink, p.platform, a.source, a.published_at, r.IDLink AS read_IDLink, r.polled_at, r.popularity
FROM a CROSS JOIN (VALUES ('Facebook'), ('GooglePlus'), ('LinkedIn')) p(platform)
LEFT JOIN r ON r.source = a.source AND r.platform = p.platform AND r.IDLink <> a.IDLink AND r.polled_at < a.published_at
WHERE a.source IS NOT NULL AND a.published_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.IDLink, p.platform
                           ORDER BY r.polled_at DESC NULLS LAST, r.popularity DESC, r.IDLink) = 1
"""
