"""Per-article popularity from the wide 48-hour series.

The hourly figure samples every third slice (TS3, TS6, ..., TS144) and the daily
figure every 72nd (TS72, TS144).  The divisor is the fixed number of samples, so
rows that share an IDLink within a file add up; values are used as they are,
-1 and negatives included; one null sampled cell makes the article's figure null.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.config import DAY_STRIDE, HOUR_STRIDE, SLICES
from newslens.functions.feedback import article_label, decimal_text, platform_of, topic_of
from newslens.operators.ranking import global_positions

GRAINS = {"hour": HOUR_STRIDE, "day": DAY_STRIDE}


def tag_files(feedback: DataFrame) -> DataFrame:
    """Add ``platform`` (file name before '_') and ``topic`` (after '_', lower-cased)."""
    return feedback.withColumn("platform", platform_of("source_file")).withColumn(
        "topic", topic_of("source_file"))


def popularity(feedback: DataFrame, stride: int = HOUR_STRIDE, n_slices: int = SLICES) -> DataFrame:
    """Average sampled popularity per (platform, topic, IDLink)."""
    cols = [F.col(f"TS{k}") for k in range(stride, n_slices + 1, stride)]
    row_sum = reduce(add, cols)
    rows = tag_files(feedback).select("platform", "topic", "IDLink", row_sum.alias("s"))
    agg = rows.groupBy("platform", "topic", "IDLink").agg(
        F.sum("s").alias("total"), F.count_if(F.col("s").isNull()).alias("n_null"))
    return agg.select(
        "platform", "topic", "IDLink",
        F.when(F.col("n_null") == 0, F.col("total") / F.lit(len(cols))).cast("double")
        .alias("avg_popularity"))


def popularity_hourly(feedback: DataFrame) -> DataFrame:
    return popularity(feedback, HOUR_STRIDE)


def popularity_daily(feedback: DataFrame) -> DataFrame:
    return popularity(feedback, DAY_STRIDE)


def popularity_both(feedback: DataFrame) -> DataFrame:
    """Hourly and daily averages in one scan and one aggregate:
    (platform, topic, grain, IDLink, avg_popularity)."""
    hour = [F.col(f"TS{k}") for k in range(HOUR_STRIDE, SLICES + 1, HOUR_STRIDE)]
    day = [F.col(f"TS{k}") for k in range(DAY_STRIDE, SLICES + 1, DAY_STRIDE)]
    grains = F.array(
        F.struct(F.lit("hour").alias("grain"), reduce(add, hour).alias("s")),
        F.struct(F.lit("day").alias("grain"), reduce(add, day).alias("s")),
    )
    rows = tag_files(feedback).select("platform", "topic", "IDLink", F.inline(grains))
    agg = rows.groupBy("platform", "topic", "grain", "IDLink").agg(
        F.sum("s").alias("total"), F.count_if(F.col("s").isNull()).alias("n_null"))
    divisor = F.when(F.col("grain") == "hour", F.lit(float(len(hour)))).otherwise(
        F.lit(float(len(day))))
    return agg.select("platform", "topic", "grain", "IDLink",
                      F.when(F.col("n_null") == 0, F.col("total") / divisor).alias(
                          "avg_popularity"))


def sort_by_article(popularity_rows: DataFrame) -> DataFrame:
    """Order per-article figures by platform, topic and numeric IDLink."""
    return popularity_rows.orderBy("platform", "topic", "IDLink")


def report_line(idlink, value) -> F.Column:
    """'ID<id>:<average>' with the average in plain decimal notation."""
    return F.concat(article_label(idlink), F.lit(":"), decimal_text(value))


def popularity_report(feedback: DataFrame) -> DataFrame:
    """Both grains with their report lines: (platform, topic, grain, IDLink,
    avg_popularity, line); a null average gives a null line."""
    both = popularity_both(feedback)
    return both.select("platform", "topic", "grain", "IDLink", "avg_popularity",
                       report_line("IDLink", "avg_popularity").alias("line"))


def popularity_lines(feedback: DataFrame) -> DataFrame:
    """Report lines with their 1-based place ``seq`` in each (platform, grain)
    report, ordered by topic and then numeric IDLink."""
    rows = popularity_report(feedback).where(F.col("avg_popularity").isNotNull())
    ranked = global_positions(rows, ["platform", "grain"], ["topic", "IDLink"])
    return ranked.select("platform", "grain", "topic", "IDLink",
                         F.col("position").alias("seq"), "line")


def popularity_by_topic_platform(feedback: DataFrame) -> DataFrame:
    """Per platform and topic over non-null daily averages: count, mean, maximum
    and share of zeros."""
    daily = popularity_daily(feedback).where(F.col("avg_popularity").isNotNull())
    return daily.groupBy("platform", "topic").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_articles"),
        F.avg("avg_popularity").alias("mean_avg"),
        F.max("avg_popularity").alias("max_avg"),
        F.avg(F.when(F.col("avg_popularity") == 0, 1.0).otherwise(0.0)).alias("zero_share"))


def popularity_deciles(feedback: DataFrame) -> DataFrame:
    """Decile of each non-null daily average within its platform (all topics),
    by ascending average, then topic, then IDLink."""
    daily = popularity_daily(feedback).where(F.col("avg_popularity").isNotNull())
    ranked = global_positions(daily, ["platform"], ["avg_popularity", "topic", "IDLink"])
    return ranked.select(
        "platform", "topic", "IDLink",
        (F.floor(F.lit(10) * (F.col("position") - 1) / F.col("group_size")) + 1).cast("int")
        .alias("decile"))


def approx_popularity_quantiles(feedback: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the daily averages per
    platform and topic, from mergeable per-task summaries (rank error about
    1/accuracy of the group size)."""
    daily = popularity_daily(feedback).where(F.col("avg_popularity").isNotNull())
    q = daily.groupBy("platform", "topic").agg(
        F.percentile_approx("avg_popularity", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("platform", "topic", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def top_articles(feedback: DataFrame, news: DataFrame, k: int = 10) -> DataFrame:
    """The k most popular articles at 48 hours per platform and topic, with the
    title of the article's last row in file order (``news`` needs ``_file`` and
    ``_pos``).  value = TS144 summed over the file's rows of the IDLink."""
    per_key = tag_files(feedback).groupBy("platform", "topic", "IDLink").agg(
        F.sum("TS144").alias("value"), F.count_if(F.col("TS144").isNull()).alias("n_null"))
    valued = per_key.where((F.col("n_null") == 0) & F.col("value").isNotNull())
    w = Window.partitionBy("platform", "topic").orderBy(F.desc("value"), F.asc("IDLink"))
    top = valued.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    # Only the ranked IDLinks' titles are looked up (at most k per file); adaptive
    # execution broadcasts this side when its measured size is small.
    wanted = top.select("IDLink").distinct()
    titles = news.join(wanted, "IDLink", "left_semi").groupBy("IDLink").agg(
        F.max_by("Title", F.struct("_file", "_pos")).alias("title"))
    return top.join(titles, "IDLink", "left").select(
        "platform", "topic", F.col("rank").cast("int").alias("rank"), "IDLink",
        F.col("value").cast("bigint").alias("value"), "title")


# Reference SQL (DuckDB) over a ``feedback`` view.
_PLATFORM_SQL = "split_part(source_file, '_', 1)"
_TOPIC_SQL = ("CASE WHEN strpos(source_file, '_') > 0 "
              "THEN lower(substr(source_file, strpos(source_file, '_') + 1)) END")


def _popularity_sql(stride: int) -> str:
    cols = [f"TS{k}" for k in range(stride, SLICES + 1, stride)]
    return f"""
SELECT platform, topic, IDLink,
       CASE WHEN count(*) FILTER (WHERE s IS NULL) = 0
            THEN CAST(sum(s) AS DOUBLE) / {len(cols)} END AS avg_popularity
FROM (SELECT {_PLATFORM_SQL} AS platform, {_TOPIC_SQL} AS topic, IDLink,
             {' + '.join(cols)} AS s FROM feedback)
GROUP BY platform, topic, IDLink
"""


POPULARITY_HOURLY_SQL = _popularity_sql(HOUR_STRIDE)
POPULARITY_DAILY_SQL = _popularity_sql(DAY_STRIDE)

POPULARITY_BY_TOPIC_PLATFORM_SQL = f"""
SELECT platform, topic, CAST(count(*) AS BIGINT) AS n_articles, avg(avg_popularity) AS mean_avg,
       max(avg_popularity) AS max_avg,
       avg(CASE WHEN avg_popularity = 0 THEN 1.0 ELSE 0.0 END) AS zero_share
FROM ({POPULARITY_DAILY_SQL}) WHERE avg_popularity IS NOT NULL
GROUP BY platform, topic
"""

POPULARITY_DECILES_SQL = f"""
SELECT platform, topic, IDLink,
       CAST(1 + floor(10 * (row_number() OVER w - 1) / count(*) OVER (PARTITION BY platform))
            AS INTEGER) AS decile
FROM ({POPULARITY_DAILY_SQL}) WHERE avg_popularity IS NOT NULL
WINDOW w AS (PARTITION BY platform ORDER BY avg_popularity, topic, IDLink)
"""

# Reference SQL (DuckDB); the ``news`` view must expose ``file_row_number``.
TOP_ARTICLES_BY_PLATFORM_SQL = f"""
WITH v AS (SELECT {_PLATFORM_SQL} AS platform, {_TOPIC_SQL} AS topic, IDLink, sum(TS144) AS value
           FROM feedback GROUP BY ALL HAVING count(*) FILTER (WHERE TS144 IS NULL) = 0),
r AS (SELECT *, row_number() OVER (PARTITION BY platform, topic ORDER BY value DESC, IDLink) AS rank
      FROM v WHERE value IS NOT NULL),
t AS (SELECT IDLink, Title FROM news
      QUALIFY row_number() OVER (PARTITION BY IDLink ORDER BY file_row_number DESC) = 1)
SELECT r.platform, r.topic, CAST(r.rank AS INTEGER) AS rank, r.IDLink,
       CAST(r.value AS BIGINT) AS value, t.Title AS title
FROM r LEFT JOIN t USING (IDLink) WHERE r.rank <= 10
"""

POPULARITY_REPORT_SQL = f"""
WITH h AS ({POPULARITY_HOURLY_SQL}), d AS ({POPULARITY_DAILY_SQL}),
b AS (SELECT platform, topic, 'hour' AS grain, IDLink, avg_popularity FROM h
      UNION ALL SELECT platform, topic, 'day', IDLink, avg_popularity FROM d)
SELECT platform, topic, grain, IDLink, avg_popularity,
       'ID' || CAST(IDLink AS VARCHAR) || ':' || CAST(avg_popularity AS VARCHAR) AS line
FROM b
"""

POPULARITY_LINES_SQL = f"""
SELECT platform, grain, topic, IDLink,
       CAST(row_number() OVER (PARTITION BY platform, grain ORDER BY topic, IDLink) AS BIGINT) AS seq,
       line
FROM ({POPULARITY_REPORT_SQL}) WHERE avg_popularity IS NOT NULL
"""
