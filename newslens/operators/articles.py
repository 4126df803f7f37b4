"""Article identity: repeated IDLinks, file order and cross-table coverage.

"File order" is a row's place in the article files: the file path and the row
index within the file (``sources.read_news(with_position=True)``).  Picking the
last row of an IDLink is then an aggregate (``max_by`` over that position),
which Spark combines inside each task before shuffling on IDLink, instead of a
sort of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.config import NEWS_COLUMNS
from newslens.functions.feedback import platform_of
from newslens.functions.text import publish_day, title_key


def _position() -> F.Column:
    """A row's place in file order (file path, then row index)."""
    return F.struct(F.col("_file"), F.col("_pos"))


def _article_struct(columns) -> F.Column:
    return F.struct(*[F.col(c) for c in columns])


def last_rows(news: DataFrame, columns=NEWS_COLUMNS, with_count: bool = True) -> DataFrame:
    """The last row of each IDLink in file order, all ``columns`` unchanged, with
    ``n_versions`` = rows of that IDLink and the winning row's ``_file``/``_pos``.
    ``news`` needs ``_file`` and ``_pos``."""
    cols = [c for c in columns if c != "IDLink"]
    agg = news.groupBy("IDLink").agg(
        F.max_by(_article_struct(cols + ["_file", "_pos"]), _position()).alias("a"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"))
    out = agg.select("IDLink", *[F.col(f"a.{c}").alias(c) for c in cols + ["_file", "_pos"]],
                     "n_versions")
    return out if with_count else out.drop("n_versions")


def first_rows(news: DataFrame, columns=NEWS_COLUMNS) -> DataFrame:
    """The first row of each IDLink in file order, all ``columns`` unchanged."""
    cols = [c for c in columns if c != "IDLink"]
    agg = news.groupBy("IDLink").agg(F.min_by(_article_struct(cols), _position()).alias("a"))
    return agg.select("IDLink", *[F.col(f"a.{c}").alias(c) for c in cols])


def duplicate_articles(news: DataFrame, columns=NEWS_COLUMNS) -> DataFrame:
    """IDLinks with more than one row: rows, distinct versions over all columns
    (nulls equal, text byte-exact) and whether any copy was edited."""
    per_id = news.groupBy("IDLink").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(_article_struct(columns)).cast("bigint").alias("n_versions"))
    return per_id.where(F.col("n_rows") > 1).withColumn("edited", F.col("n_versions") > 1)


def same_title_articles(news: DataFrame) -> DataFrame:
    """Titles held by two or more distinct IDLinks once case, Unicode composition
    and spacing are normalised: (title_key, n_ids, ids ascending).

    (key, IDLink) pairs are made distinct by a distributed aggregate first, so a
    key's list holds each IDLink once."""
    keyed = news.where(F.col("Title").isNotNull()).select(
        title_key("Title").alias("title_key"), "IDLink").where(F.col("title_key") != "")
    pairs = keyed.groupBy("title_key", "IDLink").count()
    per_key = pairs.groupBy("title_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ids"),
        F.sort_array(F.collect_list("IDLink")).alias("ids"))
    return per_key.where(F.col("n_ids") >= 2)


def articles_by_source_day(news: DataFrame) -> DataFrame:
    """Article rows per (source, topic, day), every value as stored, nulls as groups."""
    return news.groupBy(F.col("Source").alias("source"), F.col("Topic").alias("topic"),
                        publish_day("PublishDate").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_articles"))


def feedback_coverage(news: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per IDLink in the articles or the feedback: whether it has an article, on
    which platforms it has feedback, and its number of feedback rows."""
    ids = news.select("IDLink").distinct().withColumn("in_news", F.lit(True))
    platform = platform_of("source_file")
    fb = feedback.groupBy("IDLink").agg(
        F.bool_or(platform == "Facebook").alias("on_facebook"),
        F.bool_or(platform == "GooglePlus").alias("on_googleplus"),
        F.bool_or(platform == "LinkedIn").alias("on_linkedin"),
        F.count(F.lit(1)).cast("bigint").alias("n_feedback_rows"))
    joined = ids.join(fb, "IDLink", "full_outer")
    return joined.select(
        "IDLink", F.coalesce("in_news", F.lit(False)).alias("in_news"),
        F.coalesce("on_facebook", F.lit(False)).alias("on_facebook"),
        F.coalesce("on_googleplus", F.lit(False)).alias("on_googleplus"),
        F.coalesce("on_linkedin", F.lit(False)).alias("on_linkedin"),
        F.coalesce("n_feedback_rows", F.lit(0)).cast("bigint").alias("n_feedback_rows"))


# Reference SQL (DuckDB) for the queries that do not depend on file order.
DUPLICATE_ARTICLES_SQL = f"""
SELECT IDLink, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT ({', '.join(NEWS_COLUMNS)})) AS BIGINT) AS n_versions,
       count(DISTINCT ({', '.join(NEWS_COLUMNS)})) > 1 AS edited
FROM news GROUP BY IDLink HAVING count(*) > 1
"""

ARTICLES_BY_SOURCE_DAY_SQL = """
SELECT Source AS source, Topic AS topic, split_part(PublishDate, ' ', 1) AS day,
       CAST(count(*) AS BIGINT) AS n_articles
FROM news GROUP BY ALL
"""

NEWS_FEEDBACK_COVERAGE_SQL = """
WITH n AS (SELECT DISTINCT IDLink FROM news),
f AS (SELECT IDLink,
             bool_or(split_part(source_file, '_', 1) = 'Facebook') AS on_facebook,
             bool_or(split_part(source_file, '_', 1) = 'GooglePlus') AS on_googleplus,
             bool_or(split_part(source_file, '_', 1) = 'LinkedIn') AS on_linkedin,
             count(*) AS n
      FROM feedback GROUP BY IDLink)
SELECT coalesce(n.IDLink, f.IDLink) AS IDLink, n.IDLink IS NOT NULL AS in_news,
       coalesce(f.on_facebook, false) AS on_facebook,
       coalesce(f.on_googleplus, false) AS on_googleplus,
       coalesce(f.on_linkedin, false) AS on_linkedin,
       CAST(coalesce(f.n, 0) AS BIGINT) AS n_feedback_rows
FROM n FULL OUTER JOIN f ON n.IDLink = f.IDLink
"""

# Reference SQL (DuckDB) for file-order queries.  They read a ``news`` view that
# also exposes each row's position as ``file_row_number``
# (read_parquet(..., file_row_number = true)).
NEWS_UPSERT_BY_ID_SQL = """
SELECT IDLink, Title, Headline, Source, Topic, PublishDate, SentimentTitle, SentimentHeadline,
       CAST(n_versions AS BIGINT) AS n_versions
FROM (SELECT *, count(*) OVER (PARTITION BY IDLink) AS n_versions FROM news
      QUALIFY row_number() OVER (PARTITION BY IDLink ORDER BY file_row_number DESC) = 1)
"""

SAME_TITLE_ARTICLES_SQL = """
WITH k AS (SELECT trim(regexp_replace(lower(nfc_normalize(Title)), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'))
                  AS title_key, IDLink
           FROM news WHERE Title IS NOT NULL)
SELECT title_key, CAST(count(DISTINCT IDLink) AS BIGINT) AS n_ids,
       list_sort(list_distinct(list(IDLink))) AS ids
FROM k WHERE title_key <> '' GROUP BY title_key HAVING count(DISTINCT IDLink) >= 2
"""


def topic_share_by_day(news: DataFrame, topics=None) -> DataFrame:
    """Per publication day and tracked topic: the topic's rows and their share of
    all rows of that day (any topic).  Rows with a null date are left out.

    Counting is one aggregate over (day, topic); the day totals are a window
    over that aggregate, whose groups hold one row per topic value of the day."""
    from pyspark.sql import Window

    from newslens.config import TRACKED_TOPICS

    topics = list(topics or TRACKED_TOPICS)
    per = news.where(F.col("PublishDate").isNotNull()).groupBy(
        publish_day("PublishDate").alias("day"), F.col("Topic").alias("topic")).agg(
        F.count(F.lit(1)).alias("n"))
    totals = per.withColumn("day_articles", F.sum("n").over(Window.partitionBy("day")))
    return totals.where(F.col("topic").isin(topics)).select(
        "day", "topic", F.col("n").cast("bigint").alias("n_articles"),
        F.col("day_articles").cast("bigint").alias("day_articles"),
        (F.col("n") / F.col("day_articles")).alias("share"))


def outlet_topic_mix(news: DataFrame, topics=None) -> DataFrame:
    """Per outlet and tracked topic: the outlet's rows in the topic and their
    share of all the outlet's rows.  Rows with a null outlet are left out."""
    from pyspark.sql import Window

    from newslens.config import TRACKED_TOPICS

    topics = list(topics or TRACKED_TOPICS)
    per = news.where(F.col("Source").isNotNull()).groupBy(
        F.col("Source").alias("source"), F.col("Topic").alias("topic")).agg(
        F.count(F.lit(1)).alias("n"))
    totals = per.withColumn("outlet_articles", F.sum("n").over(Window.partitionBy("source")))
    return totals.where(F.col("topic").isin(topics)).select(
        "source", "topic", F.col("n").cast("bigint").alias("n_articles"),
        F.col("outlet_articles").cast("bigint").alias("outlet_articles"),
        (F.col("n") / F.col("outlet_articles")).alias("share"))


_TRACKED_LIST_SQL = "'economy', 'obama', 'microsoft', 'palestine'"

TOPIC_SHARE_BY_DAY_SQL = f"""
SELECT day, topic, CAST(n AS BIGINT) AS n_articles, CAST(day_articles AS BIGINT) AS day_articles,
       n / day_articles AS share
FROM (SELECT day, topic, n, sum(n) OVER (PARTITION BY day) AS day_articles
      FROM (SELECT split_part(PublishDate, ' ', 1) AS day, Topic AS topic, count(*) AS n
            FROM news WHERE PublishDate IS NOT NULL GROUP BY ALL))
WHERE topic IN ({_TRACKED_LIST_SQL})
"""

OUTLET_TOPIC_MIX_SQL = f"""
SELECT source, topic, CAST(n AS BIGINT) AS n_articles,
       CAST(outlet_articles AS BIGINT) AS outlet_articles, n / outlet_articles AS share
FROM (SELECT source, topic, n, sum(n) OVER (PARTITION BY source) AS outlet_articles
      FROM (SELECT Source AS source, Topic AS topic, count(*) AS n
            FROM news WHERE Source IS NOT NULL GROUP BY ALL))
WHERE topic IN ({_TRACKED_LIST_SQL})
"""
