"""Whole jobs over a dataset folder: compute a result, write it, return what was written.

Each job takes a session and the dataset folder and writes to a new folder under the
session's checkpoint root.  The same results without writing are in ``plans.queries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import popularity as pop
from newslens.operators import sentiment as sen
from newslens.operators import series, words
from newslens.operators.profiles import article_profiles as profiles
from newslens.plans import history, reports
from newslens.plans.ingest import split_news
from newslens.plans.upsert import merge_articles, merge_poll_ids, merge_popularity
from newslens.session import setting, stored, work_dir
from newslens.sources.tables import feedback_table, news_table, polls_table


def word_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write six word-count result sets, the most frequent words first:
    (field, grouping, group_value, word, n)."""
    counts = words.word_frequency(news_table(spark, data_dir))
    out = work_dir(spark, "word-frequency")
    reports.write_word_frequency(counts, out)
    return spark.read.schema(counts.schema).parquet(out).select(counts.columns)


def popularity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an hourly and a daily text report per platform, and return their rows:
    (platform, topic, grain, IDLink, avg_popularity, line)."""
    rows = stored(pop.popularity_report(feedback_table(spark, data_dir)), "popularity-rows")
    reports.write_popularity_reports(rows, work_dir(spark, "popularity"))
    return rows


def popularity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the popularity reports, and return each line with its place in its report."""
    rows = stored(pop.popularity_lines(feedback_table(spark, data_dir)), "popularity-lines")
    reports.write_popularity_reports(rows, work_dir(spark, "popularity"))
    return rows


def sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tracked topic's sums, then means, and return the summary behind them."""
    summary = stored(sen.sentiment_summary(news_table(spark, data_dir)), "sentiment-summary")
    reports.write_sentiment_report(summary, work_dir(spark, "sentiment"))
    return summary


def written_matrices(spark: SparkSession, data_dir: str, fields: tuple[str, ...]) -> DataFrame:
    rows, vocabulary = reports.cooccurrence_tables(news_table(spark, data_dir), fields)
    rows = stored(rows, "matrix-rows")
    reports.write_matrices(rows, vocabulary, work_dir(spark, "cooccurrence"))
    return rows


def cooccurrence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a matrix with its vocabulary for each field and tracked topic, and return the
    matrix rows: (field, topic, rank_i, word_i, counts)."""
    return written_matrices(spark, data_dir, ("title", "headline"))


def cooccurrence_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``cooccurrence_report``, for titles only: (topic, rank_i, word_i, counts)."""
    return written_matrices(spark, data_dir, ("title",)).drop("field")


def headline_cooccurrence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``cooccurrence_report``, for headlines only: (topic, rank_i, word_i, counts)."""
    return written_matrices(spark, data_dir, ("headline",)).drop("field")


def news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed articles, and those that cannot be typed to a quarantine table; return
    the typed ones."""
    passing, quarantine = split_news(news_table(spark, data_dir))
    stored(quarantine, "article-quarantine")
    return stored(passing, "articles")


def feedback_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every slice of every feedback row in long form, by platform and topic, and rows
    of unknown files to a quarantine table; return the long table."""
    wide = feedback_table(spark, data_dir)
    long = series.feedback_long(wide)
    stored(series.feedback_quarantine(wide), "feedback-quarantine")
    out = work_dir(spark, "feedback-long")
    # A task keeps a file open for each platform and topic it meets, with small row groups, so
    # the long rows need no sort.  Beyond 64 of them it sorts the rest.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "64"):
        long.write.option("parquet.block.size", 16 << 20).partitionBy("platform", "topic").parquet(out)
    # A partition named '' is read back as null.
    back = spark.read.schema(long.schema).parquet(out).select(long.columns)
    return back.withColumn("topic", F.coalesce("topic", F.lit("")))


def news_upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a current-article table: write the first article rows, then merge the others into
    it.  Returns each IDLink's last row in file order and its number of rows."""
    current = None
    for batch in history.in_batches(news_table(spark, data_dir, with_position=True)):
        current = stored(merge_articles(current, batch), "current-articles")
    return current.drop("_file", "_pos")


def feedback_series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a table of current popularity per article and platform: write the polls received
    in the first half of the log's time, then merge the others into it."""
    polls = polls_table(spark, data_dir)
    first, last = polls.agg(F.min("received_at").cast("double"), F.max("received_at").cast("double")).first()
    early = F.coalesce(F.col("received_at").cast("double") <= F.lit((first or 0) / 2 + (last or 0) / 2), F.lit(False))
    current = stored(merge_popularity(None, None, polls.where(early)), "current-popularity")
    seen = stored(merge_poll_ids(None, polls.where(early)), "merged-polls")
    return stored(merge_popularity(current, seen, polls.where(~early)), "current-popularity")


def article_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a table of every version of each article, with what each revision changed: write
    the versions of the first article rows, then merge the others, which closes versions that
    have a successor."""
    versions = None
    for batch in history.in_batches(news_table(spark, data_dir, with_position=True)):
        versions = stored(history.merge_versions(versions, batch), "article-versions")
    return versions.select(*history.VERSION_COLUMNS)


def daily_topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a daily table of coverage, tone and popularity per tracked topic: write the summary
    of the first article rows, then merge the others, which corrects the days they touch."""
    first, *others = history.in_batches(news_table(spark, data_dir, with_position=True))
    current = stored(history.merge_current(None, first), "summarised-articles")
    summary = stored(history.summarise(current), "topic-summary")
    for batch in others:
        after = stored(history.merge_current(current, batch), "summarised-articles")
        summary = stored(history.merge_summary(summary, current, after, batch), "topic-summary")
        current = after
    return summary


def article_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per current article with its typed fields, its average popularity per
    feedback file and its latest polled popularity per platform."""
    return stored(profiles(news_table(spark, data_dir, with_position=True), feedback_table(spark, data_dir),
                           polls_table(spark, data_dir)), "article-profiles")
