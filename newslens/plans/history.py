"""Tables kept up to date from batches of article rows: every version of an article, and a
daily summary per topic.

As in ``plans.upsert``, a merge takes the current table and a batch and returns the next
table.  Batches come in file order and carry file positions (``_file``, ``_pos``), by which
rows that were merged before are told, so merging a batch again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.config import NEWS_COLUMNS, TRACKED_TOPICS
from newslens.functions.scores import parse_score
from newslens.functions.text import publish_day
from newslens.operators.articles import last_rows
from newslens.operators.ranking import global_positions
from newslens.session import stored

PLACE = ("_file", "_pos")
FIELDS = tuple(c for c in NEWS_COLUMNS if c != "IDLink")
VERSION_COLUMNS = ("IDLink", "version", *FIELDS, "changed", "is_current")


def place() -> Column:
    return F.struct(*PLACE)


def in_batches(news: DataFrame) -> list[DataFrame]:
    """Article rows with file positions as two batches in file order: the first file and the
    others, or the halves of a single file."""
    first, last, end = news.agg(F.min("_file"), F.max("_file"), F.max("_pos")).first()
    if first is None:
        return [news]
    early = F.col("_file") == first if first != last else F.col("_pos") <= end // 2
    return [news.where(early), news.where(~early)]


def merge_versions(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The history table after a batch: (IDLink, version, article columns, changed, is_current)
    and the file position at which each version begins.

    A row begins a version if it differs from the article's row before it.  That row is found
    by its number, so an article with very many rows is spread over tasks like any others."""
    rows = batch.select("IDLink", *FIELDS, *PLACE, F.lit(0).alias("base"))
    if history is not None:
        current = history.where("is_current")
        seen = current.select("IDLink", place().alias("seen"))
        rows = stored(rows.join(seen, "IDLink", "left").where(F.col("seen").isNull() | (place() > F.col("seen"))).drop("seen"), "new-rows")
        before = current.join(rows.select("IDLink").distinct(), "IDLink", "left_semi")
        rows = before.select("IDLink", *FIELDS, *PLACE, F.col("version").alias("base")).union(rows)
    numbered = global_positions(rows, ["IDLink"], list(PLACE)).drop("group_size")
    previous = numbered.select("IDLink", (F.col("position") + 1).alias("position"), F.struct(*FIELDS).alias("previous"))
    differs = lambda c: ~F.col(c).eqNullSafe(F.col("previous")[c])
    changed = F.when(F.col("previous").isNull(), F.array().cast("array<string>")).otherwise(
        F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in FIELDS])))
    starts = numbered.join(previous, ["IDLink", "position"], "left").withColumn("changed", changed).where(
        F.col("previous").isNull() | (F.size("changed") > 0)).drop("previous", "position")
    versions = global_positions(starts, ["IDLink"], list(PLACE))
    known = F.lit(0) if history is None else F.coalesce("known", F.lit(0))
    if history is not None:
        versions = versions.join(before.select("IDLink", (F.col("version") - 1).alias("known")), "IDLink", "left")
    versions = versions.select("IDLink", (F.col("position") + known).cast("int").alias("version"), *FIELDS, "changed",
                               (F.col("position") == F.col("group_size")).alias("is_current"), *PLACE, "base")
    if history is None:
        return versions.drop("base")
    # The row of a current version is in the history already; only whether it still is current may change.
    closed = versions.where("base > 0 AND NOT is_current").select("IDLink", "version", F.lit(True).alias("closed"))
    old = history.join(closed, ["IDLink", "version"], "left").withColumn("is_current", F.col("is_current") & F.col("closed").isNull())
    return old.select(*VERSION_COLUMNS, *PLACE).union(versions.where("base = 0").drop("base"))


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The last row of each article after a batch, with its file position."""
    rows = [t.select(*NEWS_COLUMNS, *PLACE) for t in (current, batch) if t is not None]
    return last_rows(reduce(DataFrame.union, rows), with_count=False)


def summarise(articles: DataFrame, topics=TRACKED_TOPICS) -> DataFrame:
    """(topic, day, n_articles, title_avg, headline_avg, facebook, googleplus, linkedin) of
    articles, one row each.  Unobserved popularity (-1) and invalid scores do not count."""
    observed = lambda c: F.sum(F.when(F.col(c) != -1, F.col(c))).alias(c.lower())
    return articles.where(F.col("Topic").isin(list(topics))).groupBy(
        F.col("Topic").alias("topic"), publish_day("PublishDate").alias("day")).agg(
        F.count(F.lit(1)).alias("n_articles"), F.avg(parse_score("SentimentTitle")).alias("title_avg"),
        F.avg(parse_score("SentimentHeadline")).alias("headline_avg"), *map(observed, ("Facebook", "GooglePlus", "LinkedIn")))


def merge_summary(summary: DataFrame, before: DataFrame, after: DataFrame, batch: DataFrame, topics=TRACKED_TOPICS) -> DataFrame:
    """The daily summary after a batch, given the current articles ``before`` and ``after`` it.

    Only days that an article of the batch left or joined are summed up again, so a late
    article changes its own day and a revised one moves from its old day to its new one."""
    day = lambda t: t.select(F.col("Topic").alias("topic"), publish_day("PublishDate").alias("day"))
    ids = batch.select("IDLink").distinct()
    touched = stored(reduce(DataFrame.union, [day(t.join(ids, "IDLink", "left_semi")) for t in (before, after)]).where(
        F.col("topic").isin(list(topics))).distinct(), "touched-days")
    same = lambda t, topic, date: (topic == t["topic"]) & date.eqNullSafe(t["day"])
    again = after.join(touched, same(touched, after["Topic"], publish_day(after["PublishDate"])), "left_semi")
    rest = summary.join(touched, same(touched, summary["topic"], summary["day"]), "left_anti")
    return rest.union(summarise(again, topics))
