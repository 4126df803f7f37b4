"""Merges that keep a current table up to date from batches of new rows.

Each merge is a DataFrame function: the current table and a batch in, the new
current table out.  The caller writes the result to a new folder (or a table
format with MERGE support) and reads it back as the next current table.  Both
merges are order-safe and idempotent, so a batch retried after a failure, or
merged twice, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.operators.polls import clean_polls

# Article columns kept in the current-article table.
ARTICLE_COLUMNS = ("IDLink", "Title", "Headline", "Source", "Topic", "PublishDate",
                   "SentimentTitle", "SentimentHeadline")


def merge_articles(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge article rows (with ``_file``/``_pos`` file positions) into the
    current-article table: one row per IDLink, the last row in file order wins,
    ``n_versions`` counts every row merged for the IDLink.

    A batch row at or before the position already stored for its IDLink was
    merged before and is skipped, so repeating a batch changes nothing."""
    cols = [c for c in ARTICLE_COLUMNS if c != "IDLink"]
    rows = batch.select(*ARTICLE_COLUMNS, "_file", "_pos")
    if current is not None:
        stored = current.select("IDLink", F.struct("_file", "_pos").alias("_seen"))
        rows = rows.join(stored, "IDLink", "left").where(
            F.col("_seen").isNull() | (F.struct("_file", "_pos") > F.col("_seen"))).drop("_seen")
    fresh = rows.groupBy("IDLink").agg(
        F.max_by(F.struct(*cols, "_file", "_pos"), F.struct("_file", "_pos")).alias("r"),
        F.count(F.lit(1)).alias("n_versions")).select(
        "IDLink", *[F.col(f"r.{c}").alias(c) for c in cols + ["_file", "_pos"]], "n_versions")
    if current is None:
        return fresh.withColumn("n_versions", F.col("n_versions").cast("bigint"))
    both = current.select(*fresh.columns).unionByName(fresh)
    return both.groupBy("IDLink").agg(
        F.max_by(F.struct(*cols, "_file", "_pos"), F.struct("_file", "_pos")).alias("r"),
        F.sum("n_versions").cast("bigint").alias("n_versions")).select(
        "IDLink", *[F.col(f"r.{c}").alias(c) for c in cols + ["_file", "_pos"]], "n_versions")


def merge_poll_ids(seen: DataFrame | None, batch_polls: DataFrame) -> DataFrame:
    """The set of (IDLink, platform, poll_id) with a non-null reading merged so far."""
    new = clean_polls(batch_polls).where(F.col("popularity").isNotNull()).select(
        "IDLink", "platform", "poll_id")
    if seen is None:
        return new.distinct()
    return seen.unionByName(new).distinct()


def merge_popularity(current: DataFrame | None, seen: DataFrame | None,
                     batch_polls: DataFrame) -> DataFrame:
    """Merge a batch of raw polls into the per-(IDLink, platform) table of
    latest reading, largest reading and poll count.

    Polls are deduplicated and platforms made canonical; a poll_id already in
    ``seen`` (the poll ids merged before) is not counted again.  The latest
    reading is a maximum of (polled_at, popularity), so an older reading never
    replaces a newer one whatever the arrival order."""
    readings = clean_polls(batch_polls).where(F.col("popularity").isNotNull())
    if seen is not None:
        readings = readings.join(seen.select("poll_id"), "poll_id", "left_anti")
    fresh = readings.groupBy("IDLink", "platform").agg(
        F.max(F.struct("polled_at", "popularity")).alias("last"),
        F.max("popularity").alias("max_popularity"),
        F.count(F.lit(1)).cast("bigint").alias("n_polls"))
    if current is not None:
        old = current.select("IDLink", "platform",
                             F.struct(F.col("latest_polled_at").alias("polled_at"),
                                      F.col("popularity")).alias("last"),
                             "max_popularity", "n_polls")
        fresh = old.unionByName(fresh).groupBy("IDLink", "platform").agg(
            F.max("last").alias("last"), F.max("max_popularity").alias("max_popularity"),
            F.sum("n_polls").cast("bigint").alias("n_polls"))
    return fresh.select("IDLink", "platform", F.col("last.polled_at").alias("latest_polled_at"),
                        F.col("last.popularity").alias("popularity"), "max_popularity", "n_polls")
