"""Bounded-memory estimates and samples.

Each estimate is a mergeable sketch built inside every task and merged after the
shuffle, so memory per group stays fixed however large the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.config import TRACKED_TOPICS, VOCABULARY_SIZE
from newslens.operators.articles import last_rows
from newslens.operators.words import explode_words


def approx_distinct_words(news: DataFrame, field: str = "title", rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words per topic value (HyperLogLog++ with
    relative standard deviation ``rsd``): (topic, approx_distinct)."""
    return explode_words(news, field, by=("topic",)).groupBy("topic").agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("approx_distinct"))


def approx_top_words(news: DataFrame, field: str = "title", topics=TRACKED_TOPICS,
                     k: int = VOCABULARY_SIZE, max_items_tracked: int = 20000) -> DataFrame:
    """Estimated k most frequent words per topic from a frequent-items sketch of
    fixed size: (topic, word, est_n)."""
    words = explode_words(news.where(F.col("Topic").isin(list(topics))), field, by=("topic",))
    top = words.groupBy("topic").agg(
        F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return top.select("topic", F.inline("top")).select(
        "topic", F.col("item").alias("word"), F.col("count").cast("bigint").alias("est_n"))


def stratified_sample(news: DataFrame, fraction: float = 0.01, topics=TRACKED_TOPICS,
                      seed: int = 17) -> DataFrame:
    """Each distinct IDLink whose last row (file order) has a tracked topic,
    included independently with probability ``fraction``: (IDLink, topic).

    The draw is a hash of (IDLink, seed), so a retried task or a rerun makes the
    same choice; it needs no shuffle beyond picking each IDLink's last row."""
    latest = last_rows(news, ("IDLink", "Topic"), with_count=False)
    population = latest.where(F.col("Topic").isin(list(topics)))
    u = (F.pmod(F.xxhash64(F.col("IDLink"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30))
    return population.where(u < fraction).select("IDLink", F.col("Topic").alias("topic"))
