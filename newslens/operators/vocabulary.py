"""Per-topic vocabularies: each tracked topic's k most frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.config import TRACKED_TOPICS, VOCABULARY_SIZE
from newslens.operators.words import word_counts


def top_words(news: DataFrame, field: str = "title", topics=TRACKED_TOPICS,
              k: int = VOCABULARY_SIZE) -> DataFrame:
    """Rank each topic's words by count descending, ties by word in code-point
    order, and keep ranks 1..min(k, distinct words): (topic, rank, word, n).

    The topic filter reaches the scan, and Spark limits each group to k rows on
    both sides of the shuffle, so a topic's full word list never meets in one task.
    """
    counts = word_counts(news.where(F.col("Topic").isin(list(topics))), field, by=("topic",))
    w = Window.partitionBy("topic").orderBy(F.desc("n"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("topic", F.col("rank").cast("int").alias("rank"), "word",
                    F.col("n").cast("bigint").alias("n")))


def title_top_words(news: DataFrame, topics=TRACKED_TOPICS, k: int = VOCABULARY_SIZE) -> DataFrame:
    """Each tracked topic's k most frequent title words: (topic, rank, word, n)."""
    return top_words(news, "title", topics, k)


def headline_top_words(news: DataFrame, topics=TRACKED_TOPICS, k: int = VOCABULARY_SIZE) -> DataFrame:
    """Each tracked topic's k most frequent headline words: (topic, rank, word, n)."""
    return top_words(news, "headline", topics, k)


def vocabulary_arrays(vocabulary: DataFrame) -> DataFrame:
    """One row per topic: ``vocab`` = array of (rank, word) sorted by rank.

    The result has one row per topic and at most k entries per row, so it is safe
    to broadcast.
    """
    return vocabulary.groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("vocab"))


def _top_words_sql(text: str, k: int = VOCABULARY_SIZE, topics=TRACKED_TOPICS) -> str:
    listed = ", ".join(f"'{t}'" for t in topics)
    return f"""
SELECT topic, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT topic, word, n, row_number() OVER (PARTITION BY topic ORDER BY n DESC, word) AS rank
  FROM (SELECT topic, word, CAST(count(*) AS BIGINT) AS n
        FROM (SELECT Topic AS topic, unnest(string_split({text}, ' ')) AS word FROM news
              WHERE {text} IS NOT NULL AND Topic IN ({listed}))
        GROUP BY topic, word))
WHERE rank <= {k}
"""


# Reference SQL (DuckDB) of the title and headline vocabularies.
TITLE_TOP_WORDS_SQL = _top_words_sql("Title")
HEADLINE_TOP_WORDS_SQL = _top_words_sql("Headline")
