"""Report writers and the whole-analysis job.

Each writer takes a result DataFrame and a folder, and writes on the executors;
nothing passes through the driver.  Ordered reports are range-sorted once and
written partitioned by report, so each report's files hold its rows in order
(part files in name order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import cooccurrence as co
from newslens.operators import popularity as pop
from newslens.operators import sentiment as sen
from newslens.operators import words
from newslens.operators.vocabulary import top_words
from newslens.sources.feedback import read_feedback, read_feedback_files
from newslens.sources.news import read_news


def write_word_frequency(counts: DataFrame, out_dir: str) -> None:
    """Six result sets, one folder per (field, grouping), each ordered by n
    descending, then group value, then word."""
    (counts.orderBy("field", "grouping", F.desc("n"), F.asc_nulls_first("group_value"), "word")
     .write.mode("overwrite").partitionBy("field", "grouping").parquet(out_dir))


def write_popularity_reports(lines: DataFrame, out_dir: str) -> None:
    """Text reports '<Platform>_<grain>': one 'ID<id>:<average>' line per
    article, every topic, ordered by topic then numeric IDLink, no header."""
    (lines.where(F.col("line").isNotNull())
     .select(F.concat_ws("_", "platform", "grain").alias("report"), "topic", "IDLink", "line")
     .orderBy("report", "topic", "IDLink").select("report", "line")
     .write.mode("overwrite").partitionBy("report").text(out_dir))


def write_sentiment_report(summary: DataFrame, out_dir: str) -> None:
    """CSV report: sums first, then means, each labelled by field and topic.
    The report has four rows per tracked topic, so one file holds it."""
    long = sen.sentiment_long(summary).withColumn(
        "order", F.when(F.col("stat") == "sum", 0).otherwise(1))
    (long.orderBy("order", F.desc("field"), "topic").drop("order").coalesce(1)
     .write.mode("overwrite").option("header", "true").csv(out_dir))


def write_matrices(rows: DataFrame, vocabulary: DataFrame, out_dir: str, by=("field", "topic")) -> None:
    """Matrix rows (rank_i, word_i, counts) and the vocabulary (rank, word, n)
    beside them, one folder per field and topic."""
    by = [c for c in by if c in rows.columns]
    rows.orderBy(*by, "rank_i").write.mode("overwrite").partitionBy(*by).json(f"{out_dir}/matrix")
    vocabulary.orderBy(*by, "rank").write.mode("overwrite").partitionBy(*by).json(
        f"{out_dir}/vocabulary")


def cooccurrence_tables(news: DataFrame, fields=("title", "headline"), match: str = "substring"):
    """(matrix rows, vocabularies) of every tracked topic for the given fields."""
    rows, vocabs = [], []
    for f in fields:
        vocab = top_words(news, f)
        cells = co.cooccurrence_cells(co.topic_texts(news, f), vocab, match)
        rows.append(co.matrix_rows(cells).select(F.lit(f).alias("field"), "*"))
        vocabs.append(vocab.select(F.lit(f).alias("field"), "*"))
    return rows[0].unionByName(rows[1]) if len(rows) > 1 else rows[0], (
        vocabs[0].unionByName(vocabs[1]) if len(vocabs) > 1 else vocabs[0])


def _read_feedback_any(spark: SparkSession, path: str) -> DataFrame:
    """A feedback Parquet table, or a folder of the twelve platform-topic CSVs."""
    if path.rstrip("/").endswith(".parquet"):
        return read_feedback(spark, path)
    return read_feedback_files(spark, path)


def run_analysis(spark: SparkSession, news_path: str, feedback_path: str, out_dir: str) -> DataFrame:
    """Run all four analyses and write every report under ``out_dir``:

    word_frequency/   six ordered word-count result sets
    popularity/       <Platform>_hour and <Platform>_day text reports
    sentiment/        per-topic sums and means
    cooccurrence/     eight matrices with their vocabularies

    Returns one row per report folder with the number of rows written.
    """
    news = read_news(spark, news_path)
    feedback = _read_feedback_any(spark, feedback_path)
    out = out_dir.rstrip("/")
    write_word_frequency(words.word_frequency(news), f"{out}/word_frequency")
    write_popularity_reports(pop.popularity_report(feedback), f"{out}/popularity")
    write_sentiment_report(sen.sentiment_summary(news), f"{out}/sentiment")
    rows, vocab = cooccurrence_tables(news)
    write_matrices(rows, vocab, f"{out}/cooccurrence")
    written = [
        ("word_frequency", spark.read.parquet(f"{out}/word_frequency")),
        ("popularity", spark.read.text(f"{out}/popularity")),
        ("sentiment", spark.read.option("header", "true").csv(f"{out}/sentiment")),
        ("cooccurrence", spark.read.json(f"{out}/cooccurrence/matrix")),
    ]
    parts = [df.groupBy().count().select(F.lit(name).alias("report"),
                                         F.lit(f"{out}/{name}").alias("path"),
                                         F.col("count").cast("bigint").alias("rows"))
             for name, df in written]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
