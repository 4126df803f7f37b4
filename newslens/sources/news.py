"""The article table: one row per crawled article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.config import NEWS_COLUMNS
from newslens.sources.common import csv_reader, require_columns

# Columns every analysis of the article table may read.
REQUIRED_NEWS_COLUMNS = ("Title", "Headline", "Topic", "PublishDate", "SentimentTitle",
                         "SentimentHeadline")
_LONG_COLUMNS = ("IDLink", "Facebook", "GooglePlus", "LinkedIn")


def _is_csv(path: str, fmt: str | None) -> bool:
    if fmt:
        return fmt.lower() == "csv"
    return path.rstrip("/").lower().endswith(".csv")


def read_news(spark: SparkSession, path: str, fmt: str | None = None, with_position: bool = False,
              raw: bool = False, **csv_options) -> DataFrame:
    """Read the article table from Parquet or from a CSV file with a header.

    CSV is read by header name with every column as text and doubled quotes as
    escapes; numeric columns are then cast when present, unless ``raw`` is set,
    which keeps every CSV column as text.  With ``with_position`` the frame gets
    ``_file`` and ``_pos`` columns that give each row's place in file order, so
    "the last row of an IDLink" is well defined without sorting the input.
    """
    if _is_csv(path, fmt):
        df = csv_reader(spark, **csv_options).csv(path)
        require_columns(df, REQUIRED_NEWS_COLUMNS, "article file")
        if with_position:
            # CSV has no row index: within a file, splits are read in offset order,
            # so the generated id increases with the position in the file.
            df = df.withColumn("_file", F.col("_metadata.file_path")).withColumn(
                "_pos", F.monotonically_increasing_id())
        if not raw:
            for c in _LONG_COLUMNS:
                if c in df.columns:
                    d = F.trim(F.col(c)).try_cast("decimal(38,10)")
                    df = df.withColumn(c, F.when(d == F.floor(d), d.cast("bigint")))
        return df
    df = spark.read.parquet(path)
    require_columns(df, REQUIRED_NEWS_COLUMNS, "article table")
    if with_position:
        df = df.withColumn("_file", F.col("_metadata.file_path")).withColumn(
            "_pos", F.col("_metadata.row_index"))
    return df


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_pos`` to a Parquet scan that lacks them."""
    if "_pos" in df.columns:
        return df
    return df.withColumn("_file", F.col("_metadata.file_path")).withColumn(
        "_pos", F.col("_metadata.row_index"))


def order_key() -> F.Column:
    """Sort key of a row's place in file order (file path, then row index)."""
    return F.struct(F.col("_file"), F.col("_pos"))


def news_columns() -> tuple[str, ...]:
    return NEWS_COLUMNS
