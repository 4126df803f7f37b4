"""A dataset folder holds the three tables as news.parquet, feedback.parquet and
popularity_polls.parquet.  These helpers read them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.sources.feedback import read_feedback
from newslens.sources.news import read_news
from newslens.sources.polls import read_polls


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def news_table(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    return read_news(spark, table_path(data_dir, "news"), with_position=with_position)


def feedback_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feedback(spark, table_path(data_dir, "feedback"))


def polls_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_polls(spark, table_path(data_dir, "popularity_polls"))
