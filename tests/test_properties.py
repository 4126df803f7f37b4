"""Invariants: results do not depend on partitioning, and counts add up."""

import pytest
from pyspark.sql import functions as F

from newslens.plans import queries as q
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["title_word_counts_by_topic", "title_cooccurrence",
                                  "popularity_lines", "popularity_deciles", "news_upsert_by_id"])
def test_results_do_not_depend_on_partitioning(spark, name):
    d = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(getattr(q, name)(spark, d))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(getattr(q, name)(spark, d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)


def test_per_group_counts_add_up(spark):
    d = data_dir("odd")
    report = q.word_frequency_report(spark, d)
    sums = report.groupBy("field", "grouping", "word").agg(F.sum("n").alias("s"))
    wide = sums.groupBy("field", "word").pivot("grouping", ["all", "topic", "day"]).agg(F.first("s"))
    assert wide.where((F.col("all") != F.col("topic")) | (F.col("all") != F.col("day"))).count() == 0


def test_token_cells_never_exceed_substring_cells(spark):
    d = data_dir("odd")
    sub = q.title_cooccurrence(spark, d).withColumnRenamed("n", "n_sub")
    tok = q.title_cooccurrence_token(spark, d).withColumnRenamed("n", "n_tok")
    joined = sub.join(tok, ["topic", "rank_i", "rank_j"])
    assert joined.count() == sub.count()
    assert joined.where(F.col("n_tok") > F.col("n_sub")).count() == 0
