"""Merges: successive batches give the one-shot table, and repeats change nothing."""

from pyspark.sql import functions as F

from newslens.plans import queries as q
from newslens.plans.upsert import merge_articles, merge_poll_ids, merge_popularity
from newslens.sources.tables import news_table, polls_table
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


def written(spark, df, path):
    """Write a merged table and read it back as the next current table."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_article_merges_match_one_shot(spark, tmp_path):
    d = data_dir("odd")
    news = news_table(spark, d, with_position=True)
    cuts = [(0, 1000), (1000, 2200), (2200, 1 << 40)]
    current = None
    for i, (lo, hi) in enumerate(cuts):
        batch = news.where((F.col("_pos") >= lo) & (F.col("_pos") < hi))
        current = written(spark, merge_articles(current, batch), str(tmp_path / f"v{i}"))
        if i == 1:
            again = written(spark, merge_articles(current, batch), str(tmp_path / "again"))
            assert_same_rows(spark_rows(again), spark_rows(current))
    cols = ["IDLink", "Title", "Headline", "Source", "Topic", "PublishDate", "SentimentTitle",
            "SentimentHeadline", "n_versions"]
    assert_same_rows(spark_rows(current.select(*cols)), spark_rows(q.news_upsert_by_id(spark, d)))


def test_popularity_merges_in_any_order_match_one_shot(spark, tmp_path):
    d = data_dir("odd")
    polls = polls_table(spark, d)
    parts = [polls.where(F.pmod(F.xxhash64("poll_id", "received_at"), F.lit(3)) == k)
             for k in (2, 0, 1)]
    current, seen = None, None
    for i, part in enumerate(parts + [parts[0]]):
        current = written(spark, merge_popularity(current, seen, part), str(tmp_path / f"c{i}"))
        seen = written(spark, merge_poll_ids(seen, part), str(tmp_path / f"s{i}"))
    assert_same_rows(spark_rows(current), spark_rows(q.feedback_series_upsert(spark, d)))
