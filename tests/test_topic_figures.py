"""Figures per topic against values worked out by hand or by exact ranks."""

import math

import pytest
from pyspark.sql import functions as F

from newslens.plans import queries as q
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


def test_sentiment_figures_of_a_small_table(spark, tmp_path):
    rows = [("economy", "0.5", "1"), ("economy", " 0.25 ", None), ("economy", "n/a", "-0.5"),
            ("obama", None, "0,5"), ("Economy", "9", "9"), (None, "9", "9")]
    spark.createDataFrame(rows, "Topic string, SentimentTitle string, SentimentHeadline string").select(
        F.lit(1).cast("long").alias("IDLink"), F.lit("t").alias("Title"), F.lit("h").alias("Headline"),
        F.lit("s").alias("Source"), "Topic", F.lit("2016-01-01").alias("PublishDate"), "SentimentTitle",
        "SentimentHeadline", *[F.lit(1).cast("long").alias(c) for c in ("Facebook", "GooglePlus", "LinkedIn")]
    ).write.parquet(str(tmp_path / "news.parquet"))
    found = lambda query: {r[0]: r[1] for r in query(spark, str(tmp_path)).collect()}
    assert found(q.title_sentiment_sum) == {"economy": 0.75, "obama": 0.0}
    assert found(q.headline_sentiment_sum) == {"economy": 0.5, "obama": 0.0}
    assert found(q.topic_article_counts) == {"economy": 3, "obama": 1}
    assert found(q.title_sentiment_avg) == {"economy": 0.375, "obama": None}
    assert found(q.headline_sentiment_avg) == {"economy": 0.25, "obama": None}


def test_approximate_quantiles_have_nearly_exact_ranks(spark):
    d = data_dir("sf0.01")
    values: dict = {}
    for r in q.popularity_daily(spark, d).where("avg_popularity IS NOT NULL").collect():
        values.setdefault((r["platform"], r["topic"]), []).append(r["avg_popularity"])
    found = q.approx_popularity_quantiles(spark, d).collect()
    assert {(r["platform"], r["topic"]) for r in found} == set(values)
    for r in found:
        group = values[r["platform"], r["topic"]]
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below, upto = sum(v < value for v in group), sum(v <= value for v in group)
            slack = 1 + 0.001 * len(group)
            assert below - slack <= math.ceil(share * len(group)) <= upto + slack


@pytest.mark.parametrize("name", ["poll_log_quality", "popularity_by_publish_hour"])
def test_days_and_hours_do_not_depend_on_the_sessions_time_zone(spark, name):
    want = spark_rows(getattr(q, name)(spark, data_dir("sf0.001")))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark_rows(getattr(q, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, want)
