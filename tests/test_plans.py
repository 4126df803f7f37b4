"""Physical plans: the properties that keep the jobs fast on large inputs."""

import contextlib
import io
import re

import pytest

from newslens.plans import queries as q
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JVM_ONLY = [
    "title_word_counts", "title_word_counts_by_topic", "headline_word_counts_by_day",
    "word_frequency_report", "title_top_words", "sentiment_summary", "sentiment_by_day",
    "popularity_hourly", "popularity_report", "feedback_quality", "popularity_increments",
    "peak_hour", "duplicate_articles", "news_feedback_coverage", "feedback_series_upsert",
    "poll_series_reconstruction", "topic_word_lift", "word_pair_pmi", "approx_top_title_words",
]


def nodes(text: str, name: str) -> int:
    """Number of physical operators called ``name`` (numbered detail headings)."""
    return len(re.findall(rf"^\(\d+\) {name}\b", text, flags=re.M))


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_plan_stays_in_the_jvm(spark, name):
    text = plan(getattr(q, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)
    assert not any(node in text for node in CROSS_NODES)


@pytest.mark.parametrize("name", ["title_cooccurrence", "headline_cooccurrence_token",
                                  "near_duplicate_titles", "trending_title_words",
                                  "top_articles_by_platform", "viral_alerts_plan"])
def test_no_cross_joins(spark, name):
    if name == "viral_alerts_plan":
        from newslens.operators import polls
        from newslens.sources.tables import polls_table

        df = polls.viral_alerts(polls.clean_polls(polls_table(spark, data_dir("sf0.001"))))
    else:
        df = getattr(q, name)(spark, data_dir("sf0.001"))
    text = plan(df)
    assert not any(node in text for node in CROSS_NODES)


def test_polls_of_one_article_are_spread_by_day(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(q.poll_series_reconstruction(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    keys = re.findall(r"^Arguments: hashpartitioning\(([^)]*), \d+\)", text, flags=re.M)
    assert any(re.match(r"IDLink#\d+L, day#\d+L$", k) for k in keys)
    assert any(re.match(r"IDLink#\d+L, platform#\d+, slice#\d+L$", k) for k in keys)


def test_topic_filter_reaches_the_scan(spark):
    text = plan(q.title_top_words(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(Topic, [economy,microsoft,obama,palestine])" in text


def test_hourly_popularity_reads_only_sampled_slices(spark):
    text = plan(q.popularity_hourly(spark, data_dir("sf0.001")))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "TS3:" in schema and "TS144:" in schema
    assert "TS1:" not in schema and "TS2:" not in schema


def test_daily_popularity_reads_two_slices(spark):
    text = plan(q.popularity_daily(spark, data_dir("sf0.001")))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert schema.count(":bigint") == 3


def test_word_frequency_is_one_scan_and_one_shuffle(spark):
    text = plan(q.word_frequency_report(spark, data_dir("sf0.001")))
    assert nodes(text, "Scan parquet") == 1
    assert nodes(text, "Exchange") == 1


def test_top_words_limit_both_sides_of_the_shuffle(spark):
    text = plan(q.title_top_words(spark, data_dir("sf0.001")))
    assert nodes(text, "WindowGroupLimit") == 2
