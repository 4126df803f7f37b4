"""Each query equals its reference SQL run by DuckDB over the same tables."""

import pytest

from newslens.operators import (
    articles,
    cooccurrence,
    insights,
    polls,
    popularity,
    sentiment,
    series,
    vocabulary,
    words,
)
from newslens.plans import ingest
from newslens.plans import queries as q
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_dir

CASES = {
    "title_word_counts": (q.title_word_counts, words.TITLE_WORD_COUNTS_SQL),
    "title_word_counts_by_topic": (q.title_word_counts_by_topic, words.TITLE_WORD_COUNTS_BY_TOPIC_SQL),
    "title_word_counts_by_day": (q.title_word_counts_by_day, words.TITLE_WORD_COUNTS_BY_DAY_SQL),
    "headline_word_counts": (q.headline_word_counts, words.HEADLINE_WORD_COUNTS_SQL),
    "headline_word_counts_by_topic": (q.headline_word_counts_by_topic,
                                      words.HEADLINE_WORD_COUNTS_BY_TOPIC_SQL),
    "headline_word_counts_by_day": (q.headline_word_counts_by_day,
                                    words.HEADLINE_WORD_COUNTS_BY_DAY_SQL),
    "word_counts_by_topic_day": (q.word_counts_by_topic_day, words.WORD_COUNTS_BY_TOPIC_DAY_SQL),
    "word_frequency_report": (q.word_frequency_report, words.WORD_FREQUENCY_REPORT_SQL),
    "vocabulary_size_by_topic": (q.vocabulary_size_by_topic, words.VOCABULARY_SIZE_BY_TOPIC_SQL),
    "title_bigram_counts": (q.title_bigram_counts, words.TITLE_BIGRAM_COUNTS_SQL),
    "headline_bigram_counts": (q.headline_bigram_counts, words.HEADLINE_BIGRAM_COUNTS_SQL),
    "topic_share_by_day": (q.topic_share_by_day, articles.TOPIC_SHARE_BY_DAY_SQL),
    "outlet_topic_mix": (q.outlet_topic_mix, articles.OUTLET_TOPIC_MIX_SQL),
    "duplicate_articles": (q.duplicate_articles, articles.DUPLICATE_ARTICLES_SQL),
    "articles_by_source_day": (q.articles_by_source_day, articles.ARTICLES_BY_SOURCE_DAY_SQL),
    "news_feedback_coverage": (q.news_feedback_coverage, articles.NEWS_FEEDBACK_COVERAGE_SQL),
    "title_top_words": (q.title_top_words, vocabulary.TITLE_TOP_WORDS_SQL),
    "headline_top_words": (q.headline_top_words, vocabulary.HEADLINE_TOP_WORDS_SQL),
    "title_cooccurrence": (q.title_cooccurrence, cooccurrence.TITLE_COOCCURRENCE_SQL),
    "headline_cooccurrence": (q.headline_cooccurrence, cooccurrence.HEADLINE_COOCCURRENCE_SQL),
    "title_cooccurrence_token": (q.title_cooccurrence_token,
                                 cooccurrence.TITLE_COOCCURRENCE_TOKEN_SQL),
    "headline_cooccurrence_token": (q.headline_cooccurrence_token,
                                    cooccurrence.HEADLINE_COOCCURRENCE_TOKEN_SQL),
    "sentiment_summary": (q.sentiment_summary, sentiment.SENTIMENT_SUMMARY_SQL),
    "sentiment_report_long": (q.sentiment_report_long, sentiment.SENTIMENT_REPORT_LONG_SQL),
    "sentiment_by_day": (q.sentiment_by_day, sentiment.SENTIMENT_BY_DAY_SQL),
    "sentiment_by_source": (q.sentiment_by_source, sentiment.SENTIMENT_BY_SOURCE_SQL),
    "sentiment_score_quality": (q.sentiment_score_quality, sentiment.SENTIMENT_SCORE_QUALITY_SQL),
    "popularity_hourly": (q.popularity_hourly, popularity.POPULARITY_HOURLY_SQL),
    "popularity_daily": (q.popularity_daily, popularity.POPULARITY_DAILY_SQL),
    "popularity_by_topic_platform": (q.popularity_by_topic_platform,
                                     popularity.POPULARITY_BY_TOPIC_PLATFORM_SQL),
    "popularity_deciles": (q.popularity_deciles, popularity.POPULARITY_DECILES_SQL),
    "feedback_long": (q.feedback_long, series.FEEDBACK_LONG_SQL),
    "first_observed_slice": (q.first_observed_slice, series.FIRST_OBSERVED_SLICE_SQL),
    "popularity_increments": (q.popularity_increments, series.POPULARITY_INCREMENTS_SQL),
    "peak_hour": (q.peak_hour, series.PEAK_HOUR_SQL),
    "feedback_quality": (q.feedback_quality, series.FEEDBACK_QUALITY_SQL),
    "feedback_duplicate_ids": (q.feedback_duplicate_ids, series.FEEDBACK_DUPLICATE_IDS_SQL),
    "news_ingest": (q.news_ingest, ingest.NEWS_INGEST_SQL),
    "feedback_ingest": (q.feedback_ingest, series.FEEDBACK_INGEST_SQL),
    "popularity_report": (q.popularity_report, popularity.POPULARITY_REPORT_SQL),
    "popularity_lines": (q.popularity_lines, popularity.POPULARITY_LINES_SQL),
    "cooccurrence_matrix_rows": (q.cooccurrence_matrix_rows,
                                 cooccurrence.COOCCURRENCE_MATRIX_ROWS_SQL),
    "cooccurrence_report": (q.cooccurrence_report, cooccurrence.COOCCURRENCE_REPORT_SQL),
    "attention_half_life": (q.attention_half_life, insights.ATTENTION_HALF_LIFE_SQL),
    "poll_log_quality": (q.poll_log_quality, insights.POLL_LOG_QUALITY_SQL),
    "poll_outages": (q.poll_outages, polls.POLL_OUTAGES_SQL),
    "vocabulary_matches": (q.vocabulary_matches, cooccurrence.VOCABULARY_MATCHES_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, dataset):
    query, sql = CASES[name]
    d = data_dir(dataset)
    assert_same_rows(spark_rows(query(spark, d)), duckdb_rows(sql, d))
