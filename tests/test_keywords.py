"""Keyword queries against their reference SQL (DuckDB)."""

import pytest

from newslens.operators import keywords
from newslens.plans import queries as q
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_dir

CASES = {
    "topic_word_lift": (q.topic_word_lift, keywords.TOPIC_WORD_LIFT_SQL),
    "tfidf_topic_keywords": (q.tfidf_topic_keywords, keywords.TFIDF_TOPIC_KEYWORDS_SQL),
    "word_pair_pmi": (q.word_pair_pmi, keywords.WORD_PAIR_PMI_SQL),
    "trending_title_words": (q.trending_title_words, keywords.TRENDING_TITLE_WORDS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_keyword_query_matches_sql(spark, name, dataset):
    query, sql = CASES[name]
    d = data_dir(dataset)
    assert_same_rows(spark_rows(query(spark, d)), duckdb_rows(sql, d))


def test_trending_finds_rows_somewhere(spark):
    rows = q.trending_title_words(spark, data_dir("sf0.1")).count()
    assert rows >= 1
