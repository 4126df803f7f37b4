"""Hand-worked answers on tiny tables built here (all rows are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from newslens.operators import cooccurrence as co
from newslens.operators import popularity as pop
from newslens.operators import sentiment as sen
from newslens.operators import words
from newslens.operators.vocabulary import top_words

NEWS = [
    (1, "oil price oil", "price of oil", "economy", "2016-01-01 09:00:00", "0.5", "-0.25"),
    (2, "soil price", None, "economy", "2016-01-01 23:59:59", "-0.25", "0.75"),
    (3, "Oil price, up", "oil  up ", "economy", "2016-01-02 00:00:00", "0.5", "1.0"),
    (4, "Obama talks", "talks in Berlin", "obama", "2016-01-02 10:00:00", "0.25", "0.5"),
    (5, "talks end", "Berlin talks", "obama", "2016-01-02", "0.75", "-1.0"),
    (6, "new Xbox", "Xbox up", "microsoft", "2016-01-01 12:00:00", "-0.5", "0.125"),
    (7, "peace talks", "talks", "palestine", "2016-01-02 08:00:00", "0.0", "-0.5"),
    (8, "oil", "oil", "Economy", "2016-01-01 01:00:00", "n/a", "n/a"),
]
NEWS_SCHEMA = ("IDLink bigint, Title string, Headline string, Topic string, PublishDate string, "
               "SentimentTitle string, SentimentHeadline string")


@pytest.fixture(scope="module")
def news(spark):
    return spark.createDataFrame(NEWS, NEWS_SCHEMA)


def ordered(df, by=()):
    return [tuple(r) for r in words.sort_by_frequency(df, by).collect()]


@pytest.mark.parametrize("field,by,n_rows,first", [
    ("title", (), 12, [("oil", 3), ("talks", 3), ("price", 2)]),
    ("title", ("topic",), 14, [("economy", "oil", 2), ("economy", "price", 2), ("obama", "talks", 2)]),
    ("title", ("day",), 12, [("2016-01-01", "oil", 3), ("2016-01-02", "talks", 3),
                             ("2016-01-01", "price", 2)]),
    ("headline", (), 9, [("oil", 3), ("talks", 3), ("", 2)]),
    ("headline", ("topic",), 12, [("economy", "", 2), ("economy", "oil", 2), ("obama", "Berlin", 2)]),
    ("headline", ("day",), 11, [("2016-01-02", "talks", 3), ("2016-01-01", "oil", 2),
                                ("2016-01-02", "", 2)]),
])
def test_word_counts(news, field, by, n_rows, first):
    counts = words.word_counts(news, field, by)
    rows = ordered(counts.select(*by, "word", "n"), by)
    assert len(rows) == n_rows
    assert sum(r[-1] for r in rows) == (17 if field == "title" else 16)
    assert rows[:3] == first


def test_sentiment_uses_each_field_and_labels_by_topic(news):
    got = {r.topic: (r.n_articles, r.title_sum, r.title_avg, r.headline_sum, r.headline_avg)
           for r in sen.sentiment_summary(news).collect()}
    assert got == {
        "economy": (3, 0.75, 0.25, 1.5, 0.5),
        "microsoft": (1, -0.5, -0.5, 0.125, 0.125),
        "obama": (2, 1.0, 0.5, -0.5, -0.25),
        "palestine": (1, 0.0, 0.0, -0.5, -0.5),
    }


def matrix(cells, topic):
    rows = [r for r in cells.collect() if r.topic == topic]
    m = max(r.rank_i for r in rows)
    out = [[0] * m for _ in range(m)]
    for r in rows:
        out[r.rank_i - 1][r.rank_j - 1] = r.n
    return out


@pytest.mark.parametrize("method", ["fused", "matrix", "pairs"])
def test_title_cooccurrence_both_match_modes(news, method):
    vocab = top_words(news, "title", k=4)
    assert [r.word for r in vocab.where("topic = 'economy'").orderBy("rank").collect()] == [
        "oil", "price", "Oil", "price,"]
    texts = co.topic_texts(news, "title")
    sub = co.cooccurrence_cells(texts, vocab, "substring", method, k=4)
    tok = co.cooccurrence_cells(texts, vocab, "token", method, k=4)
    assert matrix(sub, "economy") == [[2, 2, 0, 0], [2, 3, 1, 1], [0, 1, 1, 1], [0, 1, 1, 1]]
    assert matrix(tok, "economy") == [[1, 1, 0, 0], [1, 2, 0, 0], [0, 0, 1, 1], [0, 0, 1, 1]]


def test_headline_cooccurrence_counts_the_empty_word(news):
    vocab = top_words(news, "headline", k=3)
    assert [r.word for r in vocab.where("topic = 'economy'").orderBy("rank").collect()] == [
        "", "oil", "of"]
    cells = co.cooccurrence_cells(co.topic_texts(news, "headline"), vocab, "substring", k=3)
    assert matrix(cells, "economy") == [[2, 2, 1], [2, 2, 1], [1, 1, 1]]


@pytest.fixture(scope="module")
def feedback(spark):
    def row(source, idlink, values):
        return (idlink, source, *values)

    rows = [
        row("Facebook_Economy", 1, list(range(1, 145))),
        row("Facebook_Economy", 2, [-1] * 144),
        row("Facebook_Economy", 10, [-1] * 72 + [10] * 72),
        row("Facebook_Palestine", 1, [4] * 144),
        row("Facebook_Palestine", 3, [2] * 144),
        row("Facebook_Palestine", 3, [2] * 144),
    ]
    schema = "IDLink bigint, source_file string, " + ", ".join(f"TS{k} bigint" for k in range(1, 145))
    return spark.createDataFrame(rows, schema)


def test_hourly_and_daily_averages(feedback):
    hourly = {(r.topic, r.IDLink): r.avg_popularity for r in pop.popularity_hourly(feedback).collect()}
    daily = {(r.topic, r.IDLink): r.avg_popularity for r in pop.popularity_daily(feedback).collect()}
    assert hourly == {("economy", 1): 73.5, ("economy", 2): -1.0, ("economy", 10): 4.5,
                      ("palestine", 1): 4.0, ("palestine", 3): 4.0}
    assert daily == {("economy", 1): 108.0, ("economy", 2): -1.0, ("economy", 10): 4.5,
                     ("palestine", 1): 4.0, ("palestine", 3): 4.0}


def test_report_lines_keep_every_topic_in_numeric_order(feedback):
    lines = pop.popularity_lines(feedback).where(F.col("grain") == "hour").orderBy("seq")
    assert [r.line for r in lines.collect()] == ["ID1:73.5", "ID2:-1.0", "ID10:4.5", "ID1:4.0",
                                                 "ID3:4.0"]
    assert [r.seq for r in lines.collect()] == [1, 2, 3, 4, 5]
