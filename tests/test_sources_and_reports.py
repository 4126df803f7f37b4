"""Readers and report writers: round trips through files in a fresh folder."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from newslens.operators import popularity as pop
from newslens.operators import words
from newslens.plans import ingest
from newslens.plans.reports import (
    cooccurrence_tables,
    run_analysis,
    write_popularity_reports,
    write_word_frequency,
)
from newslens.sources import read_feedback_files, read_news
from tests.conftest import data_dir

# Made-up articles: a quoted comma with doubled quotes, a null headline, an
# off-list topic with a malformed score, and a row without a title.
NEWS_ROWS = [
    ["IDLink", "Title", "Headline", "Source", "Topic", "PublishDate", "SentimentTitle",
     "SentimentHeadline", "Facebook", "GooglePlus", "LinkedIn"],
    ["1", "oil price oil", "price of oil", "A", "economy", "2016-01-01 09:00:00", "0.5", "-0.25",
     "3", "1", "0"],
    ["2", 'He said "no", then left', "", "B", "economy", "2016-01-01 23:59:59", "-0.25", "0.75",
     "0", "0", "-1"],
    ["3", "new Xbox", "Xbox up", "A", "microsoft", "2016-01-02", "-0.5", "0.125", "1", "1", "1"],
    ["4", "oil", "oil", "C", "Economy", "2016-01-01 01:00:00", "n/a", "n/a", "0", "0", "0"],
    ["5", "", "x", "C", "obama", "2016-01-03 01:00:00", "0.25", "0.5", "0", "0", "0"],
    ["", "no id", "x", "C", "obama", "2016-01-03 01:00:00", "0.25", "0.5", "0", "0", "0"],
]


def write_news_csv(path):
    with open(path, "w", newline="") as f:
        csv.writer(f, quoting=csv.QUOTE_MINIMAL, doublequote=True).writerows(NEWS_ROWS)


def write_feedback_csvs(folder, slices=144):
    os.makedirs(folder, exist_ok=True)
    for p in ("Facebook", "GooglePlus", "LinkedIn"):
        for t in ("Economy", "Microsoft", "Obama", "Palestine"):
            with open(os.path.join(folder, f"{p}_{t}.csv"), "w", newline="") as f:
                w = csv.writer(f)
                w.writerow(["IDLink"] + [f"TS{k}" for k in range(1, slices + 1)])
                w.writerow(["1"] + [str(k) for k in range(1, slices + 1)])
                w.writerow(["10"] + ["-1"] * 72 + ["10"] * 72)
                w.writerow(["2"] + ["-1"] * slices)


def test_csv_news_keeps_quoted_commas(spark, tmp_path):
    path = str(tmp_path / "news.csv")
    write_news_csv(path)
    df = read_news(spark, path)
    titles = {r.IDLink: r.Title for r in df.collect()}
    assert titles[2] == 'He said "no", then left'
    assert df.count() == len(NEWS_ROWS) - 1


def test_csv_news_requires_columns(spark, tmp_path):
    path = str(tmp_path / "bad.csv")
    with open(path, "w") as f:
        f.write("IDLink,Title\n1,x\n")
    with pytest.raises(ValueError, match="missing required columns"):
        read_news(spark, path)


def test_news_ingest_quarantines_untyped_rows(spark, tmp_path):
    path = str(tmp_path / "news.csv")
    write_news_csv(path)
    counts = ingest.ingest_news(spark, path, str(tmp_path / "out"))
    # An unquoted empty CSV field reads as null, so the empty title is missing too.
    assert counts == {"articles": 4, "quarantine": 2}
    held = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert sorted(r.reason for r in held.collect()) == ["missing IDLink", "missing Title"]
    typed = spark.read.parquet(str(tmp_path / "out" / "articles"))
    row = {r.IDLink: r for r in typed.collect()}
    assert row[4].sentiment_title is None and row[1].sentiment_title == 0.5
    assert str(row[3].published_at) == "2016-01-02 00:00:00"


def test_feedback_files_round_trip(spark, tmp_path):
    folder = str(tmp_path / "fb")
    write_feedback_csvs(folder)
    wide = read_feedback_files(spark, folder)
    assert wide.count() == 36
    hourly = {(r.platform, r.topic, r.IDLink): r.avg_popularity
              for r in pop.popularity_hourly(wide).collect()}
    assert hourly[("Facebook", "economy", 1)] == 73.5
    assert hourly[("Facebook", "economy", 10)] == 4.5
    daily = {(r.platform, r.topic, r.IDLink): r.avg_popularity
             for r in pop.popularity_daily(wide).collect()}
    assert daily[("Facebook", "economy", 1)] == 108.0


def test_missing_feedback_file_is_reported(spark, tmp_path):
    folder = str(tmp_path / "fb")
    write_feedback_csvs(folder)
    os.remove(os.path.join(folder, "LinkedIn_Obama.csv"))
    with pytest.raises(FileNotFoundError, match="LinkedIn_Obama"):
        read_feedback_files(spark, folder)


def test_fractional_slice_fails(spark, tmp_path):
    folder = str(tmp_path / "fb")
    write_feedback_csvs(folder, slices=3)
    with open(os.path.join(folder, "Facebook_Economy.csv"), "a") as f:
        f.write("7,1.5,2,3\n")
    with pytest.raises(Exception, match="not a whole number"):
        read_feedback_files(spark, folder, n_slices=3).collect()


def test_popularity_reports_order_lines(spark, tmp_path):
    folder = str(tmp_path / "fb")
    write_feedback_csvs(folder)
    out = str(tmp_path / "reports")
    write_popularity_reports(pop.popularity_report(read_feedback_files(spark, folder)), out)
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == sorted(
        ["_SUCCESS"] + [f"report={p}_{g}" for p in ("Facebook", "GooglePlus", "LinkedIn")
                        for g in ("day", "hour")])
    folder_hour = os.path.join(out, "report=Facebook_hour")
    lines = []
    for name in sorted(os.listdir(folder_hour)):
        if name.startswith("part-"):
            with open(os.path.join(folder_hour, name)) as f:
                lines += f.read().splitlines()
    assert lines[:3] == ["ID1:73.5", "ID2:-1.0", "ID10:4.5"]
    assert len(lines) == 12


def test_word_frequency_report_round_trip(spark, tmp_path):
    news = spark.read.parquet(f"{data_dir('sf0.001')}/news.parquet")
    counts = words.word_frequency(news)
    out = str(tmp_path / "wf")
    write_word_frequency(counts, out)
    back = spark.read.parquet(out)
    assert back.count() == counts.count()
    sums = {(r.field, r.grouping): r.s for r in back.groupBy("field", "grouping").agg(
        F.sum("n").alias("s")).collect()}
    for field in ("title", "headline"):
        assert sums[(field, "all")] == sums[(field, "topic")] == sums[(field, "day")]


def test_cooccurrence_matrices_are_symmetric_and_complete(spark):
    news = spark.read.parquet(f"{data_dir('sf0.01')}/news.parquet")
    rows, vocab = cooccurrence_tables(news)
    mats = {}
    for r in rows.collect():
        mats.setdefault((r.field, r.topic), {})[r.rank_i] = r.counts
    sizes = {(r.field, r.topic): 0 for r in vocab.collect()}
    for r in vocab.collect():
        sizes[(r.field, r.topic)] += 1
    assert set(mats) == set(sizes)
    for key, m in mats.items():
        n = sizes[key]
        assert sorted(m) == list(range(1, n + 1))
        for i in range(1, n + 1):
            assert len(m[i]) == n
            for j in range(1, n + 1):
                assert m[i][j - 1] == m[j][i - 1]
                assert m[i][j - 1] <= min(m[i][i - 1], m[j][j - 1])


def test_cooccurrence_methods_agree(spark):
    from newslens.operators.cooccurrence import cooccurrence

    news = spark.read.parquet(f"{data_dir('odd')}/news.parquet")
    for match in ("substring", "token"):
        a = {tuple(r) for r in cooccurrence(news, "title", match=match, method="fused").collect()}
        b = {tuple(r) for r in cooccurrence(news, "title", match=match, method="pairs").collect()}
        c = {tuple(r) for r in cooccurrence(news, "title", match=match, method="matrix").collect()}
        assert a == b == c


def test_whole_analysis_writes_every_report(spark, tmp_path):
    folder = str(tmp_path / "fb")
    write_feedback_csvs(folder)
    news_path = str(tmp_path / "news.csv")
    write_news_csv(news_path)
    result = {r.report: r.rows for r in run_analysis(spark, news_path, folder,
                                                      str(tmp_path / "all")).collect()}
    assert set(result) == {"word_frequency", "popularity", "sentiment", "cooccurrence"}
    assert result["popularity"] == 72
    # Four labelled values for each of the three tracked topics present.
    assert result["sentiment"] == 12


def test_feedback_ingest_writes_every_slice_partitioned(spark, tmp_path):
    folder = str(tmp_path / "fb")
    write_feedback_csvs(folder)
    out = str(tmp_path / "ingested")
    counts = ingest.ingest_feedback(spark, folder, out)
    assert counts == {"feedback_long": 36 * 144}
    parts = sorted(n for n in os.listdir(os.path.join(out, "feedback_long")) if n.startswith("platform="))
    assert parts == ["platform=Facebook", "platform=GooglePlus", "platform=LinkedIn"]
    back = spark.read.parquet(os.path.join(out, "feedback_long"))
    row = back.where("platform = 'Facebook' AND topic = 'economy' AND IDLink = 10 AND slice = 73")
    assert [r.popularity for r in row.collect()] == [10]


def test_one_feedback_csv_reads_like_the_set(spark, tmp_path):
    from newslens.sources import read_feedback

    folder = str(tmp_path / "fb")
    write_feedback_csvs(folder)
    one = read_feedback(spark, os.path.join(folder, "GooglePlus_Palestine.csv"))
    rows = {r.IDLink: (r.source_file, r.TS1, r.TS144) for r in one.collect()}
    assert rows == {1: ("GooglePlus_Palestine", 1, 144), 10: ("GooglePlus_Palestine", -1, 10),
                    2: ("GooglePlus_Palestine", -1, -1)}
