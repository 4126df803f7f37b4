"""Whole jobs: what they return equals the plain query, and what they write is in order."""

import glob

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from newslens.plans import jobs
from newslens.plans import queries as q
from newslens.session import checkpoint_root
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

JOBS = ["word_frequency_report", "popularity_report", "popularity_lines", "sentiment_report", "cooccurrence_report",
        "cooccurrence_matrix_rows", "news_ingest", "feedback_ingest", "news_upsert_by_id", "feedback_series_upsert"]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_the_rows_of_its_query(spark, name, dataset):
    d = data_dir(dataset)
    job, query = getattr(jobs, name)(spark, d), getattr(q, name)(spark, d)
    assert job.columns == query.columns
    assert_same_rows(spark_rows(job), spark_rows(query))


def written(spark, name, job):
    """The folder that ``job`` writes under ``name``."""
    pattern = checkpoint_root(spark) + f"/{name}-*"
    before = set(glob.glob(pattern))
    job(spark, data_dir("sf0.001"))
    folder, = (f for f in set(glob.glob(pattern)) - before if "-".join(f.rsplit("-", 1)[:-1]).endswith(name))
    return folder


def lines(folder):
    """All lines of a report, part files in name order."""
    return [x for p in sorted(glob.glob(f"{folder}/part-*")) for x in open(p, encoding="utf-8").read().splitlines()]


def test_written_word_counts_are_ordered(spark):
    folder = written(spark, "word-frequency", jobs.word_frequency_report)
    sets = glob.glob(f"{folder}/field=*/grouping=*")
    assert len(sets) == 6
    for one in sets:
        counts = [r["n"] for p in sorted(glob.glob(f"{one}/part-*")) for r in spark.read.parquet(p).collect()]
        assert counts and counts == sorted(counts, reverse=True)


def test_written_popularity_lines_are_ordered(spark):
    folder = written(spark, "popularity", jobs.popularity_lines)
    for platform in ("Facebook", "GooglePlus", "LinkedIn"):
        for grain in ("hour", "day"):
            rows = q.popularity_lines(spark, data_dir("sf0.001")).where(
                (F.col("platform") == platform) & (F.col("grain") == grain)).orderBy("seq").collect()
            assert lines(f"{folder}/report={platform}_{grain}") == [r["line"] for r in rows]


def test_written_sentiment_has_sums_before_means(spark):
    stats = [x.split(",")[1] for x in lines(written(spark, "sentiment", jobs.sentiment_report))[1:]]
    assert set(stats) == {"sum", "avg"} and stats == sorted(stats, reverse=True)


def test_written_matrices_come_with_their_words(spark):
    folder = written(spark, "cooccurrence", jobs.cooccurrence_report)
    matrix, words = (spark.read.json(f"{folder}/{part}") for part in ("matrix", "vocabulary"))
    assert matrix.select("field", "topic").distinct().count() == 8
    assert_same_rows(spark_rows(matrix.select("field", "topic", "rank_i", "word_i")),
                     spark_rows(words.select("field", "topic", "rank", "word")))
    expected = q.cooccurrence_report(spark, data_dir("sf0.001"))
    assert_same_rows(spark_rows(matrix.select(expected.columns)), spark_rows(expected))


def test_long_feedback_is_written_without_sorting_its_rows(spark, monkeypatch):
    key, files = "spark.sql.maxConcurrentOutputFileWriters", []
    write = DataFrameWriter.parquet

    def watched(writer, path, *args, **kwargs):
        if "/feedback-long-" in path:
            files.append(int(spark.conf.get(key)))
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(key)
    jobs.feedback_ingest(spark, data_dir("sf0.001"))
    assert len(files) == 1 and files[0] >= 12  # of each platform and tracked topic
    assert spark.conf.get(key) == before
