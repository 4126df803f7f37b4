"""Outages and readings before publication against a search through all rows.  The articles
and polls are made up for the tests; few articles and times make ties and repeats frequent."""

import datetime
import random

import pytest

from newslens.operators.outlets import outlet_reach_at_publication
from newslens.operators.polls import poll_outages

START = datetime.datetime(2016, 1, 1)
NEWS = "IDLink long, Source string, PublishDate string, _file string, _pos long"
POLLS = "poll_id long, IDLink long, platform string, polled_at timestamp, popularity long"


def random_polls(rng, n, step, span):
    at = lambda: START + datetime.timedelta(minutes=step * rng.randrange(span))
    return [(k, rng.randrange(8), rng.choice(["Facebook", "LinkedIn"]), at(), rng.choice([None, -1, 0, 5, 9])) for k in range(n)]


@pytest.mark.parametrize("seed", range(3))
def test_latest_reading_of_other_articles(spark, seed):
    rng = random.Random(seed)
    polls = random_polls(rng, 150, 240, 30)
    news = [(i, rng.choice(["a", "A", None]) if i > 3 else "a", rng.choice([
        "2016-01-04", str(START + datetime.timedelta(minutes=240 * rng.randrange(30)))]), "f", i) for i in range(8)]
    source = {i: s for i, s, *_ in news}
    expected = set()
    for i, s, published, *_ in news:
        for platform in ("Facebook", "GooglePlus", "LinkedIn") if s and " " in published else ():
            time = datetime.datetime.fromisoformat(published)
            read = [(at, n, -other) for _, other, where, at, n in polls if where == platform and n not in (None, -1)
                    and source[other] == s and other != i and at < time]
            at, n, other = max(read, default=(None, None, None))
            expected.add((i, platform, s, time, None if other is None else -other, at, n))
    got = outlet_reach_at_publication(spark.createDataFrame(news, NEWS), spark.createDataFrame(polls, POLLS)).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


@pytest.mark.parametrize("seed", range(3))
def test_outages_between_readings(spark, seed):
    polls = random_polls(random.Random(seed), 120, 5, 400)
    expected = set()
    for platform in ("Facebook", "LinkedIn"):
        read = sorted({at for _, _, where, at, n in polls if where == platform and n is not None})
        for a, b in zip(read, read[1:]):
            if b - a > datetime.timedelta(minutes=20):
                failed = sum(where == platform and n is None and a < at < b for _, _, where, at, n in polls)
                expected.add((platform, a, b, (b - a).seconds, failed))
    got = poll_outages(spark.createDataFrame(polls, POLLS)).collect()
    assert expected and len(got) == len(expected) and set(map(tuple, got)) == expected


def test_no_polls(spark):
    none = spark.createDataFrame([], POLLS)
    news = spark.createDataFrame([(1, "a", "2016-01-01 00:00:00", "f", 0)], NEWS)
    assert poll_outages(none).count() == 0
    assert [r.read_IDLink for r in outlet_reach_at_publication(news, none).collect()] == [None] * 3
