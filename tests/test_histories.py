"""Version histories, daily summaries, profiles, bursts, change points and live standings
against plain Python over the same rows, for any cut into batches."""

import math
import random
import re
from collections import defaultdict
from functools import reduce
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslens.config import NEWS_COLUMNS, TRACKED_TOPICS
from newslens.operators import timelines
from newslens.plans import history, jobs
from newslens.plans import queries as q
from newslens.session import stored
from newslens.sources.tables import news_table
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

SCORE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number(score):
    text = (score or "").strip(" ")
    return float(text) if SCORE.fullmatch(text) else None


def mean(values):
    values = [v for v in values if v is not None]
    return math.fsum(values) / len(values) if values else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def rows_in_order(spark, folder):
    return news_table(spark, folder, with_position=True).orderBy("_file", "_pos").select(*NEWS_COLUMNS).collect()


def versions_by_hand(rows):
    out, last = [], {}
    for r in map(tuple, rows):
        old = last.get(r[0])
        if old is None or old[2] != r:
            changed = [c for c, a, b in zip(NEWS_COLUMNS, old[2], r) if a != b] if old else []
            last[r[0]] = [(old[0] if old else 0) + 1, changed, r]
            out.append((r[0], last[r[0]][0], *r[1:], changed))
    return [(*v, v[1] == last[v[0]][0]) for v in out]


def test_versions_equal_a_walk_through_the_rows(spark, folder):
    assert_same_rows(spark_rows(jobs.article_version_history(spark, folder)), versions_by_hand(rows_in_order(spark, folder)))


def batches(news, cuts):
    edges = [0, *cuts, 1 << 40]
    return [news.where((F.col("_pos") >= a) & (F.col("_pos") < b)) for a, b in zip(edges, edges[1:])]


def test_any_batches_give_the_same_tables(spark):
    news = news_table(spark, data_dir("odd"), with_position=True)
    parts = batches(news, (700, 900, 2500))
    versions = reduce(lambda t, b: stored(history.merge_versions(t, b), "versions"), [*parts, parts[-1]], None)
    assert_same_rows(spark_rows(versions.select(*history.VERSION_COLUMNS)), versions_by_hand(rows_in_order(spark, data_dir("odd"))))
    current = stored(history.merge_current(None, parts[0]), "current")
    summary = history.summarise(current)
    for batch in [*parts[1:], parts[-1]]:
        after = stored(history.merge_current(current, batch), "current")
        summary, current = stored(history.merge_summary(summary, current, after, batch), "summary"), after
    assert_same_rows(spark_rows(summary), spark_rows(jobs.daily_topic_summary(spark, data_dir("odd"))))


def test_daily_summary_counts_each_article_once(spark, folder):
    groups = defaultdict(list)
    for r in {r["IDLink"]: r for r in rows_in_order(spark, folder)}.values():
        if r["Topic"] in TRACKED_TOPICS:
            groups[r["Topic"], r["PublishDate"] if r["PublishDate"] is None else r["PublishDate"].split(" ")[0]].append(r)
    total = lambda rows, c: sum(v) if (v := [r[c] for r in rows if r[c] not in (None, -1)]) else None
    want = [(*k, len(v), mean(number(r["SentimentTitle"]) for r in v), mean(number(r["SentimentHeadline"]) for r in v),
             *[total(v, c) for c in ("Facebook", "GooglePlus", "LinkedIn")]) for k, v in groups.items()]
    assert_same_rows(spark_rows(jobs.daily_topic_summary(spark, folder)), want)


def test_profiles_have_all_figures_of_an_article(spark, folder):
    hourly, daily = ({(r.IDLink, r.platform, r.topic): r.avg_popularity for r in f(spark, folder).collect()}
                     for f in (q.popularity_hourly, q.popularity_daily))
    polled = {(r.IDLink, r.platform): (r.latest_polled_at, r.popularity) for r in q.feedback_series_upsert(spark, folder).collect()}
    files, platforms = defaultdict(list), defaultdict(list)
    for (i, *k), value in sorted(hourly.items(), key=str):
        files[i].append((*k, value, daily[i, *k]))
    for (i, platform), value in sorted(polled.items(), key=str):
        platforms[i].append((platform, *value))
    got = {r.IDLink: r for r in jobs.article_profiles(spark, folder).collect()}
    last = {r["IDLink"]: r for r in rows_in_order(spark, folder)}
    assert got.keys() == last.keys()
    for i, r in got.items():
        assert (r.title, r.headline, r.source, r.topic) == tuple(last[i][c] for c in ("Title", "Headline", "Source", "Topic"))
        assert r.sentiment_title == number(last[i]["SentimentTitle"])
        assert list(map(tuple, r.averages)) == files[i] and list(map(tuple, r.latest)) == platforms[i]


def test_busy_days_are_the_best_of_all_choices():
    rng = np.random.default_rng(1)
    gain = rng.integers(-3, 4, (200, 7)).astype(float)
    for row, got in zip(gain, timelines.busy_days(gain, 2.0)):
        choices = [[k >> d & 1 for d in range(7)] for k in range(128)]
        runs = lambda c: sum(b and not a for a, b in zip([0, *c], c))
        value = lambda c: (sum(g for g, b in zip(row, c) if b) - 2 * runs(c), -sum(c))
        assert value(got.astype(int).tolist()) == max(map(value, choices))


def test_bursts_of_a_word(spark):
    rows = [("economy", f"2025-01-{d:02d} 10:00:00", "rates  rise" if d in (10, 11, 12) and k < 8 else "a rates" if k == 0 else "b")
            for d in range(1, 29) for k in range(10)]
    # Made-up rows that do not count: no title, no plain date, another topic.
    rows += [("economy", "2025-01-10", None), ("economy", "2025-01-10T09:00:00", "rise"), ("sport", "2025-01-10", "rise")]
    news = spark.createDataFrame(rows, "Topic string, PublishDate string, Title string")
    got = {r.word: r for r in timelines.title_word_bursts(news).collect()}
    p = 24 / 280
    weight = 3 * (8 * math.log(2) + 2 * math.log((1 - 2 * p) / (1 - p)))
    assert got.keys() == {"rates", "rise"} and got["rise"][:5] == ("economy", "rise", "2025-01-10", "2025-01-12", 24)
    assert got["rise"].weight == pytest.approx(weight)
    for without in (news.limit(0), news.where("Title = 'b'")):  # no title, and no word with a burst
        assert timelines.title_word_bursts(without).count() == 0


def test_steady_periods_are_the_cheapest_division():
    rng = random.Random(2)
    for _ in range(60):
        days = [[rng.choice((0.0, 0.5, 3.0)) for _ in range(rng.randrange(1, 4))] for _ in range(7)]
        figures = [np.array([f(d) for d in days], float) for f in (len, sum, lambda d: sum(x * x for x in d))]
        spread = lambda part: sum((x - mean(part)) ** 2 for x in part)
        cost = lambda starts: sum(spread(sum(days[a:b], [])) for a, b in zip(starts, [*starts[1:], 7])) + 1.3 * (len(starts) - 1)
        best = min((round(cost([0, *c]), 9), n) for n in range(7) for c in combinations(range(1, 7), n))
        got = timelines.steady_periods(*figures, 1.3)
        assert (round(cost(got), 9), len(got) - 1) == best


def test_change_points_of_a_topic(spark):
    score = lambda d: 0.1 if d < 15 else 0.6
    rows = [("obama", f"2025-01-{d:02d} 10:00:00", f" {score(d) + shift} ") for d in range(1, 29) for shift in (-0.01, 0.01)]
    rows += [("economy", f"2025-01-{d:02d}", "0.3") for d in range(1, 29)] + [("obama", "2025-01-03", "n/a"), ("obama", None, "0.9")]
    got = timelines.sentiment_change_points(spark.createDataFrame(rows, "Topic string, PublishDate string, SentimentTitle string"))
    assert_same_rows(spark_rows(got), [("obama", 1, "2025-01-01", "2025-01-14", 28, 0.1), ("obama", 2, "2025-01-15", "2025-01-28", 28, 0.6),
                                       ("economy", 1, "2025-01-01", "2025-01-28", 28, 0.3)])


def standing_by_hand(spark, folder):
    topic = {r["IDLink"]: r["Topic"] for r in rows_in_order(spark, folder)}
    out = defaultdict(lambda: [0, 0])
    for r in q.feedback_series_upsert(spark, folder).collect():
        if topic.get(r.IDLink) in TRACKED_TOPICS and r.popularity != -1:
            out[topic[r.IDLink], r.platform][0] += 1
            out[topic[r.IDLink], r.platform][1] += r.popularity
    return [(*k, *v) for k, v in out.items()]
