"""Bursts of words and shifts of tone along a topic's days.

Titles are counted per day with plain aggregates.  What is left, a series of one number per
day, is divided by dynamic programming inside tasks: for words many series at a time, for
tone one series per topic.  A series is as long as the calendar, however many articles there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.config import TRACKED_TOPICS
from newslens.functions.scores import parse_score
from newslens.functions.text import publish_day, tokens

DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def dated(news: DataFrame, topics, *columns) -> DataFrame:
    """(topic, day, ...) of rows of the given topics whose publication day is written as a date."""
    return news.where(F.col("Topic").isin(list(topics))).select(
        F.col("Topic").alias("topic"), publish_day("PublishDate").alias("day"), *columns).where(F.col("day").rlike(DAY))


def busy_days(gain: np.ndarray, cost: float) -> np.ndarray:
    """For each row of ``gain``, the days to mark so that the marked gains, less ``cost`` for
    each run of marked days, add up to the most; of equal sums, the one with fewer days."""
    rows, days = gain.shape
    idle, idle_n = np.zeros(rows), np.zeros(rows, int)
    busy, busy_n = np.full(rows, -np.inf), np.zeros(rows, int)
    stay, rest = np.zeros((days, rows), bool), np.zeros((days, rows), bool)
    better = lambda a, a_n, b, b_n: (a > b) | ((a == b) & (a_n < b_n))
    for t in range(days):
        stay[t] = better(busy, busy_n, idle - cost, idle_n)  # a busy day goes on with a run
        rest[t] = ~better(busy, busy_n, idle, idle_n)  # an idle day follows an idle one
        new_busy = gain[:, t] + np.where(stay[t], busy, idle - cost)
        new_busy_n = 1 + np.where(stay[t], busy_n, idle_n)
        idle, idle_n = np.where(rest[t], idle, busy), np.where(rest[t], idle_n, busy_n)
        busy, busy_n = new_busy, new_busy_n
    marked, now = np.zeros((rows, days), bool), better(busy, busy_n, idle, idle_n)
    for t in range(days - 1, -1, -1):
        marked[:, t] = now
        now = np.where(now, stay[t], ~rest[t])
    return marked


def title_word_bursts(news: DataFrame, topics=TRACKED_TOPICS) -> DataFrame:
    """(topic, word, start_day, end_day, n_titles, weight): periods in which a word is in
    unusually many of a topic's titles.

    A word's usual share of titles is ``p``, its share on busy days twice that.  A day's weight is
    how much better the busy share explains its titles; a period must outweigh the logarithm
    of the topic's number of days.  ``n_titles`` counts the period's titles with the word.

    Rows without title or with a date in another form are left out; repeated rows each count."""
    titles = dated(news, topics, F.array_distinct(tokens("Title")).alias("words")).where(F.col("words").isNotNull())
    per_day = titles.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("d")).orderBy("topic", "day").collect()
    calendar: dict[str, tuple[list[str], np.ndarray]] = {}
    for topic in {r["topic"] for r in per_day}:
        days = [r for r in per_day if r["topic"] == topic]
        calendar[topic] = [r["day"] for r in days], np.array([r["d"] for r in days], float)
    series = titles.select("topic", "day", F.explode("words").alias("word")).where("word != ''").groupBy("topic", "word", "day").agg(
        F.count(F.lit(1)).alias("r")).groupBy("topic", "word").agg(F.collect_list(F.struct("day", "r")).alias("days"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for topic, words in batch.groupby("topic"):
                days, d = calendar[topic]
                place, step = {day: k for k, day in enumerate(days)}, max(1, 2_000_000 // len(days))
                for first in range(0, len(words), step):
                    found = bursts(topic, words.iloc[first:first + step], days, d, place)
                    if len(found):
                        yield found

    def bursts(topic: str, words: pd.DataFrame, days: list[str], d: np.ndarray, place: dict[str, int]) -> pd.DataFrame:
        r = np.zeros((len(words), len(days)))
        for k, found in enumerate(words["days"]):
            r[k, [place[x["day"]] for x in found]] = [x["r"] for x in found]
        p = r.sum(axis=1) / d.sum()
        names, r, p = words["word"].to_numpy()[2 * p < 1], r[2 * p < 1], p[2 * p < 1, None]
        gain = r * np.log(2) + (d - r) * np.log((1 - 2 * p) / (1 - p))
        edges = np.diff(np.pad(busy_days(gain, np.log(len(days))).astype(int), ((0, 0), (1, 1))), axis=1)
        (word, start), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        return pd.DataFrame({"topic": topic, "word": names[word], "start_day": [days[a] for a in start], "end_day": [days[b - 1] for b in stop],
                             "n_titles": [int(r[w, a:b].sum()) for w, a, b in zip(word, start, stop)],
                             "weight": [gain[w, a:b].sum() for w, a, b in zip(word, start, stop)]})

    return series.mapInPandas(run, "topic string, word string, start_day string, end_day string, n_titles long, weight double")


def steady_periods(n: np.ndarray, total: np.ndarray, squares: np.ndarray, cost: float) -> list[int]:
    """Starts of the periods that divide a series best: the squared distances from each
    period's mean, plus ``cost`` for each period after the first, add up to the least.  Of
    divisions that differ by rounding errors only, the one with fewest periods is taken."""
    n, total, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (n, total, squares))
    slack = 1e-12 * max(squares[-1], 1e-300)
    best, periods, before = np.full(len(n), -cost), np.zeros(len(n), int), np.zeros(len(n), int)
    for end in range(1, len(n)):
        within = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (n[end] - n[:end])
        costs = best[:end] + cost + within
        near = np.flatnonzero(costs <= costs.min() + slack)
        before[end] = near[np.argmin(periods[near])]
        best[end], periods[end] = costs[before[end]], periods[before[end]] + 1
    starts, end = [], len(n) - 1
    while end:
        end = before[end]
        starts.append(int(end))
    return starts[::-1]


def sentiment_change_points(news: DataFrame, topics=TRACKED_TOPICS) -> DataFrame:
    """(topic, period, start_day, end_day, n_scores, title_avg): each topic's time line, divided
    on the days on which the tone of its titles shifts.

    The division has the least sum of squared distances from the periods' mean scores, where
    each further period costs the scores' variance times the logarithm of the number of days.
    Rows without a valid score or a date are left out; repeated rows each count.  A topic whose
    scores are all equal has one period."""
    scores = dated(news, topics, parse_score("SentimentTitle").alias("score")).where(F.col("score").isNotNull())
    means = scores.groupBy("topic").agg(F.avg("score").alias("mean"))
    # Distances from the topic's mean keep the sums of squares exact enough.
    days = scores.join(F.broadcast(means), "topic").withColumn("off", F.col("score") - F.col("mean")).groupBy("topic", "day", "mean").agg(
        F.count(F.lit(1)).alias("n"), F.sum("off").alias("total"), F.sum(F.col("off") ** 2).alias("squares"),
        F.min("score").alias("low"), F.max("score").alias("high"))

    def divide(topic: pd.DataFrame) -> pd.DataFrame:
        topic = topic.sort_values("day")
        n, total, squares = (topic[c].to_numpy(float) for c in ("n", "total", "squares"))
        variance = squares.sum() / n.sum() - (total.sum() / n.sum()) ** 2
        steady = topic["low"].min() == topic["high"].max()
        starts = [0] if steady else steady_periods(n, total, squares, variance * np.log(len(n)))
        stops, day = [*starts[1:], len(n)], topic["day"].to_numpy()
        return pd.DataFrame({"topic": topic["topic"].iloc[0], "period": range(1, len(starts) + 1), "start_day": day[starts],
                             "end_day": [day[b - 1] for b in stops], "n_scores": [int(n[a:b].sum()) for a, b in zip(starts, stops)],
                             "title_avg": [topic["mean"].iloc[0] + total[a:b].sum() / n[a:b].sum() for a, b in zip(starts, stops)]})

    return days.groupBy("topic").applyInPandas(
        divide, "topic string, period int, start_day string, end_day string, n_scores long, title_avg double")
