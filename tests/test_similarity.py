"""Near-duplicate titles, their groups, and the estimates, against brute force."""

import math
import random
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newslens.operators.similarity import (duplicate_article_groups, matching_remainders, near_duplicate_titles,
                                           remainder_links, remainder_pairs)
from newslens.plans import queries as q
from tests.conftest import data_dir


def latest_titles(d):
    t = pq.read_table(f"{d}/news.parquet", columns=["IDLink", "Title"]).to_pylist()
    last = {}
    for row in t:
        last[row["IDLink"]] = row["Title"]
    return last


def word_sets(d):
    out = {}
    for i, title in latest_titles(d).items():
        if title is None:
            continue
        ws = frozenset(unicodedata.normalize("NFC", title).lower().split())
        if len(ws) >= 3:
            out[i] = ws
    return out


def brute_pairs(d, threshold=0.8):
    sets = word_sets(d)
    ids = sorted(sets)
    pairs = {}
    for x in range(len(ids)):
        a = sets[ids[x]]
        for y in range(x + 1, len(ids)):
            b = sets[ids[y]]
            inter = len(a & b)
            if inter and inter / len(a | b) >= threshold:
                pairs[(ids[x], ids[y])] = inter / len(a | b)
    return pairs


@pytest.fixture(scope="module")
def odd_pairs():
    return brute_pairs(data_dir("odd"))


def test_near_duplicates_are_exact_and_complete(spark, odd_pairs):
    got = {(r.id_a, r.id_b): r.jaccard for r in q.near_duplicate_titles(spark, data_dir("odd")).collect()}
    assert odd_pairs, "the dirty tables should contain near-duplicate titles"
    for pair, j in got.items():
        assert pair in odd_pairs and abs(odd_pairs[pair] - j) < 1e-12
    assert len(set(got) & set(odd_pairs)) >= 0.95 * len(odd_pairs)


def test_groups_are_connected_components(spark, odd_pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in odd_pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.IDLink: (r.group_id, r.group_size)
           for r in q.duplicate_article_groups(spark, data_dir("odd")).collect()}
    assert got == want


def test_approx_distinct_within_bounds(spark):
    d = data_dir("sf0.01")
    exact = {(r.topic): r.n_distinct for r in q.vocabulary_size_by_topic(spark, d).collect()
             if r.field == "title"}
    got = {r.topic: r.approx_distinct for r in q.approx_distinct_words_by_topic(spark, d).collect()}
    assert set(got) == set(exact)
    for t, n in exact.items():
        bound = 0.05 if n >= 1000 else 0.10
        assert abs(got[t] - n) <= bound * n


def test_approx_top_words_within_bounds(spark):
    d = data_dir("sf0.1")
    counts = {(r.topic, r.word): r.n for r in q.title_word_counts_by_topic(spark, d).collect()}
    totals = Counter()
    for (t, _), n in counts.items():
        totals[t] += n
    top = {}
    for r in q.title_top_words(spark, d).collect():
        top.setdefault(r.topic, {})[r.rank] = r.n
    got = defaultdict(dict)
    for r in q.approx_top_title_words(spark, d).collect():
        got[r.topic][r.word] = r.est_n
    for topic, ranks in top.items():
        margin = 0.001 * totals[topic]
        assert len(got[topic]) <= 100
        for w, est in got[topic].items():
            assert abs(est - counts[(topic, w)]) <= margin
        cut = ranks[max(ranks)]
        must = {w for (t, w), n in counts.items() if t == topic and n > cut + margin}
        assert must <= set(got[topic])


def test_stratified_sample_size_and_population(spark):
    d = data_dir("sf0.1")
    t = pq.read_table(f"{d}/news.parquet", columns=["IDLink", "Topic"]).to_pylist()
    last = {}
    for row in t:
        last[row["IDLink"]] = row["Topic"]
    population = Counter(v for v in last.values()
                         if v in ("economy", "obama", "microsoft", "palestine"))
    rows = q.stratified_article_sample(spark, d).collect()
    assert len({r.IDLink for r in rows}) == len(rows)
    assert all(last[r.IDLink] == r.topic for r in rows)
    sizes = Counter(r.topic for r in rows)
    for topic, n in population.items():
        sd = math.sqrt(n * 0.01 * 0.99)
        assert abs(sizes[topic] - 0.01 * n) <= 4 * sd


def test_keyword_rank_is_pagerank(spark):
    import numpy as np

    d = data_dir("sf0.01")
    cells = q.title_cooccurrence_token(spark, d).collect()
    scores = {(r.topic, r.word): r.score for r in q.keyword_rank(spark, d).collect()}
    by_topic = defaultdict(list)
    for c in cells:
        by_topic[c.topic].append(c)
    for topic, cs in by_topic.items():
        words = sorted({(c.rank_i, c.word_i) for c in cs})
        n = len(words)
        w = np.zeros((n, n))
        for c in cs:
            if c.rank_i != c.rank_j:
                w[c.rank_i - 1, c.rank_j - 1] = c.n
        pr = np.full(n, 1 / n)
        for _ in range(10000):
            new = np.full(n, 0.15 / n)
            for i in range(n):
                out = w[i].sum()
                if out == 0:
                    new += 0.85 * pr[i] / n
                else:
                    new += 0.85 * pr[i] * w[i] / out
            if np.abs(new - pr).max() <= 1e-12:
                pr = new
                break
            pr = new
        assert abs(sum(scores[(topic, wd)] for _, wd in words) - 1) < 1e-9
        for (r, wd) in words:
            assert abs(scores[(topic, wd)] - pr[r - 1]) < 1e-8


def test_components_of_a_long_chain(spark):
    from newslens.operators.similarity import connected_components

    # A made-up chain 1-2-...-300 and a separate pair; without pointer jumping the
    # chain would need about 300 rounds, more than the round limit.
    edges = [(i, i + 1) for i in range(1, 300)] + [(500, 400)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.id: r.component for r in connected_components(df, max_iter=30).collect()}
    assert all(got[i] == 1 for i in range(1, 301))
    assert got[400] == got[500] == 400


def made_up_titles(spark):
    """Article rows with made-up titles of 3 to 22 words, most of them a few words off another."""
    rng = random.Random(5)
    titles = []
    for _ in range(60):
        base = rng.sample(range(400), rng.randint(3, 20))
        for _ in range(6):
            kept = rng.sample(base, len(base) - rng.randint(0, min(2, len(base) - 3)))
            titles.append(" ".join(f"w{w}" for w in kept + rng.sample(range(400, 800), rng.randint(0, 2))))
    rows = [(i, t, "f", i) for i, t in enumerate(titles)]
    return spark.createDataFrame(rows, "IDLink bigint, Title string, _file string, _pos bigint"), titles


def test_near_duplicates_of_all_lengths(spark):
    news, titles = made_up_titles(spark)
    sets = [set(t.split()) for t in titles]
    want = {(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets))
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    got = [(r.id_a, r.id_b) for r in near_duplicate_titles(news).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    groups = {r.IDLink: r.group_id for r in duplicate_article_groups(news).collect()}
    assert set(groups) == {i for pair in want for i in pair}
    assert all(groups[i] == groups[j] for i, j in want)
    assert all(g <= i for i, g in groups.items())


def test_titles_that_share_some_words_are_no_candidates(spark):
    # Made-up sets of 10 words, 6 of them common to all: alike, but far from near copies.
    groups = spark.range(400).select(F.col("id").alias("set_id"), F.expr(
        "concat(transform(sequence(1, 6), i -> concat('all', i)), "
        "transform(sequence(1, 4), i -> concat('own', id, '-', i)))").alias("ws"))
    assert remainder_pairs(groups, 0.8).count() == 0
    assert remainder_links(groups, 0.8).count() == 0


def test_remainders_without_two_words_are_kept_only_where_they_match(spark):
    words = "transform(sequence(1, 12), i -> concat(id, '-', i)) as ws"
    apart = spark.range(50).selectExpr("id as set_id", words)
    assert matching_remainders(apart, 0.8).count() == 50 * 13
    shorter = apart.where("set_id = 7").selectExpr("set_id + 100 as set_id", "slice(ws, 2, 10) as ws")
    both = apart.union(shorter)
    lack_two = matching_remainders(both, 0.8).where("size - n_left = 2 and set_id = 7")
    assert [r["n_left"] for r in lack_two.collect()] == [10]
    assert [tuple(r) for r in remainder_pairs(both, 0.8).collect()] == [(7, 107)]
