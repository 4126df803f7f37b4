"""Characteristic and associated words of each tracked topic.

Lift, tf-idf and PMI are ratios of counts, each count a distributed aggregate.
PageRank runs on each topic's vocabulary graph, whose size is bounded by k², not
by the data, so each topic's iteration runs as one small grouped pandas task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.config import TRACKED_TOPICS, VOCABULARY_SIZE
from newslens.functions.text import clean_word, publish_day, tokens
from newslens.operators.cooccurrence import cooccurrence
from newslens.operators.words import word_counts


def topic_word_lift(news: DataFrame, topics=TRACKED_TOPICS, min_count: int = 10) -> DataFrame:
    """How much more often a word appears in a topic's titles than in all titles:
    lift = (n(t, w) / tokens of t) / (n(w) / all title tokens), for n(t, w) >= min_count."""
    by_topic = word_counts(news, "title", by=("topic",))
    overall = by_topic.groupBy("word").agg(F.sum("n").alias("n_all"))
    per_topic = by_topic.groupBy("topic").agg(F.sum("n").alias("topic_tokens"))
    totals = per_topic.select(
        "topic", "topic_tokens", F.sum("topic_tokens").over(Window.partitionBy()).alias("all_tokens"))
    tracked = by_topic.where(F.col("topic").isin(list(topics)) & (F.col("n") >= min_count))
    return tracked.join(totals, "topic").join(overall, "word").select(
        "topic", "word", F.col("n").cast("bigint").alias("n"),
        ((F.col("n") / F.col("topic_tokens")) / (F.col("n_all") / F.col("all_tokens"))).alias("lift"))


def tfidf_keywords(news: DataFrame, topics=TRACKED_TOPICS, top: int = 20) -> DataFrame:
    """Top words per topic by tf-idf, each topic's titles forming one document.

    Words are lower-cased with non-alphanumeric edges removed; tf = occurrences
    in the topic, df = topics containing the word, score = tf * ln(#topics / df).
    Words with score 0 (in every topic) are left out."""
    n_docs = len(topics)
    words = news.where(F.col("Topic").isin(list(topics)) & F.col("Title").isNotNull()).select(
        F.col("Topic").alias("topic"), F.explode(tokens("Title")).alias("raw")).select(
        "topic", clean_word("raw").alias("word")).where(F.col("word") != "")
    tf = words.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(df, "word").where(F.col("df") < n_docs).select(
        "topic", "word", (F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("score"))
    w = Window.partitionBy("topic").orderBy(F.desc("score"), F.asc("word"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "topic", F.col("rank").cast("int").alias("rank"), "word", "score")


def word_pair_pmi(news: DataFrame, topics=TRACKED_TOPICS, min_df: int = 5) -> DataFrame:
    """PMI of title word pairs per topic: ln(df(a,b) * N / (df(a) * df(b))) for
    pairs a < b found together in at least ``min_df`` titles.

    A pair can reach min_df only if both words do, so each title keeps only its
    topic's frequent words before pairs are formed; the result is exact."""
    titles = news.where(F.col("Topic").isin(list(topics)) & F.col("Title").isNotNull()).select(
        F.col("Topic").alias("topic"), F.monotonically_increasing_id().alias("tid"),
        F.array_distinct(F.filter(tokens("Title"), lambda t: t != "")).alias("ws"))
    n_texts = titles.groupBy("topic").agg(F.count(F.lit(1)).alias("n_texts"))
    occurrences = titles.select("topic", "tid", F.explode("ws").alias("word"))
    df = occurrences.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("df"))
    frequent = df.where(F.col("df") >= min_df)
    kept = occurrences.join(frequent.select("topic", "word"), ["topic", "word"], "left_semi")
    per_title = kept.groupBy("topic", "tid").agg(F.sort_array(F.collect_list("word")).alias("ws"))
    pairs = per_title.select("topic", F.explode(F.transform(
        "ws", lambda a: F.transform(F.filter("ws", lambda b: b > a),
                                    lambda b: F.struct(a.alias("a"), b.alias("b"))))).alias("row")
    ).select("topic", F.explode("row").alias("p"))
    df_ab = pairs.groupBy("topic", F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(
        F.count(F.lit(1)).alias("df_ab")).where(F.col("df_ab") >= min_df)
    fa = frequent.select("topic", F.col("word").alias("a"), F.col("df").alias("df_a"))
    fb = frequent.select("topic", F.col("word").alias("b"), F.col("df").alias("df_b"))
    return df_ab.join(fa, ["topic", "a"]).join(fb, ["topic", "b"]).join(n_texts, "topic").select(
        "topic", "a", "b", F.col("df_ab").cast("bigint").alias("df_ab"),
        F.log(F.col("df_ab") * F.col("n_texts") / (F.col("df_a") * F.col("df_b"))).alias("pmi"))


def trending_words(news: DataFrame, topics=TRACKED_TOPICS, days: int = 7, min_count: int = 20,
                   factor: float = 3.0) -> DataFrame:
    """Title words whose daily count n is at least ``min_count`` and at least
    ``factor`` times the mean of the previous ``days`` calendar days (missing
    days count 0): (topic, day, word, n, base)."""
    rows = news.where(F.col("Topic").isin(list(topics)) & F.col("Title").isNotNull()).select(
        F.col("Topic").alias("topic"), publish_day("PublishDate").alias("day"), "Title").where(
        F.col("day").rlike(r"^\d{4}-\d{2}-\d{2}$"))
    counts = rows.select("topic", "day", F.explode(tokens("Title")).alias("word")).groupBy(
        "topic", "day", "word").agg(F.count(F.lit(1)).alias("n"))
    candidates = counts.where(F.col("n") >= min_count)
    # Each day's count feeds the base of the following `days` days.
    spread = counts.select(
        "topic", "word", "n",
        F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead"),
        F.try_to_date("day", "yyyy-MM-dd").alias("d")).where(F.col("d").isNotNull()).select(
        "topic", "word", "n",
        F.date_format(F.date_add("d", F.col("ahead")), "yyyy-MM-dd").alias("day"))
    base = spread.join(candidates.select("topic", "day", "word"), ["topic", "day", "word"],
                       "left_semi").groupBy("topic", "day", "word").agg(
        (F.sum("n") / F.lit(float(days))).alias("base"))
    joined = candidates.join(base, ["topic", "day", "word"], "left").withColumn(
        "base", F.coalesce("base", F.lit(0.0)))
    return joined.where(F.col("n") >= F.lit(factor) * F.col("base")).select(
        "topic", "day", "word", F.col("n").cast("bigint").alias("n"), "base")


def _pagerank_group(pdf: pd.DataFrame, damping: float, tol: float, max_iter: int) -> pd.DataFrame:
    nodes = pdf.drop_duplicates("rank_i").sort_values("rank_i")
    index = {r: i for i, r in enumerate(nodes["rank_i"])}
    n = len(nodes)
    w = np.zeros((n, n))
    edges = pdf[(pdf["rank_i"] != pdf["rank_j"]) & (pdf["n"] > 0)]
    for ri, rj, c in zip(edges["rank_i"], edges["rank_j"], edges["n"]):
        w[index[ri], index[rj]] = float(c)
    out = w.sum(axis=1)
    dangling = out == 0
    share = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    pr = np.full(n, 1.0 / n)
    for _ in range(max_iter):
        nxt = (1.0 - damping) / n + damping * (pr @ share + pr[dangling].sum() / n)
        nxt /= nxt.sum()
        done = np.max(np.abs(nxt - pr)) <= tol
        pr = nxt
        if done:
            break
    else:
        raise RuntimeError(f"ranks are not settled after {max_iter} rounds")
    return pd.DataFrame({"topic": nodes["topic"].to_numpy(), "word": nodes["word_i"].to_numpy(),
                         "score": pr})


def keyword_rank(news: DataFrame, topics=TRACKED_TOPICS, k: int = VOCABULARY_SIZE,
                 damping: float = 0.85, tol: float = 1e-10, max_iter: int = 10000) -> DataFrame:
    """PageRank of each topic's top words over the whole-token co-occurrence graph:
    undirected edges weighted by co-occurrence, dangling nodes spread uniformly,
    scores summing to 1 per topic."""
    cells = cooccurrence(news, "title", topics, k, match="token")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _pagerank_group(pdf, damping, tol, max_iter)

    return cells.groupBy("topic").applyInPandas(run, "topic string, word string, score double")


# Reference SQL (DuckDB) over a ``news`` view.
_TRACKED_SQL = ", ".join(f"'{t}'" for t in TRACKED_TOPICS)

TOPIC_WORD_LIFT_SQL = f"""
WITH c AS (SELECT Topic AS topic, word, count(*) AS n
           FROM (SELECT Topic, unnest(string_split(Title, ' ')) AS word FROM news
                 WHERE Title IS NOT NULL) GROUP BY ALL),
w AS (SELECT word, sum(n) AS n_all FROM c GROUP BY word),
t AS (SELECT topic, sum(n) AS topic_tokens FROM c GROUP BY topic),
a AS (SELECT sum(n) AS all_tokens FROM c)
SELECT c.topic, c.word, CAST(c.n AS BIGINT) AS n,
       (c.n / t.topic_tokens) / (w.n_all / a.all_tokens) AS lift
FROM c JOIN w USING (word) JOIN t USING (topic), a
WHERE c.topic IN ({_TRACKED_SQL}) AND c.n >= 10
"""

TFIDF_TOPIC_KEYWORDS_SQL = f"""
WITH w AS (SELECT Topic AS topic,
                  regexp_replace(lower(raw), '^[^\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+$', '', 'g') AS word
           FROM (SELECT Topic, unnest(string_split(Title, ' ')) AS raw FROM news
                 WHERE Title IS NOT NULL AND Topic IN ({_TRACKED_SQL}))),
tf AS (SELECT topic, word, count(*) AS tf FROM w WHERE word <> '' GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
s AS (SELECT topic, word, tf * ln({len(TRACKED_TOPICS)}.0 / df) AS score
      FROM tf JOIN df USING (word) WHERE df < {len(TRACKED_TOPICS)})
SELECT topic, CAST(rank AS INTEGER) AS rank, word, score FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY score DESC, word) AS rank FROM s)
WHERE rank <= 20
"""

WORD_PAIR_PMI_SQL = f"""
WITH t AS MATERIALIZED (
  SELECT row_number() OVER () AS tid, Topic AS topic,
         list_distinct(list_filter(string_split(Title, ' '), lambda x: x <> '')) AS ws
  FROM news WHERE Title IS NOT NULL AND Topic IN ({_TRACKED_SQL})),
o AS (SELECT topic, tid, unnest(ws) AS word FROM t),
n AS (SELECT topic, count(*) AS n_texts FROM t GROUP BY topic),
d AS (SELECT topic, word, count(*) AS df FROM o GROUP BY ALL),
p AS (SELECT x.topic, x.word AS a, y.word AS b, count(*) AS df_ab
      FROM o x JOIN o y ON x.tid = y.tid AND x.word < y.word GROUP BY ALL HAVING count(*) >= 5)
SELECT p.topic, p.a, p.b, CAST(p.df_ab AS BIGINT) AS df_ab,
       ln(p.df_ab * n.n_texts / (da.df * db.df)) AS pmi
FROM p JOIN n USING (topic)
JOIN d da ON da.topic = p.topic AND da.word = p.a
JOIN d db ON db.topic = p.topic AND db.word = p.b
"""

TRENDING_TITLE_WORDS_SQL = f"""
WITH c AS (SELECT Topic AS topic, split_part(PublishDate, ' ', 1) AS day, word, count(*) AS n
           FROM (SELECT Topic, PublishDate, unnest(string_split(Title, ' ')) AS word FROM news
                 WHERE Title IS NOT NULL AND Topic IN ({_TRACKED_SQL}))
           WHERE regexp_full_match(split_part(PublishDate, ' ', 1), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           GROUP BY ALL),
v AS (SELECT *, try_strptime(day, '%Y-%m-%d')::DATE AS d FROM c)
SELECT x.topic, x.day, x.word, CAST(x.n AS BIGINT) AS n,
       coalesce(sum(y.n), 0) / 7.0 AS base
FROM v x LEFT JOIN v y ON y.topic = x.topic AND y.word = x.word
     AND y.d >= x.d - 7 AND y.d < x.d
WHERE x.n >= 20
GROUP BY x.topic, x.day, x.word, x.n
HAVING x.n >= 3 * coalesce(sum(y.n), 0) / 7.0
"""
