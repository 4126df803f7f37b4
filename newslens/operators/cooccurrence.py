"""Co-occurrence matrices over each topic's vocabulary.

Cell (i, j) of a topic's matrix is the number of the topic's texts that contain
both word i and word j.  The matrix is BᵀB for the 0/1 matrix B of texts by
vocabulary words, and is computed without moving any text:

1. the vocabulary (topics x k rows) is gathered into one array per topic and
   broadcast to the texts, joined on topic;
2. each text keeps the ranks of the words it contains (k tests per text);
3. each text emits the pairs i <= j of its matched ranks, which a hash aggregate
   counts, combining inside each task first, so at most topics x k² keys per task
   reach the shuffle however the texts are skewed;
   (or, by default, each task adds up the dense product BᵀB of its texts in
   NumPy and emits only its non-zero cells, which Spark then sums);
4. the lower triangle is mirrored and the counts are attached to the full
   m x m grid, so absent pairs appear as zeros.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.config import TRACKED_TOPICS, VOCABULARY_SIZE
from newslens.functions.text import text_contains, tokens
from newslens.operators.vocabulary import top_words, vocabulary_arrays
from newslens.operators.words import field_column
from newslens.session import checkpoint_root

MATCH_MODES = ("substring", "token")


def topic_texts(news: DataFrame, field: str = "title", topics=TRACKED_TOPICS) -> DataFrame:
    """The non-null texts of the tracked topics: (topic, text), repeated rows kept."""
    text = field_column(field)
    return news.where(F.col("Topic").isin(list(topics)) & F.col(text).isNotNull()).select(
        F.col("Topic").alias("topic"), F.col(text).alias("text"))


def _matched_ranks(match: str) -> Column:
    if match == "substring":
        # Literal, case-sensitive substring test; the empty word is in every text.
        hit = F.filter("vocab", lambda v: text_contains("text", v["word"]))
    elif match == "token":
        hit = F.filter("vocab", lambda v: F.array_contains(F.col("toks"), v["word"]))
    else:
        raise ValueError(f"match must be one of {MATCH_MODES}, not {match!r}")
    return F.transform(hit, lambda v: v["rank"])


def _vocabulary_table(vocabulary: DataFrame) -> DataFrame:
    """Per-topic vocabulary arrays, checkpointed once: the matching broadcast and
    the zero grid both read them, so the ranking job runs only once.  The table
    has one row per topic and at most k entries per row."""
    checkpoint_root(vocabulary.sparkSession)
    return vocabulary_arrays(vocabulary).checkpoint(eager=True)


def _match(texts: DataFrame, arrays: DataFrame, match: str) -> DataFrame:
    joined = texts.join(F.broadcast(arrays), "topic")
    if match == "token":
        joined = joined.withColumn("toks", F.array_distinct(tokens("text")))
    return joined.select(*texts.columns, _matched_ranks(match).alias("matched_ranks"))


def match_vocabulary(texts: DataFrame, vocabulary: DataFrame, match: str = "substring") -> DataFrame:
    """Attach to each (topic, text) the ascending ranks of the topic's vocabulary
    words it contains: adds ``matched_ranks`` (array<int>).  Texts of a topic
    without a vocabulary are dropped."""
    return _match(texts, vocabulary_arrays(vocabulary), match)


def _grid(arrays: DataFrame) -> DataFrame:
    a = arrays.select("topic", F.inline("vocab")).toDF("topic", "rank_i", "word_i")
    b = arrays.select("topic", F.inline("vocab")).toDF("topic", "rank_j", "word_j")
    # Both sides hold at most k rows per topic, so the per-topic product is k² rows.
    return a.join(b, "topic")


def vocabulary_grid(vocabulary: DataFrame) -> DataFrame:
    """Every (topic, rank_i, word_i, rank_j, word_j) pair of each topic's vocabulary."""
    return _grid(vocabulary_arrays(vocabulary))


def pair_counts(matched: DataFrame) -> DataFrame:
    """Count, per topic, the texts whose matched ranks include both i and j (i <= j)."""
    pairs = matched.select(
        "topic",
        F.explode(F.transform(
            "matched_ranks",
            lambda i: F.transform(F.filter("matched_ranks", lambda j: j >= i),
                                  lambda j: F.struct(i.alias("rank_i"), j.alias("rank_j"))),
        )).alias("row"),
    ).select("topic", F.explode("row").alias("p"))
    return pairs.groupBy("topic", F.col("p.rank_i").alias("rank_i"),
                         F.col("p.rank_j").alias("rank_j")).agg(F.count(F.lit(1)).alias("n"))


def mirror(upper: DataFrame) -> DataFrame:
    """Both triangles from upper-triangle counts, by a generator rather than a
    union, so the counting plan runs once."""
    cells = F.when(F.col("rank_i") == F.col("rank_j"),
                   F.array(F.struct(F.col("rank_i").alias("i"), F.col("rank_j").alias("j")))
                   ).otherwise(F.array(
                       F.struct(F.col("rank_i").alias("i"), F.col("rank_j").alias("j")),
                       F.struct(F.col("rank_j").alias("i"), F.col("rank_i").alias("j"))))
    return upper.select("topic", "n", F.inline(cells)).select(
        "topic", F.col("i").alias("rank_i"), F.col("j").alias("rank_j"), "n")


def _partial_products(batches, k: int):
    """Per task and topic, add up BᵀB of the 0/1 text-by-rank matrix B of each
    Arrow batch; emit the task's non-zero upper-triangle cells."""
    totals: dict[str, np.ndarray] = {}
    for pdf in batches:
        for topic, part in pdf.groupby("topic", sort=False):
            ranks = part["matched_ranks"]
            lengths = ranks.map(len).to_numpy()
            if lengths.sum() == 0:
                continue
            rows = np.repeat(np.arange(len(part)), lengths)
            cols = np.concatenate([np.asarray(r, dtype=np.int64) for r in ranks if len(r)]) - 1
            b = np.zeros((len(part), k), dtype=np.float32)
            b[rows, cols] = 1.0
            prod = (b.T @ b).astype(np.int64)
            if topic in totals:
                totals[topic] += prod
            else:
                totals[topic] = prod
    for topic, m in totals.items():
        i, j = np.nonzero(np.triu(m))
        yield pd.DataFrame({"topic": topic, "rank_i": (i + 1).astype(np.int32),
                            "rank_j": (j + 1).astype(np.int32), "n": m[i, j].astype(np.int64)})


def matrix_pair_counts(matched: DataFrame, k: int) -> DataFrame:
    """The same counts as ``pair_counts``, with each task's partial matrix
    computed as one dense product instead of one row per pair.

    Matching stays in Spark; Python receives only (topic, matched_ranks) in
    Arrow batches and returns at most topics x k(k+1)/2 cells per task, which
    Spark shuffles and sums.  Memory per task is one batch's B plus k² counts."""
    def run(batches):
        return _partial_products(batches, k)

    partial = matched.select("topic", "matched_ranks").mapInPandas(
        run, "topic string, rank_i int, rank_j int, n long")
    return partial.groupBy("topic", "rank_i", "rank_j").agg(F.sum("n").alias("n"))


class _Matcher:
    """Finds which of a topic's vocabulary words a text contains.

    Substring mode scans the text once with an Aho-Corasick automaton when
    pyahocorasick is installed, and tests each word with ``in`` otherwise; both
    are literal and case-sensitive, and the empty word is in every text.  Token
    mode looks the text's distinct tokens up in a dictionary."""

    def __init__(self, words: list[str], match: str):
        self.match = match
        self.rank = {w: r for r, w in enumerate(words, start=1)}
        self.empty = self.rank.get("")
        self.automaton = None
        if match == "substring":
            try:
                import ahocorasick
            except ImportError:
                ahocorasick = None
            if ahocorasick is not None and any(w for w in words):
                a = ahocorasick.Automaton()
                for w, r in self.rank.items():
                    if w:
                        a.add_word(w, r)
                a.make_automaton()
                self.automaton = a

    def ranks(self, text: str) -> list[int]:
        if self.match == "token":
            found = {self.rank[t] for t in set(text.split(" ")) if t in self.rank}
        elif self.automaton is not None:
            found = {r for _, r in self.automaton.iter(text)}
            if self.empty is not None:
                found.add(self.empty)
        else:
            found = {r for w, r in self.rank.items() if w in text}
        return sorted(found)


def _fused_products(batches, vocab: dict, match: str, k: int):
    """Match and multiply in one pass over each Arrow batch: per topic, add up
    BᵀB of the batch's 0/1 text-by-rank matrix; emit non-zero upper cells."""
    matchers = {t: _Matcher(ws, match) for t, ws in vocab.items()}
    totals: dict[str, np.ndarray] = {}
    for pdf in batches:
        for topic, part in pdf.groupby("topic", sort=False):
            matcher = matchers.get(topic)
            if matcher is None:
                continue
            m = len(vocab[topic])
            b = np.zeros((len(part), m), dtype=np.float32)
            for row, text in enumerate(part["text"]):
                hits = matcher.ranks(text)
                if hits:
                    b[row, np.asarray(hits) - 1] = 1.0
            prod = (b.T @ b).astype(np.int64)
            totals[topic] = totals[topic] + prod if topic in totals else prod
    for topic, mat in totals.items():
        i, j = np.nonzero(np.triu(mat))
        yield pd.DataFrame({"topic": topic, "rank_i": (i + 1).astype(np.int32),
                            "rank_j": (j + 1).astype(np.int32), "n": mat[i, j].astype(np.int64)})


def fused_pair_counts(texts: DataFrame, arrays: DataFrame, match: str, k: int) -> DataFrame:
    """Upper-triangle counts from (topic, text) with matching done in the tasks.

    The vocabulary (one array of at most k words per topic, so its size is fixed
    by k and the topic list) is broadcast to the tasks; the texts stay where they
    are read, and only per-task cells are shuffled."""
    spark = texts.sparkSession
    rows = arrays.select("topic", F.transform("vocab", lambda v: v["word"]).alias("words")).collect()
    vocab = {r["topic"]: list(r["words"]) for r in rows}
    shared = spark.sparkContext.broadcast(vocab)

    def run(batches):
        return _fused_products(batches, shared.value, match, k)

    partial = texts.where(F.col("topic").isin(list(vocab))).select("topic", "text").mapInPandas(
        run, "topic string, rank_i int, rank_j int, n long")
    return partial.groupBy("topic", "rank_i", "rank_j").agg(F.sum("n").alias("n"))


def cooccurrence_cells(texts: DataFrame, vocabulary: DataFrame, match: str = "substring",
                       method: str = "fused", k: int = VOCABULARY_SIZE) -> DataFrame:
    """Full co-occurrence matrices as cells: (topic, rank_i, word_i, rank_j, word_j, n).

    ``method`` chooses how the upper triangle is counted; all give the same cells:

    - ``'fused'`` (default): each task matches its texts and adds up dense
      products in one Arrow-batched pass;
    - ``'matrix'``: matching in Spark expressions, products per task;
    - ``'pairs'``: matching in Spark expressions, one row per matched pair,
      counted by a hash aggregate (no Python at all).
    """
    if match not in MATCH_MODES:
        raise ValueError(f"match must be one of {MATCH_MODES}, not {match!r}")
    arrays = _vocabulary_table(vocabulary)
    if method == "fused":
        upper = fused_pair_counts(texts, arrays, match, k)
    elif method == "matrix":
        upper = matrix_pair_counts(_match(texts, arrays, match), k)
    elif method == "pairs":
        upper = pair_counts(_match(texts, arrays, match))
    else:
        raise ValueError("method must be 'fused', 'matrix' or 'pairs'")
    counts = mirror(upper)
    return _grid(arrays).join(counts, ["topic", "rank_i", "rank_j"], "left").select(
        "topic", F.col("rank_i").cast("int").alias("rank_i"), "word_i",
        F.col("rank_j").cast("int").alias("rank_j"), "word_j",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def cooccurrence(news: DataFrame, field: str = "title", topics=TRACKED_TOPICS,
                 k: int = VOCABULARY_SIZE, match: str = "substring", method: str = "fused") -> DataFrame:
    """Co-occurrence cells of each tracked topic's top-k words for a text field."""
    vocabulary = top_words(news, field, topics, k)
    return cooccurrence_cells(topic_texts(news, field, topics), vocabulary, match, method, k)


def title_cooccurrence(news: DataFrame, topics=TRACKED_TOPICS, k: int = VOCABULARY_SIZE,
                       match: str = "substring") -> DataFrame:
    """Cells of each tracked topic's title matrix over its top-k title words."""
    return cooccurrence(news, "title", topics, k, match)


def headline_cooccurrence(news: DataFrame, topics=TRACKED_TOPICS, k: int = VOCABULARY_SIZE,
                          match: str = "substring") -> DataFrame:
    """Cells of each tracked topic's headline matrix over its top-k headline words."""
    return cooccurrence(news, "headline", topics, k, match)


def matrix_rows(cells: DataFrame) -> DataFrame:
    """Export form: one row per (topic, rank_i) with ``counts`` in rank_j order."""
    return cells.groupBy("topic", "rank_i", "word_i").agg(
        F.sort_array(F.collect_list(F.struct("rank_j", "n"))).alias("c")
    ).select("topic", "rank_i", "word_i",
             F.transform("c", lambda x: x["n"]).cast("array<bigint>").alias("counts"))


def vocabulary_matches(news: DataFrame, topics=TRACKED_TOPICS, k: int = VOCABULARY_SIZE,
                       match: str = "substring") -> DataFrame:
    """Per tracked-topic title row: the ascending ranks of the topic's top words it
    contains (an empty array when none): (IDLink, topic, matched_ranks)."""
    vocabulary = top_words(news, "title", topics, k)
    texts = news.where(F.col("Topic").isin(list(topics)) & F.col("Title").isNotNull()).select(
        "IDLink", F.col("Topic").alias("topic"), F.col("Title").alias("text"))
    arrays = F.broadcast(vocabulary_arrays(vocabulary))
    joined = texts.join(arrays, "topic", "left").withColumn(
        "vocab", F.coalesce("vocab", F.array().cast("array<struct<rank:int,word:string>>")))
    if match == "token":
        joined = joined.withColumn("toks", F.array_distinct(tokens("text")))
    return joined.select("IDLink", "topic", _matched_ranks(match).cast("array<int>")
                         .alias("matched_ranks"))


def _cooccurrence_sql(text: str, match: str, k: int = VOCABULARY_SIZE, topics=TRACKED_TOPICS) -> str:
    listed = ", ".join(f"'{t}'" for t in topics)
    test = ("contains(x.text, v.word)" if match == "substring"
            else "list_contains(string_split(x.text, ' '), v.word)")
    return f"""
WITH vocab AS (
  SELECT topic, rank, word FROM (
    SELECT topic, word, row_number() OVER (PARTITION BY topic ORDER BY n DESC, word) AS rank
    FROM (SELECT topic, word, count(*) AS n
          FROM (SELECT Topic AS topic, unnest(string_split({text}, ' ')) AS word FROM news
                WHERE {text} IS NOT NULL AND Topic IN ({listed}))
          GROUP BY topic, word))
  WHERE rank <= {k}),
texts AS MATERIALIZED (
  SELECT row_number() OVER () AS tid, Topic AS topic, {text} AS text FROM news
  WHERE {text} IS NOT NULL AND Topic IN ({listed})),
hits AS MATERIALIZED (
  SELECT x.tid, v.topic, v.rank FROM texts x JOIN vocab v ON x.topic = v.topic WHERE {test}),
cells AS (
  SELECT a.topic, a.rank AS rank_i, b.rank AS rank_j, count(*) AS n
  FROM hits a JOIN hits b ON a.tid = b.tid GROUP BY a.topic, a.rank, b.rank)
SELECT a.topic, CAST(a.rank AS INTEGER) AS rank_i, a.word AS word_i,
       CAST(b.rank AS INTEGER) AS rank_j, b.word AS word_j,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM vocab a JOIN vocab b ON a.topic = b.topic
LEFT JOIN cells c ON c.topic = a.topic AND c.rank_i = a.rank AND c.rank_j = b.rank
"""


# Reference SQL (DuckDB) of the four co-occurrence cell queries.
TITLE_COOCCURRENCE_SQL = _cooccurrence_sql("Title", "substring")
HEADLINE_COOCCURRENCE_SQL = _cooccurrence_sql("Headline", "substring")
TITLE_COOCCURRENCE_TOKEN_SQL = _cooccurrence_sql("Title", "token")
HEADLINE_COOCCURRENCE_TOKEN_SQL = _cooccurrence_sql("Headline", "token")


def _matrix_rows_sql(cells_sql: str, field: str | None = None) -> str:
    label = f"'{field}' AS field, " if field else ""
    return f"""
SELECT {label}topic, rank_i, word_i, list(n ORDER BY rank_j) AS counts
FROM ({cells_sql}) GROUP BY topic, rank_i, word_i
"""


COOCCURRENCE_MATRIX_ROWS_SQL = _matrix_rows_sql(TITLE_COOCCURRENCE_SQL)
COOCCURRENCE_REPORT_SQL = (_matrix_rows_sql(TITLE_COOCCURRENCE_SQL, "title") + " UNION ALL "
                           + _matrix_rows_sql(HEADLINE_COOCCURRENCE_SQL, "headline"))


def _vocabulary_matches_sql(k: int = VOCABULARY_SIZE, topics=TRACKED_TOPICS) -> str:
    listed = ", ".join(f"'{t}'" for t in topics)
    return f"""
WITH vocab AS (
  SELECT topic, rank, word FROM (
    SELECT topic, word, row_number() OVER (PARTITION BY topic ORDER BY n DESC, word) AS rank
    FROM (SELECT topic, word, count(*) AS n
          FROM (SELECT Topic AS topic, unnest(string_split(Title, ' ')) AS word FROM news
                WHERE Title IS NOT NULL AND Topic IN ({listed}))
          GROUP BY topic, word))
  WHERE rank <= {k}),
texts AS MATERIALIZED (
  SELECT row_number() OVER () AS tid, IDLink, Topic AS topic, Title AS text FROM news
  WHERE Title IS NOT NULL AND Topic IN ({listed}))
SELECT x.IDLink, x.topic,
       CAST(coalesce(list(v.rank ORDER BY v.rank) FILTER (WHERE v.rank IS NOT NULL), [])
            AS INTEGER[]) AS matched_ranks
FROM texts x LEFT JOIN vocab v ON v.topic = x.topic AND contains(x.text, v.word)
GROUP BY x.tid, x.IDLink, x.topic
"""


# Reference SQL (DuckDB) of the per-title vocabulary matches.
VOCABULARY_MATCHES_SQL = _vocabulary_matches_sql()
