"""Word frequencies over titles and headlines.

A text is split on single spaces (see ``functions.tokens``); every occurrence
counts, repeated rows each count, and null texts are skipped.  Counting is one
``explode`` followed by a hash aggregate, so Spark combines counts inside each
task before the shuffle and only distinct (group, word) pairs cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import publish_day, tokens

# Text fields of the article table by their lower-case names.
FIELDS = {"title": "Title", "headline": "Headline"}


def group_column(name: str) -> Column:
    """Grouping columns of the word counts: 'topic' is Topic as stored (null is a
    group of its own) and 'day' is the publication day text."""
    if name == "topic":
        return F.col("Topic")
    if name == "day":
        return publish_day("PublishDate")
    raise ValueError(f"unknown grouping {name!r}; use 'topic' or 'day'")


def field_column(field: str) -> str:
    try:
        return FIELDS[field]
    except KeyError:
        raise ValueError(f"unknown text field {field!r}; use 'title' or 'headline'") from None


def explode_words(news: DataFrame, field: str = "title", by=()) -> DataFrame:
    """One row per token occurrence of the field's non-null texts: (*by, word)."""
    text = field_column(field)
    return news.where(F.col(text).isNotNull()).select(
        *[group_column(b).alias(b) for b in by], F.explode(tokens(text)).alias("word"))


def word_counts(news: DataFrame, field: str = "title", by=()) -> DataFrame:
    """Occurrence count of every word of a field, overall or per group: (*by, word, n)."""
    return explode_words(news, field, by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def title_word_counts(news: DataFrame) -> DataFrame:
    """(word, n) over all non-null titles."""
    return word_counts(news, "title")


def title_word_counts_by_topic(news: DataFrame) -> DataFrame:
    """(topic, word, n), every Topic value its own group."""
    return word_counts(news, "title", by=("topic",))


def title_word_counts_by_day(news: DataFrame) -> DataFrame:
    """(day, word, n) by publication day text."""
    return word_counts(news, "title", by=("day",))


def headline_word_counts(news: DataFrame) -> DataFrame:
    """(word, n) over all non-null headlines."""
    return word_counts(news, "headline")


def headline_word_counts_by_topic(news: DataFrame) -> DataFrame:
    """(topic, word, n) over non-null headlines."""
    return word_counts(news, "headline", by=("topic",))


def headline_word_counts_by_day(news: DataFrame) -> DataFrame:
    """(day, word, n) over non-null headlines."""
    return word_counts(news, "headline", by=("day",))


def sort_by_frequency(counts: DataFrame, by=()) -> DataFrame:
    """Order counts by n descending, then group, then word (a total order)."""
    return counts.orderBy(F.desc("n"), *[F.asc_nulls_first(b) for b in by], "word")


def word_frequency(news: DataFrame, fields=("title", "headline")) -> DataFrame:
    """All word counts of the given fields in one pass: overall, per topic and per day.

    Each token occurrence is emitted once per grouping, and one aggregate counts
    (field, grouping, group_value, word); the input is scanned once and shuffled
    once, after map-side combining.
    """
    texts = F.array(*[F.struct(F.lit(f).alias("field"), F.col(field_column(f)).alias("text"))
                      for f in fields])
    groupings = F.array(
        F.struct(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("group_value")),
        F.struct(F.lit("topic").alias("grouping"), F.col("Topic").alias("group_value")),
        F.struct(F.lit("day").alias("grouping"), publish_day("PublishDate").alias("group_value")),
    )
    per_text = news.select(F.inline(texts), groupings.alias("g")).where(F.col("text").isNotNull())
    per_token = per_text.select("field", F.inline("g"), F.explode(tokens("text")).alias("word"))
    return per_token.groupBy("field", "grouping", "group_value", "word").agg(
        F.count(F.lit(1)).alias("n"))


def vocabulary_size(news: DataFrame, fields=("title", "headline")) -> DataFrame:
    """Per field and topic value: texts, token occurrences and distinct words."""
    texts = F.array(*[F.struct(F.lit(f).alias("field"), F.col(field_column(f)).alias("text"))
                      for f in fields])
    per_text = news.select(F.col("Topic").alias("topic"), F.inline(texts)).where(
        F.col("text").isNotNull())
    sizes = per_text.groupBy("field", "topic").agg(
        F.count(F.lit(1)).alias("n_texts"), F.sum(F.size(tokens("text"))).alias("n_tokens"))
    distinct = (per_text.select("field", "topic", F.explode(tokens("text")).alias("word"))
                .groupBy("field", "topic", "word").count()
                .groupBy("field", "topic").agg(F.count(F.lit(1)).alias("n_distinct")))
    d = distinct.alias("d")
    s = sizes.alias("s")
    return s.join(d, (F.col("s.field") == F.col("d.field"))
                  & F.col("s.topic").eqNullSafe(F.col("d.topic")), "left").select(
        F.col("s.field").alias("field"), F.col("s.topic").alias("topic"),
        F.col("s.n_texts").cast("bigint").alias("n_texts"),
        F.col("s.n_tokens").cast("bigint").alias("n_tokens"),
        F.coalesce(F.col("d.n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"))


def bigram_counts(news: DataFrame, field: str = "title") -> DataFrame:
    """Counts of adjacent token pairs per topic value: (topic, first, second, n)."""
    text = field_column(field)
    t = tokens(text)
    n = F.size(t) - 1
    pairs = F.zip_with(F.slice(t, 1, F.greatest(n, F.lit(0))), F.slice(t, 2, F.greatest(n, F.lit(0))),
                       lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return (news.where(F.col(text).isNotNull())
            .select(F.col("Topic").alias("topic"), F.explode(pairs).alias("p"))
            .groupBy("topic", F.col("p.first").alias("first"), F.col("p.second").alias("second"))
            .agg(F.count(F.lit(1)).alias("n")))


# Reference SQL (DuckDB dialect) over a ``news`` view, used by the tests to check
# the DataFrame plans.  string_split keeps empty tokens, like ``tokens``.


def _word_count_sql(text: str, group: str | None, group_expr: str | None) -> str:
    sel = f"{group_expr} AS {group}, " if group else ""
    key = f"{group}, " if group else ""
    return (f"SELECT {key}word, CAST(count(*) AS BIGINT) AS n FROM "
            f"(SELECT {sel}unnest(string_split({text}, ' ')) AS word FROM news "
            f"WHERE {text} IS NOT NULL) GROUP BY {key}word")


TITLE_WORD_COUNTS_SQL = _word_count_sql("Title", None, None)
TITLE_WORD_COUNTS_BY_TOPIC_SQL = _word_count_sql("Title", "topic", "Topic")
TITLE_WORD_COUNTS_BY_DAY_SQL = _word_count_sql("Title", "day", "split_part(PublishDate, ' ', 1)")
HEADLINE_WORD_COUNTS_SQL = _word_count_sql("Headline", None, None)
HEADLINE_WORD_COUNTS_BY_TOPIC_SQL = _word_count_sql("Headline", "topic", "Topic")
HEADLINE_WORD_COUNTS_BY_DAY_SQL = _word_count_sql("Headline", "day",
                                                  "split_part(PublishDate, ' ', 1)")

WORD_COUNTS_BY_TOPIC_DAY_SQL = """
SELECT topic, day, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT Topic AS topic, split_part(PublishDate, ' ', 1) AS day,
             unnest(string_split(Title, ' ')) AS word
      FROM news WHERE Title IS NOT NULL)
GROUP BY topic, day, word
"""

WORD_FREQUENCY_REPORT_SQL = """
WITH t AS (
  SELECT 'title' AS field, Topic, PublishDate, Title AS text FROM news WHERE Title IS NOT NULL
  UNION ALL
  SELECT 'headline', Topic, PublishDate, Headline FROM news WHERE Headline IS NOT NULL),
w AS (SELECT field, Topic, split_part(PublishDate, ' ', 1) AS day,
             unnest(string_split(text, ' ')) AS word FROM t)
SELECT field, 'all' AS grouping, CAST(NULL AS VARCHAR) AS group_value, word,
       CAST(count(*) AS BIGINT) AS n FROM w GROUP BY field, word
UNION ALL
SELECT field, 'topic', Topic, word, CAST(count(*) AS BIGINT) FROM w GROUP BY field, Topic, word
UNION ALL
SELECT field, 'day', day, word, CAST(count(*) AS BIGINT) FROM w GROUP BY field, day, word
"""

VOCABULARY_SIZE_BY_TOPIC_SQL = """
WITH t AS (
  SELECT 'title' AS field, Topic AS topic, Title AS text FROM news WHERE Title IS NOT NULL
  UNION ALL
  SELECT 'headline', Topic, Headline FROM news WHERE Headline IS NOT NULL),
s AS (SELECT field, topic, count(*) AS n_texts, sum(len(string_split(text, ' '))) AS n_tokens
      FROM t GROUP BY field, topic),
d AS (SELECT field, topic, count(DISTINCT word) AS n_distinct
      FROM (SELECT field, topic, unnest(string_split(text, ' ')) AS word FROM t)
      GROUP BY field, topic)
SELECT s.field, s.topic, CAST(s.n_texts AS BIGINT) AS n_texts,
       CAST(s.n_tokens AS BIGINT) AS n_tokens, CAST(d.n_distinct AS BIGINT) AS n_distinct
FROM s JOIN d ON s.field = d.field AND s.topic IS NOT DISTINCT FROM d.topic
"""

def _bigram_sql(text: str) -> str:
    return f"""
SELECT topic, t[i] AS first, t[i + 1] AS second, CAST(count(*) AS BIGINT) AS n
FROM (SELECT topic, t, unnest(range(1, len(t))) AS i
      FROM (SELECT Topic AS topic, string_split({text}, ' ') AS t FROM news
            WHERE {text} IS NOT NULL))
GROUP BY topic, first, second
"""


TITLE_BIGRAM_COUNTS_SQL = _bigram_sql("Title")
HEADLINE_BIGRAM_COUNTS_SQL = _bigram_sql("Headline")
