"""Line-first cleaning of documents.

Rules look at one line at a time: does it end like a sentence, is it a row of menu
items, a boilerplate phrase, mostly symbols or capitals, or a copy of an earlier
line?  Failing lines are removed.  A document that loses too much of its text that
way, is very short, or mostly repeats itself is rejected.

Everything is built from Spark's own functions.  A document is judged in the task
that reads it, so nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.common import with_text

WORD = r"[^\x20\x09-\x0D]"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"#*$%&|<>"
SENTENCE_END = r"""[.!?…:;]["'”’»)\]]*\s*$"""
# The same for marks of Armenian, Arabic and Urdu, Devanagari and its neighbours, Tibetan, Burmese,
# Ethiopic, Khmer, Mongolian, Chinese and Japanese.
OTHER_SENTENCE_END = r"""[.!?…:;։؛؟۔।॥།༎၊။።፧។៕᠃。！？：；｡]["'”’»)\]」』）】》〉]*\s*$"""
NAVIGATION = r"^([^|]*+\|){3}|^([^»›>]*+[»›>]){3}"
# Phrases of notices, licences and page furniture, in lower case.
BOILERPLATE = ("all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "enable javascript", "licensed under", "lorem ipsum", "sign up for", "subscribe to our",
               "click here", "share this article")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` belong to the class ``[characters]``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def line_passes(line: Column, furniture: Column, symbols: Column) -> Column:
    """Whether a line is worth keeping; a line without a word always passes.

    ``furniture`` and ``symbols`` tell whether the document has any boilerplate phrase
    or symbol at all; most have none, and then their lines need no such test."""
    crowded = line.rlike(NAVIGATION) | (20 * count_of(line, SYMBOLS) > F.length(line))
    shouted = 2 * count_of(line, r"\p{Lu}") > F.length(F.regexp_replace(line, r"\P{L}+", ""))
    # The longer test is slow, and only lines that fail the short one need it.
    ends = line.rlike(SENTENCE_END) | line.rlike(OTHER_SENTENCE_END)
    bad = (~ends | (symbols & crowded) | (furniture & has_boilerplate(line)) | shouted)
    return ~bad | ~line.rlike(WORD)


def has_boilerplate(text: Column) -> Column:
    return bound(F.lower(text), lambda low: reduce(or_, [F.contains(low, F.lit(p)) for p in BOILERPLATE]))


def window_hashes(words: Column, window: int) -> Column:
    """A hash of each sequence of ``window`` words, in order."""
    return F.when(F.size(words) >= window, F.transform(
        F.sequence(F.lit(0), F.size(words) - window),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))).otherwise(F.array().cast("array<long>"))


def repeated_words(hashes: Column, window: int) -> Column:
    """Number of words that lie in a sequence occurring at least twice, the first
    occurrence included.  ``hashes`` is a column of ``window_hashes``."""

    def positions(s: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(s, j)["h"] == F.get(s, i)["h"], F.lit(False))
        return F.sort_array(F.transform(
            F.filter(s, lambda x, i: same(i, i - 1) | same(i, i + 1)), lambda x: x["i"]))

    def union_length(p: Column) -> Column:
        steps = F.transform(p, lambda a, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - a, F.lit(window))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    by_value = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
        bound(bound(by_value, positions), union_length))


def without_repeats(lines: Column) -> Column:
    """``lines`` without those that repeat an earlier one.  Lines without a word set paragraphs
    apart and all stay: each is told from the others by its number, behind a line break."""
    told = F.transform(lines, lambda x, i: F.when(x.rlike(WORD), x).otherwise(F.concat(x, F.lit("\n"), i.cast("string"))))
    return F.transform(F.array_distinct(told), lambda x: F.substring_index(x, "\n", 1))


def clean_documents(docs: DataFrame, min_words: int = 50, max_repeated: int = 50,
                    max_lost: int = 50, window: int = 3, with_row: bool = False) -> DataFrame:
    """Judge and clean every row of ``docs``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and clean_text.  ``max_repeated`` and ``max_lost`` are percent
    of the words and of the text's characters; words repeat if a sequence of
    ``window`` words does.  ``clean_text`` is the text without its
    failing lines and is the text itself where every line passes.  ``with_row`` adds the
    whole input row as the struct ``row``.  Null and empty
    texts have no words, fail and stay empty.  Repeated rows are judged alike; an
    empty table gives an empty result."""
    row = F.struct(*[F.col(c) for c in docs.columns]) if with_row else F.lit(None)
    slim = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), row.alias("row"))
    words = F.array_remove(F.split("text", SPACE), "")
    lines = F.split("text", "\n")
    worded = F.filter("lines", lambda x: x.rlike(WORD))
    long = lambda c: c.cast("long")
    parts = slim.select("doc_id", "text", "row", words.alias("words"), lines.alias("lines"),
                        long(count_of(F.col("text"), SYMBOLS)).alias("n_symbols"),
                        has_boilerplate(F.col("text")).alias("furniture"))
    symbols = (F.col("n_symbols") > 0) | F.col("text").rlike("[»›]")
    parts = parts.withColumn("symbols", symbols).withColumn("hashes", window_hashes(F.col("words"), window))
    measured = parts.select(
        "doc_id", "text", "row", "lines",
        long(F.size("words")).alias("n_words"),
        long(F.length(F.array_join("words", ""))).alias("word_chars"),
        "n_symbols",
        long(bound(worded, lambda x: F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
        repeated_words(F.col("hashes"), window).alias("n_repeat_words"),
        F.filter("lines", lambda x: line_passes(x, F.col("furniture"), F.col("symbols"))).alias("passing"))
    unchanged = (F.size("passing") == F.size("lines")) & (F.col("n_dup_lines") == 0)
    judged = measured.withColumn("clean_text", F.when(unchanged, F.col("text")).otherwise(
        F.array_join(without_repeats(F.col("passing")), "\n")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    lost = 100 * (F.length("text") - F.length("clean_text")) > max_lost * F.length("text")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~lost).alias("kept"), "clean_text", *["row"] * with_row)


def keep_clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` without rejected rows, and without failing lines in the others.

    The filter also names a generated number, because Spark would otherwise move it
    below the measurements and repeat them for every word."""
    judged = clean_documents(docs, with_row=True, **limits).withColumn("number", F.monotonically_increasing_id())
    judged = judged.where(F.col("kept") & (F.col("number") >= 0))
    return with_text(judged.select("row", F.col("clean_text").alias("new_text")), docs)
