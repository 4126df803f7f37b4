"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``, so that no other
    column of ``docs`` can clash with what an operator adds.  Null text is empty."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def row_key() -> Column:
    """Tells rows apart by id and text, so that one that repeats an id, or has none, keeps
    its own results."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row_key")


def with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with new texts.  ``changed`` has each as the struct ``row``,
    with its ``new_text``.  ``n_chars``, where there is one, follows a changed text."""
    old, new = F.col("row.text"), F.col("new_text")
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.when(old.isNotNull(), new)}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(old != new, F.length(new).cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return changed.select(*[v.alias(c) for c, v in columns.items()])


def without_listed(rows: DataFrame, listed: DataFrame, key: str, filter_bits: int = 1 << 24) -> DataFrame:
    """``rows`` whose ``key`` is not in ``listed``, mostly without a shuffle.

    Every listed key sets one of ``filter_bits`` bits, kept as at most ``filter_bits`` / 64
    numbers, so they can be broadcast however long the list is.  Rows whose bit is not set
    stay where they are; only the others are compared with the list.  Null keys stay."""
    place = F.pmod(F.xxhash64(key), F.lit(filter_bits))
    word, bit = F.shiftright(place, 6).alias("word"), (place % 64).cast("int")
    marks = listed.select(word, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit")).groupBy("word").agg(
        F.bit_or("bit").alias("bits"))
    tried = rows.select(F.struct(*rows.columns).alias("row"), F.col(key).alias("key"), word, bit.alias("at")).join(
        F.broadcast(marks), "word", "left")
    possible = F.coalesce(F.getbit("bits", F.col("at")) == 1, F.lit(False))
    left = tried.where(possible).join(listed.select(F.col(key).alias("key")), "key", "left_anti")
    return tried.where(~possible).select("row.*").union(left.select("row.*"))


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a split into folds
    that stays the same when rows are added."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column,
                    max_rows: int) -> list[tuple[str, int]]:
    """Up to ``max_rows`` (text, label) rows to train on, the same ones each time.

    ``usable`` picks the label rows that may be learnt from; null labels are left
    out.  The labels are sampled first, so only the sampled texts travel."""
    chosen = (labels.where(usable & F.col(label_col).isNotNull())
              .select("doc_id", F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(max_rows))
    texts = id_and_text(docs).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "text", "label").collect()
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))]
