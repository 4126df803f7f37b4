"""Shards of near-equal size by histogram sort.

Every document has a sort key: the hash of its text, then that of its id.  The keys
that split the sorted documents into shards of equal bytes are found without sorting:
each round counts the exact bytes below 256 candidate keys per splitter, in every
partition, and narrows the candidates to the interval that holds the wanted size.  A
splitter is settled when the bytes below it are within the tolerance.  Only then are
the rows exchanged, once, to their final places.

Copies of a text are neighbours, so they share a shard unless a splitter has to fall
among them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.common import id_and_text
from newslens.operators.ranking import global_positions
from newslens.session import stored

KEY_DIGITS = 32


@dataclass
class Splitter:
    """A key being narrowed down: ``prefix`` are its first hexadecimal digits,
    ``below`` the bytes of all keys under that prefix, ``wanted`` those it should have."""

    wanted: float
    prefix: str = ""
    below: int = 0
    settled: bool = False


def find_splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[str]:
    """``shards`` - 1 keys, ascending; a shard starts with the first key that is not
    below its splitter.  ``keyed`` has (key, size)."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    splitters = [Splitter(total * i / shards) for i in range(1, shards)]
    for digits in range(2, KEY_DIGITS + 1, 2):
        open_ones = [s for s in splitters if not s.settled]
        if not open_ones:
            break
        prefixes = sorted({s.prefix for s in open_ones})
        counts = (keyed.where(F.substring("key", 1, digits - 2).isin(prefixes))
                  .groupBy(F.substring("key", 1, digits).alias("prefix")).agg(F.sum("size").alias("size"))
                  .orderBy("prefix").collect())  # at most 256 rows for each open splitter
        for s in open_ones:
            low = s.below
            inside = [(r["prefix"], r["size"]) for r in counts if r["prefix"].startswith(s.prefix)]
            for prefix, size in inside:
                if low + size > s.wanted or prefix == inside[-1][0]:
                    s.prefix, s.below = prefix, low
                    break
                low += size
            over = low + size - s.wanted
            if min(s.wanted - low, over) <= tolerance * total / shards or digits == KEY_DIGITS:
                s.settled = True
                if over < s.wanted - low:  # the next key after all that start with the prefix
                    s.prefix += "g"
    return [s.prefix for s in splitters]


def balanced_shards(docs: DataFrame, shards: int = 16, tolerance: float = 0.002) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one.  Shards 0 to ``shards`` - 1 have equal
    bytes within ``tolerance`` of a shard, or as near as whole documents allow.
    ``slot`` numbers a shard's documents from 0 without gaps.  A null text counts as
    empty.  Rows that repeat both id and text have one key and stay together; an empty
    table gives an empty result."""
    digest = lambda c: F.lower(F.lpad(F.hex(F.xxhash64(c)), KEY_DIGITS // 2, "0"))
    keyed = stored(id_and_text(docs).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.concat(digest("text"), digest("doc_id")).alias("key")), "shard-keys")
    splitters = find_splitters(keyed, shards, tolerance)
    shard = F.size(F.filter(F.array(*[F.lit(s) for s in splitters]).cast("array<string>"), lambda s: s <= F.col("key")))
    placed = global_positions(keyed.withColumn("shard", shard), ["shard"], ["key"])
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("position") - 1).alias("slot"))
