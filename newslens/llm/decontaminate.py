"""Benchmark passages in documents, found by greedy string tiling.

A document and a benchmark item are compared if they share a seed of ``seed_words``
words in a row.  Then the longest matches between them are marked, again and again,
each word of either text at most once, until no match of a seed's length is left.
Matches are found by running Karp-Rabin hashes.  The share of the item's words under
marks is its coverage, which does not depend on the order of the pieces: a passage
whose sentences were moved about is still caught.

The benchmark is taken in blocks of bounded size; tasks hold one block at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.common import id_and_text

EDGES = re.compile(r"^\W+|\W+$")
BASE = np.uint64(0x100000001B3)


def window_hashes(ids: np.ndarray, window: int) -> np.ndarray:
    """Karp-Rabin hashes of all ``window``-word sequences of ``ids``."""
    n = len(ids) - window + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(window):
        out = out * BASE + ids[k:k + n]
    return out


def tile(item: np.ndarray, doc: np.ndarray, window: int) -> tuple[int, int]:
    """(words of ``item`` under tiles, number of tiles) of the greedy tiling.

    Ids are unsigned; 0 stands for a word that no item has and never matches.
    Where matches are equally long, the first in the item, then in the document, wins."""
    item_free, doc_free = np.ones(len(item), bool), doc > 0
    item_hashes, doc_hashes = window_hashes(item, window), window_hashes(doc, window)
    whole = lambda free: np.convolve(free, np.ones(window, int), "valid") == window
    covered = tiles = 0
    while True:
        left = np.flatnonzero(whole(item_free))
        right = np.flatnonzero(whole(doc_free) & np.isin(doc_hashes, item_hashes[left]))
        order = right[np.argsort(doc_hashes[right], kind="stable")]
        low = np.searchsorted(doc_hashes[order], item_hashes[left], "left")
        n = np.searchsorted(doc_hashes[order], item_hashes[left], "right") - low
        if not n.sum():
            return covered, tiles
        i = np.repeat(left, n)
        j = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
        # Windows that follow each other on one diagonal are one longer match.
        by_diagonal = np.lexsort((i, j - i))
        i, j = i[by_diagonal], j[by_diagonal]
        new = np.flatnonzero(np.concatenate([[True], (i[1:] != i[:-1] + 1) | (j[1:] != j[:-1] + 1)]))
        length = np.diff(np.append(new, len(i))) + window - 1
        i, j = i[new], j[new]
        for k in np.lexsort((j, i, -length)):
            if length[k] < length.max():
                break
            a, b = slice(i[k], i[k] + length[k]), slice(j[k], j[k] + length[k])
            if item_free[a].all() and doc_free[b].all():
                item_free[a] = doc_free[b] = False
                covered += int(length[k])
                tiles += 1


def plain(word: str) -> str:
    """A word without case and without punctuation at its ends; empty if it is nothing else."""
    return EDGES.sub("", word.lower())


class WordIds(dict):
    """Ids of words as they stand in documents: equal for words that are ``plain``ly
    equal, 0 for a word that no item has, -1 for mere punctuation.  Remembers up to
    ``keep`` of them."""

    def __init__(self, plain_ids: dict[str, int], keep: int = 300_000):
        super().__init__()
        self.plain_ids, self.keep = plain_ids, keep

    def __missing__(self, word: str) -> int:
        if len(self) > self.keep:
            self.clear()
        self[word] = found = self.plain_ids.get(plain(word), 0)
        return found


class Items:
    """A block of benchmark items as word ids, with an index of their seeds."""

    def __init__(self, texts: list[str], window: int):
        self.window, ids = window, {"": -1}
        words = [[p for p in map(plain, t.split()) if p] for t in texts]
        for w in (w for ws in words for w in ws):
            ids.setdefault(w, len(ids))
        self.words = [np.array([ids[w] for w in ws], np.uint64) for ws in words]
        self.ids = WordIds(ids)
        hashes = [window_hashes(w, window) for w in self.words]
        owner = np.repeat(np.arange(len(texts)), [len(h) for h in hashes])
        seeds = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], owner[order]

    def find(self, text: str) -> Iterator[tuple[int, float, int]]:
        """(item, coverage, tiles) of each item that shares a seed with ``text``."""
        words = text.split()
        doc = np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))
        doc = doc[doc >= 0].astype(np.uint64)
        if len(doc) < self.window:
            return
        known = np.cumsum(np.concatenate([[0], doc > 0]))
        full = np.flatnonzero(known[self.window:] - known[:-self.window] == self.window)
        if not len(full) or not len(self.seeds):
            return
        hashes = np.unique(window_hashes(doc, self.window)[full])
        low, high = (np.searchsorted(self.seeds, hashes, side) for side in ("left", "right"))
        for k in sorted({int(o) for a, b in zip(low, high) for o in self.owner[a:b]}):
            covered, tiles = tile(self.words[k], doc, self.window)
            if tiles:
                yield k, covered / len(self.words[k]), tiles


def benchmark_blocks(benchmark: DataFrame, block_chars: int) -> list[Broadcast]:
    """The items in blocks of about ``block_chars`` characters, each sent to the tasks as
    rows of (item_id, text)."""
    items = id_and_text(benchmark, "item_id").withColumnRenamed("doc_id", "item_id")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return [benchmark.sparkSession.sparkContext.broadcast(items.where(block == b).collect()) for b in range(blocks)]


def contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.8, seed_words: int = 5,
                 block_chars: int = 20_000_000) -> DataFrame:
    """(doc_id, item_id, coverage, n_tiles): the documents that hold a benchmark item.

    ``benchmark`` has (item_id, text).  A pair is returned if tiles of at least
    ``seed_words`` words cover ``min_coverage`` of the item's words.  Words are compared
    without regard to case and punctuation.  Null and empty texts, and items shorter
    than a seed, match nothing.  Repeated rows each appear; an empty table on either
    side gives an empty result."""
    slim = id_and_text(docs)
    id_type, item_type = slim.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, coverage double, n_tiles int"

    def search(block: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items([r["text"] for r in block.value], seed_words)
            for batch in batches:
                hits = [(n, k, c, t) for n, text in enumerate(batch.column(1)) for k, c, t in known.find(text.as_py())
                        if c >= min_coverage]
                if hits:
                    rows, found, coverage, tiles = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array([block.value[k]["item_id"] for k in found]),
                         pa.array(coverage, pa.float64()), pa.array(tiles, pa.int32())],
                        ["doc_id", "item_id", "coverage", "n_tiles"])

        return slim.mapInArrow(run, schema)

    return reduce(DataFrame.union, map(search, benchmark_blocks(benchmark, block_chars)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.8, seed_words: int = 5,
                      block_chars: int = 20_000_000) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item.

    A row is dropped in the pass that finds its passage, so no text is shuffled.  Rows with
    null or empty texts stay, repeated rows share their fate, and an empty table on either
    side drops nothing."""

    def without(rows: DataFrame, block: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items([r["text"] for r in block.value], seed_words)
            clean = lambda text: all(coverage < min_coverage for _, coverage, _ in known.find(text or ""))
            for batch in batches:
                yield batch.filter(pa.array([clean(t.as_py()) for t in batch.column("text")], pa.bool_()))

        return rows.mapInArrow(run, docs.schema)

    return reduce(without, benchmark_blocks(benchmark, block_chars), docs)
