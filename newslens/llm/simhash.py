"""Near-duplicate documents by SimHash.

Each text gets a 64-bit fingerprint in which every word shingle has a vote on every
bit.  Near copies differ in few bits, so documents are linked when their
fingerprints differ in at most ``max_bits``, and chains of links form components.

Links come from a self-join of the binary trie of all distinct fingerprints: pairs
of nodes are traversed together, the bits in which their paths differ add up, and a
pair is dropped as soon as the sum exceeds the budget.  Spark runs the top levels: a
fingerprint is sent to each pair of top-level subtrees within the budget to which it
belongs.  Tasks traverse the rest level by level in NumPy, many pairs at a time.
Nothing is missed: the result equals a comparison of all pairs.

Equal fingerprints are one leaf however many documents share them, and a leaf has a
bounded number of possible neighbours, so links grow with the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.common import id_and_text, without_listed
from newslens.operators.similarity import connected_components
from newslens.session import stored

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEED = 42


def text_fingerprint(text: str, shingle_words: int = 3, chunk: int = 1 << 16) -> int:
    """SimHash of the text's word shingles, A-Z lower-cased.  A bit is 1 if it is set
    in more than half of the shingles' XXH64 hashes.  Fewer words than a shingle
    count as one shingle; a text without words has fingerprint 0."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for k in range(0, n, chunk):
        spans = zip(starts[k:min(k + chunk, n)].tolist(), ends[min(shingle_words, len(words)) - 1:][k:k + chunk].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) for every row; fp holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    slim = id_and_text(docs)
    return slim.mapInArrow(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, fp long")


def join_subtrees(unit: np.ndarray, side: np.ndarray, fp: np.ndarray, apart: np.ndarray,
                  depth: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of fingerprints within ``max_bits``, one from each side of a unit.

    A unit is a pair of subtrees at ``depth`` whose paths differ in ``apart`` bits;
    side 0 and 1 hold their fingerprints.  A unit with only side 0 is a subtree
    paired with itself.  Rows must be sorted by unit, side and unsigned ``fp``."""
    new = np.flatnonzero(np.concatenate([[True], (unit[1:] != unit[:-1]) | (side[1:] != side[:-1])]))
    stop = np.append(new[1:], len(fp))
    k = np.flatnonzero(side[new] == 0)
    both = np.zeros(len(k), bool)
    inner = k + 1 < len(new)
    both[inner] = (unit[new[k[inner] + 1]] == unit[new[k[inner]]])
    keep = both | (apart[new[k]] == 0)
    k, both = k[keep], both[keep]
    a, a_end, b, b_end = new[k], stop[k], new[k + both], stop[k + both]
    err = apart[a].astype(np.int64)
    found = [], []
    for level in range(depth, 65):
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = (np.bitwise_count(fp[x] ^ fp[y]) <= max_bits) & (x != y)
            found[0].append(fp[x[near]])
            found[1].append(fp[y[near]])
            a, a_end, b, b_end, err = (v[~single] for v in (a, a_end, b, b_end, err))
        if level == 64 or not len(a):
            break
        ones = np.concatenate([[0], np.cumsum(fp >> np.uint64(63 - level) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        other = a != b  # of a node with itself, (0, 1) and (1, 0) are the same pair
        children = [(a, a_mid, b, b_mid, err, True), (a_mid, a_end, b_mid, b_end, err, True),
                    (a, a_mid, b_mid, b_end, err + 1, True), (a_mid, a_end, b, b_mid, err + 1, other)]
        kept = [(c[4] <= max_bits) & (c[1] > c[0]) & (c[3] > c[2]) & c[5] for c in children]
        a, a_end, b, b_end, err = (np.concatenate([c[i][m] for c, m in zip(children, kept)]) for i in range(5))
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *found[0]]), np.concatenate([none, *found[1]])


def fingerprint_links(distinct: DataFrame, max_bits: int = 2, subtree_size: int = 1 << 14) -> DataFrame:
    """(src, dst): every pair of distinct fingerprints within ``max_bits``, once.

    ``distinct`` has one row per fingerprint, ``fp``.  The depth at which tasks take
    over grows with the number of fingerprints, so that a subtree holds about
    ``subtree_size`` of them at any scale."""
    depth = max(10, int(np.ceil(np.log2(max(1, distinct.count()) / subtree_size))))
    masks = [(sum(1 << b for b in bits), n) for n in range(max_bits + 1)
             for bits in combinations(range(depth), n)]
    path = F.shiftrightunsigned("fp", 64 - depth)
    pairs = F.explode(F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(n).alias("apart"))
                                for m, n in masks])).alias("p")
    other = F.col("path").bitwiseXOR(F.col("p.mask"))
    sent = distinct.select("fp", path.alias("path"), pairs).select(
        (F.least("path", other) * (1 << depth) + F.greatest("path", other)).alias("unit"),
        (F.col("path") > other).cast("int").alias("side"), F.col("p.apart").alias("apart"), "fp")
    # XOR with the sign bit makes the signed order that of the unsigned bits.
    order = F.col("fp").bitwiseXOR(F.lit(-(1 << 63)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            rows = [batch.column(i).to_numpy() for i in range(4)]
            held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            cut = int(np.searchsorted(held[0], held[0][-1]))  # the last unit may go on
            if cut:
                yield links([x[:cut] for x in held])
                held = [x[cut:] for x in held]
        if held is not None and len(held[0]):
            yield links(held)

    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        unit, side, apart, fp = rows
        x, y = join_subtrees(unit, side, fp.view(np.uint64), apart, depth, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)), pa.array(y.view(np.int64))], ["src", "dst"])

    dealt = sent.repartition("unit").sortWithinPartitions("unit", "side", order)
    return dealt.mapInArrow(run, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id, n_links) for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits.  ``component_id`` is the smallest
    doc_id reachable over links, the row's own included; ``n_links`` counts the other
    fingerprints linked to the row's own.  Null and empty texts have fingerprint 0 and
    link like any other.  Repeated rows each appear; an empty table gives an empty
    result."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    links = stored(fingerprint_links(classes.select("fp"), max_bits), "fingerprint-links")
    component = connected_components(links).select(F.col("id").alias("fp"), "component")
    degree = links.select(F.explode(F.array("src", "dst")).alias("fp")).groupBy("fp").agg(
        F.count(F.lit(1)).alias("n_links"))
    linked = stored(classes.join(component, "fp").join(degree, "fp"), "linked-fingerprints")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = classes.join(linked.join(smallest, "component").select("fp", "component_id", "n_links"),
                          "fp", "left").select(
        F.col("fp").alias("class"), F.coalesce("component_id", "first_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    labels = stored(labels, "fingerprint-labels")
    return prints.join(labels, prints["fp"] == labels["class"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "n_links")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the smallest doc_id of each component.  Rows without an id stay,
    and so do all rows that share the smallest id.  Null and empty texts are copies of each
    other; an empty table stays empty."""
    extra = near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id")
    return without_listed(docs, stored(extra.select("doc_id"), "near-duplicates"), "doc_id")
