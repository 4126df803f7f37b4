"""Token sequences of fixed length, packed by a grouping genetic algorithm.

Documents become token ids; those longer than a sequence are cut.  The pieces are
dealt into shares of bounded size, and every share is packed by several islands.  An
island keeps a population of packings.  A child takes whole well-filled sequences from
one parent and, from the other, the sequences that share no piece with them; pieces
left over go where they fit best.  Between epochs the best packing of each island
moves on to its neighbour, and in the end a share keeps the best packing of its
islands.  All islands of all shares run side by side as Spark groups.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from newslens.llm.common import id_and_text
from newslens.session import stored

# White space that the tokenizer drops.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters of which the tokenizer changes nothing but the case.
LETTERS = "a-zA-ZÀ-ÖØ-öø-ÿ"
RARE = re.compile(f"[^!-~{LETTERS}]")
# What is looked up as one: a whole word if it has a rare character, else each contraction,
# run of letters, digit and run of signs.  The tokenizer splits there too.
UNIT = re.compile(rf"(?<![^{SPACE}])[!-~{LETTERS}]*+[^{SPACE}!-~{LETTERS}][^{SPACE}]*"
                  rf"|'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|[{LETTERS}]+|[0-9]|[^{SPACE}{LETTERS}0-9]+")


def token_bytes(path: str, keep_units: int = 300_000):
    """A function from texts to their token ids as little-endian unsigned 32-bit bytes.

    Tokens never cross units, so a unit's ids are looked up once and remembered, up to
    ``keep_units`` of them.  Most units need only the tokenizer's merges; words with a
    rare character pass through all its steps."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    # Special tokens are found first, wherever they stand in a text.
    special = {t.content: array("I", [i]).tobytes() for i, t in tokenizer.get_added_tokens_decoder().items()}
    cut = re.compile("(" + "|".join(map(re.escape, special)) + ")")
    merges = Tokenizer(tokenizer.model)
    merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
    vocabulary = tokenizer.get_vocab()
    last = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a unit
    last[[i for token, i in vocabulary.items() if token.endswith(tokenizer.model.end_of_word_suffix)]] = True
    known: dict[str, bytes] = dict(special)

    def units_of(text: str) -> list[str]:
        if not any(map(text.__contains__, special)):
            return UNIT.findall(text)
        return [u for part in cut.split(text) for u in ([part] if part in special else UNIT.findall(part))]

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > keep_units:
            known.clear()
            known.update(special)
        units = list(map(units_of, texts))
        new = set().union(*units).difference(known)
        rare = list(filter(RARE.search, new))
        for start in range(0, len(rare), 1000):
            part = rare[start:start + 1000]
            found = tokenizer.encode_batch_fast(part, add_special_tokens=False)
            known.update((u, array("I", e.ids).tobytes()) for u, e in zip(part, found))
        plain = list(new.difference(rare))
        for start in range(0, len(plain), 1000):
            part = plain[start:start + 1000]
            ids = np.array(merges.encode_batch_fast([" ".join(part).lower()], add_special_tokens=False)[0].ids, "<u4")
            cuts = (4 * np.flatnonzero(last[ids]) + 4).tolist()
            joined = ids.tobytes()
            known.update(zip(part, [joined[a:b] for a, b in zip([0, *cuts], cuts)], strict=True))
        return [b"".join(map(known.__getitem__, u)) for u in units]

    return encode


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and ``end_id``,
    cut into pieces of ``capacity`` tokens; the last may be shorter."""
    slim = id_and_text(docs)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, step = token_bytes(tokenizer_path), array("I", [end_id]).tobytes(), 4 * capacity
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows = [(n, at // step, at // 4, min(step, len(ids) - at) // 4, zlib.crc32(ids[at:at + step]))
                        for n, text in enumerate(encode(part.column(1).to_pylist()))
                        for ids in [text + end] for at in range(0, len(ids), step)]
                n, piece, start, length, crc = (np.array(c, np.int64) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(n)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))], names)

    return slim.mapInArrow(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, piece int, "
                                "start long, length long, ids_crc32 long")


def best_fit(bins: np.ndarray, lengths: np.ndarray, loose: np.ndarray, capacity: int) -> np.ndarray:
    """``bins`` with each ``loose`` item put, in the given order, into the fullest bin
    that still has room, or into a new one.  Loose items have bin -1 before."""
    bins = bins.copy()
    fixed = bins >= 0
    used = np.bincount(bins[fixed], lengths[fixed]) if fixed.any() else np.zeros(0)
    room = sorted((capacity - int(u), b) for b, u in enumerate(used) if 0 < u < capacity)
    new = len(used)
    for k, size in zip(loose.tolist(), lengths[loose].tolist()):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free, b, new = capacity, new, new + 1
        bins[k] = b
        if free > size:
            insort(room, (free - size, b))
    return np.unique(bins, return_inverse=True)[1]


def fitness(bins: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better; among as many, those that leave room in few bins."""
    used = np.bincount(bins, lengths)
    return len(used), -float((used ** 2).sum())


def crossover(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Some of the fullest bins of ``b`` put into ``a`` whole.  As a mutation, a few bins of
    ``a`` are packed anew, mostly those with room left."""
    used = np.bincount(b, lengths)
    fullest = np.argsort(-used * (1 - 0.02 * rng.random(len(used))))
    chosen = np.zeros(len(used), bool)
    chosen[fullest[:max(1, int(0.6 * len(used) * rng.random()))]] = True
    injected = chosen[b]
    room = np.bincount(a, lengths) < 0.98 * capacity
    broken = rng.random(len(room)) < 0.02 + 0.3 * room
    broken[a[injected]] = True
    child = np.where(broken[a], -1, a)
    child[injected] = a.max() + 1 + b[injected]
    loose = np.flatnonzero(child < 0)
    numbered = np.unique(child, return_inverse=True)[1] - bool(len(loose))  # loose items stay at -1
    order = np.argsort(-lengths[loose] * (1 + 0.15 * rng.random() * rng.random(len(loose))), kind="stable")
    return best_fit(numbered, lengths, loose[order], capacity)


def evolve(lengths: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int, population: int,
           generations: int) -> np.ndarray:
    """The best packing after some generations, started from ``elites`` and from
    best-fit packings of roughly descending lengths.  A packing as fit as one already there
    is not taken, so the population stays varied.  Ends early at the least possible number
    of bins."""
    rng = np.random.default_rng(seed)
    none = np.full(len(lengths), -1)
    least = -(-int(lengths.sum()) // capacity)
    packings = list(elites)
    while len(packings) < population:
        blur = 1 + 0.1 * len(packings) * rng.random(len(lengths))
        packings.append(best_fit(none, lengths, np.argsort(-lengths * blur, kind="stable"), capacity))
        if packings[-1].max() + 1 <= least:
            return packings[-1]
    ranked = sorted(((fitness(p, lengths), p) for p in packings), key=lambda x: x[0])
    for _ in range(generations):
        if ranked[0][0][0] <= least:
            break
        a, b = rng.choice(len(ranked), 2, replace=False)
        child = crossover(ranked[a][1], ranked[b][1], lengths, capacity, rng)
        fit = fitness(child, lengths)
        if all(fit != known for known, _ in ranked):
            ranked = sorted([*ranked, (fit, child)], key=lambda x: x[0])[:-1]
    return ranked[0][1]


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, share_size: int = 4000, islands: int = 2,
         epochs: int = 2, population: int = 6, generations: int = 12) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset): every piece of
    every document and its place in a sequence of at most ``capacity`` tokens.

    ``start`` counts the document's tokens before the piece, ``offset`` those before it
    in its sequence; sequences have no gaps.  Null and empty texts are one end token.
    Repeated rows are packed each; an empty table gives an empty result."""
    pieces = stored(token_pieces(docs, tokenizer_path, capacity), "token-pieces")
    shares = max(1, -(-pieces.count() // share_size))
    # The row's place in the stored table spreads repeated rows over the shares.
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(shares)))
    state = dealt.withColumn("island", F.explode(F.array(*map(F.lit, range(islands))))).withColumn(
        "guest", F.lit(False)).withColumn("bin", F.lit(-1).cast("long"))

    def epoch(number: int):
        def run(table: pa.Table) -> pa.Table:
            table = table.sort_by([(c, "ascending") for c in ("guest", "doc_id", "piece", "ids_crc32", "bin")])
            own = table.filter(pc.invert(table["guest"]))
            lengths = own["length"].to_numpy()
            bins = table["bin"].to_numpy().reshape(-1, len(lengths))
            seed = hash((number, own["share"][0].as_py(), own["island"][0].as_py())) & 0xFFFFFFFF
            best = evolve(lengths, [b for b in bins if b[0] >= 0], capacity, seed, population, generations)
            return own.set_column(own.schema.get_field_index("bin"), "bin", pa.array(best.astype(np.int64)))
        return run

    for number in range(epochs):
        if number:
            moved = state.withColumn("island", (F.col("island") + 1) % islands).withColumn("guest", F.lit(True))
            state = state.unionByName(moved)
        state = stored(state.groupBy("share", "island").applyInArrow(epoch(number), state.schema), "packings")
    used = state.groupBy("share", "island").agg(F.max("bin").alias("bins"))
    best = used.groupBy("share").agg(F.min(F.struct("bins", "island"))["island"].alias("island"))
    return state.join(best, ["share", "island"]).groupBy("share").applyInArrow(
        place, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def place(table: pa.Table) -> pa.Table:
    """Offsets of one share's pieces in their sequences."""
    table = table.sort_by([(c, "ascending") for c in ("bin", "doc_id", "piece")])
    bins, lengths = table["bin"].to_numpy(), table["length"].to_numpy()
    before = np.cumsum(lengths) - lengths
    first = np.searchsorted(bins, bins)
    out = table.select(["doc_id", "piece", "start", "length", "ids_crc32"])
    return out.append_column("sequence_id", pa.array((table["share"].to_numpy() << 32) + bins)).append_column(
        "offset", pa.array(before - before[first]))
