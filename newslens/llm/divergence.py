"""How much sources differ in their use of words, and in which words.

Tasks fold whole documents into stripes: per term, the number of documents that have it and
its count in every source.  Stripes travel instead of single words.  Those of one term are
merged, and each merged stripe gives the term's share in every difference between sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.session import stored

# Bytes of a text: A-Z in lower case, a-z and all of non-ASCII characters as they are, others as spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
UNIT = 1_000_000_000  # shares are whole numbers of billionths
STRIPE = "lang string, term string, counts array<struct<source:string,n:long>>"


def fold(docs: DataFrame, max_terms: int = 200_000) -> DataFrame:
    """(lang, term, counts): stripes of all documents, several for a term.

    ``counts`` has a term's occurrences per source, and its number of documents under a null
    source.  The stripe of the empty term names every source that occurs.  A task sends its
    stripes off when it holds ``max_terms`` of them."""
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes: dict[str, dict[bytes, dict]] = defaultdict(lambda: defaultdict(dict))
        held = 0
        for batch in batches:
            for lang, source, body in zip(*(batch.column(k) for k in range(3))):
                source, of_lang = source.as_py(), stripes[lang.as_py()]
                held -= len(of_lang)
                of_lang[b""][source] = 0
                for term, n in Counter(body.as_py().encode().translate(TERM_BYTES).split(b" ")).items():
                    if term:
                        stripe = of_lang[term]
                        stripe[None] = stripe.get(None, 0) + 1
                        stripe[source] = stripe.get(source, 0) + n
                held += len(of_lang)
                if held >= max_terms:
                    yield from sent(stripes)
                    stripes.clear()
                    held = 0
        yield from sent(stripes)

    def sent(stripes: dict, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
        for lang, of_lang in stripes.items():
            terms = list(of_lang)
            for first in range(0, len(terms), rows):
                part = terms[first:first + rows]
                counts = [of_lang[t] for t in part]
                values = pa.StructArray.from_arrays([pa.array([s for c in counts for s in c], pa.string()),
                                                     pa.array([n for c in counts for n in c.values()], pa.int64())], ["source", "n"])
                ends = pa.array(np.cumsum([0, *map(len, counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part)), pa.array([t.decode() for t in part]),
                                                  pa.ListArray.from_arrays(ends, values)], ["lang", "term", "counts"])

    return docs.select(text("lang"), text("source"), text("text")).mapInArrow(run, STRIPE)


def merged(stripes: DataFrame) -> DataFrame:
    """(lang, term, n_docs, counts): one stripe per term.  Counts are added up before a term's
    stripe is put together, so it has one entry per source however many tasks met the term."""
    counts = stripes.select("lang", "term", F.explode("counts").alias("c")).groupBy("lang", "term", "c.source").agg(F.sum("c.n").alias("n"))
    of_source = F.when(F.col("source").isNotNull(), F.struct("source", "n"))
    return counts.groupBy("lang", "term").agg(F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("n_docs"),
                                              F.collect_list(of_source).alias("counts"))


def shares(counts: np.ndarray, total: np.ndarray, n_terms: int, prior: int) -> np.ndarray:
    """1 + floor(UNIT * (count + prior) / (total + prior * n_terms)), exact for totals below 9e15."""
    divisor = total + prior * n_terms
    share, rest = np.divmod(counts + prior, divisor)
    for _ in range(3):  # long division, three decimal digits at a time
        digit, rest = np.divmod(rest * 1000, divisor)
        share = share * 1000 + digit
    return share + 1


def differences(terms: DataFrame, groups: list, prior: int, cells: int = 4_000_000) -> DataFrame:
    """(lang, source, part, item, value) from merged stripes: what the task's terms add to the
    ``pair`` differences between sources, and each term that a source overuses.

    ``groups`` has (lang, source, total, n_terms) for every source and, with a null source,
    every language."""
    shared = terms.sparkSession.sparkContext.broadcast([tuple(g) for g in groups])
    names = ["lang", "source", "part", "item", "value"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = defaultdict(list)
        for lang, source, total, n_terms in shared.value:
            known[lang].append((source, total, n_terms))
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                sources, totals, n_terms = zip(*sorted(known[lang], key=lambda g: (g[0] is not None, g[0])))  # all of the language first
                place, totals = {s: k for k, s in enumerate(sources)}, np.array(totals)
                sums.setdefault(lang, np.zeros((len(sources) - 1,) * 2, np.int64))
                rows, step = np.flatnonzero(langs == lang), max(1, cells // len(sources))
                for first in range(0, len(rows), step):
                    part = batch.take(pa.array(rows[first:first + step]))
                    count = np.zeros((part.num_rows, len(sources)), np.int64)
                    lists = part.column(2)
                    at = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
                    found = lists.flatten()
                    count[at, [place[s] for s in found.field(0).to_pylist()]] = found.field(1).to_numpy()
                    count[:, 0] = count[:, 1:].sum(axis=1)
                    share = shares(count, totals, n_terms[0], prior)
                    for k in range(1, len(sources)):
                        sums[lang][k - 1] += np.abs(share[:, 1:] - share[:, k:k + 1]).sum(axis=0)
                    over = share - share[:, :1]
                    term, source = np.nonzero((count > 0) & (over > 0))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(term), pa.string()), pa.array([sources[k] for k in source], pa.string()),
                         pa.array(["term"] * len(term), pa.string()), part.column(1).take(pa.array(term)), pa.array(over[term, source])], names)
        for lang, value in sums.items():
            sources = sorted(s for s, *_ in known[lang] if s is not None)
            for k, source in enumerate(sources):
                n = len(sources)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * n), pa.array([source] * n), pa.array(["pair"] * n),
                                                  pa.array(sources), pa.array(value[k])], names)

    return terms.select("lang", "term", "counts").mapInArrow(run, "lang string, source string, part string, item string, value long")


def source_divergence(docs: DataFrame, min_docs: int = 30, prior: int = 5, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Terms are runs of letters, A-Z in lower case; a language keeps those in at least ``min_docs``
    of its documents.  A term's share in a source is in billionths, smoothed by ``prior``
    occurrences of each kept term.  Part ``pair`` ranks all other sources of the language by the
    sum of their shares' differences from the source's.  Part ``term`` ranks the ``top_terms``
    terms that the source uses more than its language does.  Equal values rank by item.

    Null texts, languages and sources count as empty ones.  Repeated rows each count.  A
    language without kept terms has differences of 0; an empty table gives an empty result.
    Tasks hold a number for each pair of a language's sources, as the result has a row for each."""
    stripes = stored(merged(stored(fold(docs), "stripes")).where((F.col("term") == "") | (F.col("n_docs") >= min_docs)), "merged-stripes")
    terms = stripes.where("term != ''")
    sources = stripes.where("term = ''").select("lang", F.explode("counts.source").alias("source"))
    used = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    groups = stored(sources.join(used, ["lang", "source"], "left").join(kept, "lang", "left").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("n_terms", F.lit(0)).alias("n_terms")), "sources")
    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("n_terms").alias("n_terms")).select(
        "lang", F.lit(None).cast("string").alias("source"), "total", "n_terms")
    parts = stored(differences(terms, groups.union(whole).collect(), prior), "source-differences")
    none = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    pairs = parts.where("part = 'pair'").union(none).where("source != item").groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(parts.where("part = 'term'").select("*", rank).where(F.col("rank") <= top_terms))
