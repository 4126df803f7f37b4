"""Near-duplicate titles and groups of near-duplicate articles.

Titles are compared as word sets (NFC, lower-cased, split on white space) with
Jaccard similarity.  Identical sets are grouped first, so exact copies are compared
once.  Similar sets are the same once each gives up the few words the other lacks.
So a set that may lose at most two words (up to 14 words at Jaccard 0.8) is looked up
by what is left of it after leaving out each choice of its words, which finds every
similar set and hardly any other, however many titles there are.

Longer sets have too many choices.  They are paired by MinHash locality-sensitive
hashing: ``bands`` x ``rows`` hash minima per set, and two sets become candidates when
every minimum of one band agrees.  With 35 bands of 7 rows a pair at Jaccard 0.8 is
found with probability 1 - (1 - 0.8^7)^35 > 0.999.
Every candidate is then verified exactly, so no returned pair is false.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.text import word_set
from newslens.operators.articles import last_rows
from newslens.session import checkpoint_root, stored


def title_sets(news: DataFrame, min_words: int = 3) -> DataFrame:
    """Word set of each IDLink's last title (file order), sets of at least
    ``min_words`` words: (IDLink, ws sorted)."""
    latest = last_rows(news, ("IDLink", "Title"), with_count=False).where(F.col("Title").isNotNull())
    sets = latest.select("IDLink", F.sort_array(word_set("Title")).alias("ws"))
    return sets.where(F.size("ws") >= min_words)


def set_groups(sets: DataFrame) -> DataFrame:
    """One row per distinct word set: (set_id = its smallest IDLink, ws, n_ids).
    Only the set and two numbers are kept, however many articles share it."""
    return sets.groupBy("ws").agg(F.min("IDLink").alias("set_id"),
                                  F.count(F.lit(1)).alias("n_ids"))


def set_members(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """(set_id, IDLink) for every article, joined back on the word set.  Both sides must
    come from stored tables: then adaptive execution can split a set that very many
    articles share."""
    return sets.join(groups.select("ws", "set_id"), "ws").select("set_id", "IDLink")


def spare_words(size: Column, threshold: float) -> Column:
    """How many words of a set of this size a similar set may lack."""
    return F.floor(size * F.lit(1 - threshold) + F.lit(1e-9)).cast("int")


def long_size(threshold: float) -> float:
    """The smallest size at which a similar set may lack more than two words."""
    return math.ceil(3 / (1 - threshold) - 1e-9) if threshold < 1 else math.inf


def remainders(groups: DataFrame, threshold: float) -> DataFrame:
    """What is left of each set shorter than ``long_size`` after leaving out no word, or
    each choice of the words it can spare: (key, n_left, size, set_id).  The key is the
    exclusive or of the hashes of the words left."""
    word_hashes = F.transform("ws", lambda w: F.xxhash64(w))
    size, first, second = F.col("size"), F.col("first"), F.col("second")
    spare = spare_words(size, threshold)
    none = F.array(F.lit(0))
    choices = groups.where(F.size("ws") < long_size(threshold)).select(
        "set_id", F.size("ws").alias("size"), word_hashes.alias("hashes"),
        F.aggregate(word_hashes, F.lit(0).cast("bigint"), lambda x, h: x.bitwiseXOR(h)).alias("all")).select(
        "*", F.explode(F.when(spare >= 1, F.sequence(F.lit(0), size)).otherwise(none)).alias("first")).select(
        "*", F.explode(F.when((spare >= 2) & (first > 0) & (first < size),
                              F.concat(none, F.sequence(first + 1, size))).otherwise(none)).alias("second"))
    left_out = lambda i: F.coalesce(F.get("hashes", i - 1), F.lit(0).cast("bigint"))
    return choices.select(
        F.col("all").bitwiseXOR(left_out(first)).bitwiseXOR(left_out(second)).alias("key"),
        (size - (first > 0).cast("int") - (second > 0).cast("int")).alias("n_left"), "size", "set_id")


def _similar_sizes(size_a: Column, size_b: Column, n_common: Column, threshold: float) -> Column:
    return n_common + F.lit(1e-9) >= (size_a + size_b - n_common) * F.lit(threshold)


def matching_remainders(groups: DataFrame, threshold: float, filter_bits: int = 1 << 26) -> DataFrame:
    """``remainders``, but of those that lack two words, by far the most, hardly any that
    no similar set shares.

    Every remainder that a set with two words more may share sets one of ``filter_bits``
    bits, kept as at most ``filter_bits`` / 64 numbers, so they can be broadcast however
    many titles there are.  Remainders that find their bit unset stay out of the shuffle."""
    rows = remainders(groups, threshold)
    n_left, size = F.col("n_left"), F.col("size")
    place = F.pmod("key", F.lit(filter_bits))
    word, at = F.shiftright(place, 6).alias("word"), (place % 64).cast("int")
    marks = rows.where(_similar_sizes(n_left + 2, size, n_left, threshold)).select(
        word, F.call_function("shiftleft", F.lit(1).cast("bigint"), at).alias("bit")).groupBy("word").agg(
        F.bit_or("bit").alias("bits"))
    shared = F.coalesce(F.getbit("bits", at) == 1, F.lit(False))
    return rows.select("*", word).join(F.broadcast(marks), "word", "left").where(
        (size - n_left < 2) | shared).select(rows.columns)


def remainder_pairs(groups: DataFrame, threshold: float) -> DataFrame:
    """All similar pairs of sets shorter than ``long_size``: (set_a, set_b), set_a < set_b."""
    same = Window.partitionBy("key")
    shared = stored(matching_remainders(groups, threshold).withColumn("n_sets", F.count(F.lit(1)).over(same)).where(
        F.col("n_sets") > 1).drop("n_sets"), "shared-remainders")
    a, b = shared.alias("a"), shared.alias("b")
    return a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.set_id") < F.col("b.set_id"))
                  & _similar_sizes(F.col("a.size"), F.col("b.size"), F.col("a.n_left"), threshold)).select(
        F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b")).distinct()


def remainder_links(groups: DataFrame, threshold: float) -> DataFrame:
    """Similar pairs that connect the same sets as ``remainder_pairs`` does, but only one for
    each set and remainder: (set_a, set_b).

    Of the sets with one remainder, the smallest is similar to every set that is similar
    to any of them, so links to it are enough."""
    smallest = F.min(F.struct("size", "set_id")).over(Window.partitionBy("key"))
    return matching_remainders(groups, threshold).withColumn("smallest", smallest).where(
        (F.col("set_id") != F.col("smallest.set_id"))
        & _similar_sizes(F.col("size"), F.col("smallest.size"), F.col("n_left"), threshold)).select(
        F.col("smallest.set_id").alias("set_a"), F.col("set_id").alias("set_b")).distinct()


def long_set_pairs(groups: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame | None:
    """Pairs of sets, at least one of ``long_size``, that agree on all minima of at least
    one band: (set_a, set_b) with set_a < set_b.  None if there is no such set."""
    size = F.size("ws")
    longest = long_size(threshold)
    if groups.where(size >= longest).isEmpty():
        return None
    # The band is exploded first, so each row computes the minima of its own band only.
    banded = groups.where(size + F.lit(1e-9) >= longest * threshold).select(
        "set_id", "ws", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"))
    minima = F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda i: F.array_min(
        F.transform("ws", lambda w: F.xxhash64(w, F.col("band") * rows + i))))
    keyed = banded.select("set_id", size.alias("size"), "band", F.xxhash64(minima).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    larger, smaller = F.greatest("a.size", "b.size"), F.least("a.size", "b.size")
    return a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                  & (F.col("a.set_id") < F.col("b.set_id")) & (larger >= longest)
                  & _similar_sizes(larger, smaller, smaller, threshold)).select(
        F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b")).distinct()


def similar_set_pairs(groups: DataFrame, threshold: float = 0.8, bands: int = 35,
                      rows: int = 7, links_only: bool = False) -> DataFrame:
    """Verified pairs of distinct sets with exact Jaccard >= threshold:
    (set_a, set_b, jaccard).  With ``links_only``, of the pairs of short sets only as many
    as keep the same sets connected."""
    cands = (remainder_links if links_only else remainder_pairs)(groups, threshold)
    long_pairs = long_set_pairs(groups, threshold, bands, rows)
    if long_pairs is not None:
        cands = cands.unionByName(long_pairs)
    ga = groups.select(F.col("set_id").alias("set_a"), F.col("ws").alias("wa"))
    gb = groups.select(F.col("set_id").alias("set_b"), F.col("ws").alias("wb"))
    j = F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))
    return cands.join(ga, "set_a").join(gb, "set_b").select(
        "set_a", "set_b", j.alias("jaccard")).where(F.col("jaccard") >= threshold)


def near_duplicate_titles(news: DataFrame, threshold: float = 0.8, bands: int = 35,
                          rows: int = 7) -> DataFrame:
    """Pairs of different articles (id_a < id_b) whose title word sets have
    Jaccard >= threshold, with the exact value.  ``news`` needs file positions.

    Articles with identical sets pair with each other at 1.0; these pairs are
    results, so their number grows with the square of a set's copies."""
    sets = stored(title_sets(news), "title-sets")
    groups = stored(set_groups(sets), "title-set-groups")
    members = stored(set_members(sets, groups), "title-set-members")
    ma = members.select(F.col("set_id").alias("set_a"), F.col("IDLink").alias("x"))
    mb = members.select(F.col("set_id").alias("set_b"), F.col("IDLink").alias("y"))
    across = similar_set_pairs(groups, threshold, bands, rows).join(ma, "set_a").join(
        mb, "set_b").select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"),
                            "jaccard")
    shared = groups.where(F.col("n_ids") > 1).select("set_id")
    m1 = members.join(shared, "set_id").select("set_id", F.col("IDLink").alias("id_a"))
    m2 = members.join(shared, "set_id").select("set_id", F.col("IDLink").alias("id_b"))
    within = m1.join(m2, "set_id").where(F.col("id_a") < F.col("id_b")).select(
        "id_a", "id_b", F.lit(1.0).alias("jaccard"))
    return within.unionByName(across)


def connected_components(edges: DataFrame, max_iter: int = 100) -> DataFrame:
    """Smallest vertex id of each vertex's connected component: (id, component).

    Labels propagate along edges in both directions until none changes, and
    after each round every label also takes its own label's label (pointer
    jumping), so a long chain needs about log(length) rounds rather than its
    length.  Labels only decrease and never leave their component, so the
    fixed point is the component's smallest id.  Each round's labels are
    checkpointed to the shared folder, which bounds the plan and lets a lost
    executor recompute only the last round."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    both = edges.select(F.col("src"), F.col("dst")).unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).checkpoint(eager=True)
    labels = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("label")).select(
        F.col("src").alias("id"), "label").checkpoint(eager=True)
    for _ in range(max_iter):
        pushed = both.join(labels, both["src"] == labels["id"]).select(
            F.col("dst").alias("id"), F.col("label"))
        new = pushed.unionByName(labels).groupBy("id").agg(F.min("label").alias("label"))
        hop = new.select(F.col("id").alias("label"), F.col("label").alias("next"))
        new = new.join(hop, "label", "left").select(
            "id", F.least("label", F.coalesce("next", "label")).alias("label"))
        new = new.checkpoint(eager=True)
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components are not settled after {max_iter} rounds")
    return labels.withColumnRenamed("label", "component")


def duplicate_article_groups(news: DataFrame, threshold: float = 0.8, bands: int = 35,
                             rows: int = 7) -> DataFrame:
    """Articles linked by chains of near-duplicate titles: (IDLink, group_id =
    smallest IDLink of the component, group_size), for articles with an edge.

    Exact copies are linked as a star to their set's smallest id and similar
    sets by their representatives, so edges stay linear in the articles."""
    sets = stored(title_sets(news), "title-sets")
    groups = stored(set_groups(sets), "title-set-groups")
    star = set_members(sets, groups.where(F.col("n_ids") > 1)).select(
        F.col("set_id").alias("src"), F.col("IDLink").alias("dst")).where(
        F.col("src") != F.col("dst"))
    across = similar_set_pairs(groups, threshold, bands, rows, links_only=True).select(
        F.col("set_a").alias("src"), F.col("set_b").alias("dst"))
    labels = connected_components(star.unionByName(across))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("IDLink"), F.col("component").alias("group_id"), "group_size")
