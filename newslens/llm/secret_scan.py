"""Secrets in documents, told from copied examples by who uses them.

Assignments to secret-like names, cloud access keys and long hexadecimal strings are
always reported.  Other candidates (private keys, provider tokens, signed web tokens,
opaque strings) are common in harmless text and are reported only if they look live.
To tell, the values of all kinds are counted over the whole corpus, wherever they stand: a
value that many owners use in texts of their own is a widely copied example, any other
looks like a live credential.  Equal and nearly equal
texts count once, as a secret does not become harmless when its document is copied.

Spans are worked out with Spark's own functions: the pieces of the text between the
matches and the matches themselves, laid end to end, give each match its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.common import row_key, with_text
from newslens.llm.line_rules import SPACE, bound, window_hashes
from newslens.session import stored

ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
# Kinds that are always reported: (name, pattern, group to measure, its least length).
CERTAIN = (("assign", ASSIGNMENT, 2, 12),
           ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
           ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16))
PREFIXES = "gh[pousr]_|glpat-|sk-|sk_live_|xox[abp]-|AIza|hf_"
# Kinds that are reported unless their value is a widely copied example.
POSSIBLE = (("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", 0, 1),
            ("provider", rf"\b(?:{PREFIXES})[A-Za-z0-9_-]{{16,}}", 0, 1),
            ("signed", r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1),
            ("opaque", rf"(?<![A-Za-z0-9+/_-])(?!{PREFIXES}|eyJ)"
                       r"(?=[A-Za-z+/_-]{0,40}[0-9])(?=[^A-Z\s]{0,40}[A-Z])(?=[^a-z\s]{0,40}[a-z])"
                       r"[A-Za-z0-9+/_-]{24,}", 0, 1))
SPAN = "array<struct<start:long,rank:int,end:long,kind:string,value:string>>"


def matches(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of the leftmost non-overlapping matches whose ``group`` has at least
    ``least`` characters, in code points, end exclusive.  The group is the span's value."""

    def place(whole: Column) -> Column:
        measured = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), measured.alias("measured"))

        def step(done: Column, x: Column) -> Column:
            start = done["at"] + F.length(x["gap"])
            end = start + F.length(x["whole"])
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                            F.lit(kind).alias("kind"), x["measured"].alias("value"))
            good = F.length(x["measured"]) >= least
            return F.struct(F.coalesce(end, start).alias("at"),
                            F.when(good, F.concat(done["spans"], F.array(span).cast(SPAN))).otherwise(done["spans"]).alias("spans"))

        first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans"))
        return F.aggregate(pairs, first, step, lambda done: done["spans"])

    found = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def value_key(span: Column) -> Column:
    """The same for a value in an assignment and on its own, where a sentence may end with it."""
    return F.xxhash64(F.rtrim(span["value"], F.lit(".")))


def text_marks(text: Column, marks: int = 4, hashes: int = 2, shingle_words: int = 3) -> Column:
    """``marks`` numbers, each made of ``hashes`` min-hashes of the text's word shingles.
    Equal texts have all of them in common, near copies most likely one or more, and texts
    written apart none."""
    words = F.array_remove(F.split(F.lower(text), SPACE), "")
    shingles = bound(words, lambda w: F.when(F.size(w) >= shingle_words, window_hashes(w, shingle_words)).otherwise(
        F.array(F.xxhash64(w))))
    least = lambda s, seed: F.array_min(F.transform(s, lambda x: F.xxhash64(x, F.lit(seed))))
    return bound(shingles, lambda s: F.array(*[
        F.xxhash64(F.lit(m), *[least(s, m * hashes + k) for k in range(hashes)]) for m in range(marks)]))


def copied_values(uses: DataFrame, max_owners: int, max_repositories: int) -> DataFrame:
    """(value): the values that more than ``max_owners`` owners and ``max_repositories``
    repositories use in texts of their own.

    ``uses`` has (value, owner, repository, marks).  Of the marks of a text, the one that
    most texts with the value share names its group of near copies; a group counts for one
    of its owners."""
    owners = uses.select("value", "owner").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    spread = stored(uses.join(owners.where(F.col("n") > max_owners), "value", "left_semi").distinct(), "spread-secrets")
    marked = spread.withColumn("mark", F.explode("marks"))
    sizes = marked.groupBy("value", "mark").agg(F.count(F.lit(1)).alias("n"))
    grouped = marked.join(sizes, ["value", "mark"]).groupBy("value", "owner", "repository", "marks").agg(
        F.max(F.struct("n", "mark"))["mark"].alias("near"))
    one = F.min(F.struct(F.xxhash64("near", "owner", "repository"), "owner", "repository")).alias("one")
    return grouped.groupBy("value", "near").agg(one).groupBy("value").agg(
        F.count_distinct("one.owner").alias("owners"), F.count_distinct("one.repository").alias("repositories")).where(
        (F.col("owners") > max_owners) & (F.col("repositories") > max_repositories)).select("value")


def candidates(docs: DataFrame, owner_cols: tuple[str, ...], repository_cols: tuple[str, ...], *extra: Column) -> DataFrame:
    """Every row's spans, without a verdict: (doc_id, row_key, owner, repository, certain,
    possible, marks) and the ``extra`` columns.  Possible secrets under a certain one stay
    in ``covered``, as their values still count for their owner."""
    text = F.col("text")
    kinds = [(rank, *k) for rank, k in enumerate(CERTAIN + POSSIBLE)]
    search = lambda some: F.flatten(F.array(*[matches(text, *k) for k in some]))
    key = lambda cols: F.xxhash64(*[F.col(c) for c in cols])
    names = [f"extra{n}" for n in range(len(extra))]
    overlaps = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    covered = lambda p: F.exists("certain", lambda c: overlaps(p, c))
    return docs.select(
        F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"), key(owner_cols).alias("owner"),
        key(repository_cols).alias("repository"), row_key(), *[e.alias(n) for e, n in zip(extra, names)]).select(
        "doc_id", "row_key", "owner", "repository", F.sort_array(search(kinds[:len(CERTAIN)])).alias("certain"),
        search(kinds[len(CERTAIN):]).alias("found"), "text", *names).select(
        "doc_id", "row_key", "owner", "repository", "certain", F.filter("found", lambda p: ~covered(p)).alias("possible"),
        F.filter("found", covered).alias("covered"),
        F.when(F.size("certain") + F.size("found") > 0, text_marks(text)).alias("marks"), *names)


def copied_by_row(spans: DataFrame, max_owners: int, max_repositories: int) -> DataFrame:
    """(row_key, copied): the widely copied values that a row of ``candidates`` has."""
    uses = spans.where(F.col("marks").isNotNull()).select("row_key", "owner", "repository", "marks", F.explode(
        F.array_distinct(F.transform(F.concat("certain", "possible", "covered"), value_key))).alias("value"))
    examples = copied_values(uses.drop("row_key"), max_owners, max_repositories)
    return uses.join(examples, "value", "left_semi").groupBy("row_key").agg(F.collect_set("value").alias("copied"))


def reported(copied: Column | None = None) -> Column:
    """A row's secrets in order of place: all certain ones, and the possible ones that are not ``copied``."""
    live = F.array().cast(SPAN) if copied is None else F.filter("possible", lambda p: ~F.array_contains(copied, value_key(p)))
    return F.array_sort(F.array_distinct(F.concat("certain", live)))


def find_secrets(docs: DataFrame, owner_cols: tuple[str, ...] = ("source",),
                 repository_cols: tuple[str, ...] = ("source", "lang"), max_owners: int = 9,
                 max_repositories: int = 9) -> DataFrame:
    """(doc_id, found, row_key, copied) for every row of ``docs``: its secrets in order of place.

    ``found`` is an array of (start, rank, end, kind, value); rank orders kinds that
    start together.  Possible secrets are reported unless a certain secret covers them or
    more than ``max_owners`` owners and ``max_repositories`` repositories use their value
    in texts of their own, be it in spans of other kinds or covered ones.  ``copied`` has the
    ``value_key`` of each such value in the row.  A null text counts as empty and a null owner as an owner of its own.
    Repeated rows are reported alike; an empty table gives an empty result."""
    spans = stored(candidates(docs, owner_cols, repository_cols), "secret-candidates")
    return spans.join(copied_by_row(spans, max_owners, max_repositories), "row_key", "left").withColumn(
        "copied", F.coalesce("copied", F.array().cast("array<long>"))).select(
        "doc_id", reported(F.col("copied")).alias("found"), "row_key", "copied")


def secret_report(docs: DataFrame, **settings) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans, verdicts) for every row of ``docs``.

    ``spans`` lists all secrets as kind:start:end, ``base_sha256`` is the SHA-256 of
    that list for the three kinds that are always reported.  ``verdicts`` tells of each
    span in turn whether its value is ``live`` or ``copied``."""
    names = [k[0] for k in CERTAIN]
    certain = F.filter("found", lambda s: s["rank"] < len(names))
    count = lambda name: F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return find_secrets(docs, **settings).select(
        "doc_id", *map(count, names), F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        F.array_join(F.transform("found", lambda s: F.when(F.array_contains("copied", value_key(s)), "copied").otherwise("live")),
                     ",").alias("verdicts"))


def masked(text: Column, found: Column, mask: str) -> Column:
    """``text`` with each span of ``found`` replaced by ``mask``; overlapping spans get one."""
    done = F.aggregate(found, F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts")),
                       lambda d, s: F.when(s["end"] <= d["at"], d).otherwise(F.struct(
                           s["end"].alias("at"), F.concat(d["parts"], F.array(
                               F.substring(text, (d["at"] + 1).cast("int"), F.greatest(s["start"] - d["at"], F.lit(0)).cast("int")),
                               F.when(s["start"] >= d["at"], F.lit(mask)).otherwise(F.lit("")))).alias("parts"))))
    return bound(done, lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(
        text, (d["at"] + 1).cast("int"), F.length(text))))


def redact(docs: DataFrame, mask: str = "[SECRET]", owner_cols: tuple[str, ...] = ("source",),
           repository_cols: tuple[str, ...] = ("source", "lang"), max_owners: int = 9, max_repositories: int = 9) -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``; rows without one are unchanged.

    Only rows with a possible secret wait for the count of its owners over the corpus, and
    only they are joined with it.  The others, nearly all, are masked where they are read.
    Null texts stay null and repeated rows are masked alike; an empty table stays empty."""
    rows = stored(candidates(docs, owner_cols, repository_cols, F.struct(*docs.columns)).withColumnRenamed("extra0", "row"),
                  "secret-candidates")
    copied = stored(copied_by_row(rows, max_owners, max_repositories), "copied-secrets")
    in_doubt = F.size("possible") > 0
    doubtful = rows.where(in_doubt).join(copied, "row_key", "left").select("row", reported(
        F.coalesce("copied", F.array().cast("array<long>"))).alias("found"))
    both = rows.where(~in_doubt).select("row", reported().alias("found")).union(doubtful)
    text = F.when(F.size("found") == 0, F.col("row.text")).otherwise(masked(F.col("row.text"), F.col("found"), mask))
    return with_text(both.select("row", text.alias("new_text")), docs)
