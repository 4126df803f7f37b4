"""The corpus operators applied to the tables of a dataset folder.

Each function takes (spark, data_dir) and returns one row per document, page or piece,
computed over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from newslens.llm.common import id_remainder
from newslens.llm.decontaminate import contaminated
from newslens.llm.divergence import source_divergence
from newslens.llm.line_rules import clean_documents
from newslens.llm.packing import pack
from newslens.llm.page_text import extract_text
from newslens.llm.pieces import decode_pieces, encode_pieces
from newslens.llm.quality_score import quality_scores
from newslens.llm.secret_scan import secret_report
from newslens.llm.sharding import balanced_shards
from newslens.llm.simhash import near_duplicates
from newslens.llm.toxicity import toxicity_scores
from newslens.llm.warc import archive_pages
from newslens.sources.tables import table_path

# A score from which a document counts as label 1.
DECISION = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def decided(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity: (doc_id, held_out, score, predicted).  A third of the
    labels is held out from training."""
    held_out = id_remainder("doc_id", 3) == 1
    return decided(toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), ~held_out), held_out)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and component of near copies."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's WARC record, written, normalised and read back."""
    return archive_pages(table(spark, data_dir, "pages"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text: (page_id, url, text, n_chars)."""
    return extract_text(table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality: (doc_id, held_out, score, predicted).  A quarter of the
    labels is held out from training."""
    held_out = id_remainder("doc_id", 4) == 2
    return decided(quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), ~held_out), held_out)


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts of words, symbols and repeats, and whether it is kept."""
    return clean_documents(table(spark, data_dir, "documents")).drop("clean_text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets as spans of its text.  A source counts as an owner, its
    texts in one language as a repository."""
    return secret_report(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal bytes.  Shards are cut anew when their
    number changes, so ``grown_shard`` is null."""
    return balanced_shards(table(spark, data_dir, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of at most 2048."""
    return pack(table(spark, data_dir, "documents"), tokenizer_file(), capacity=2048)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, and which: (doc_id, item_id, coverage, n_tiles)."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words are from those of every other, and the terms it overuses:
    (lang, source, part, item, value, rank)."""
    return source_divergence(table(spark, data_dir, "documents"), min_docs=30, prior=5, top_terms=50)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text they decode to, as digests:
    (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = decode_pieces(encode_pieces(table(spark, data_dir, "documents"), model), model)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
