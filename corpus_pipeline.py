"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what the next one works on.  All
but the last return documents with their columns.  The result of a stage is written
before the next begins, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.llm.decontaminate import drop_contaminated
from newslens.llm.line_rules import keep_clean_documents
from newslens.llm.packing import pack
from newslens.llm.queries import table, tokenizer_file
from newslens.llm.secret_scan import redact
from newslens.llm.simhash import drop_near_duplicates
from newslens.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove bad lines, and documents that lose too much or repeat themselves."""
    return keep_clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def secret_scans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return redact(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack(docs, tokenizer_file(), capacity=2048)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
