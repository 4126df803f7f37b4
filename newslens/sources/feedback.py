"""The feedback table: one wide 48-hour popularity series per article and file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.config import PLATFORMS, SLICES, TRACKED_TOPICS
from newslens.sources.common import csv_reader, path_exists, require_columns, whole_number


def read_feedback(spark: SparkSession, path: str, n_slices: int = SLICES, **csv_options) -> DataFrame:
    """Read feedback series: a Parquet table holding the union of the
    platform-topic files, or one wide '<Platform>_<Topic>.csv' file.

    Columns: IDLink, source_file (file name without extension) and TS1 ... TS144.
    CSV IDs and slices are read as text and cast as whole numbers.
    """
    if path.rstrip("/").lower().endswith(".csv"):
        return _wide_csv(csv_reader(spark, **csv_options).csv(path), n_slices)
    df = spark.read.parquet(path)
    require_columns(df, ("IDLink", "source_file"), "feedback table")
    return df


def _wide_csv(df: DataFrame, n_slices: int) -> DataFrame:
    require_columns(df, ["IDLink"], "feedback file")
    present = [f"TS{k}" for k in range(1, n_slices + 1) if f"TS{k}" in df.columns]
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.[^.]*$", "")
    return df.select(whole_number("IDLink", "IDLink").alias("IDLink"), name.alias("source_file"),
                     *[whole_number(s, s).alias(s) for s in present])


def feedback_file_names(platforms=PLATFORMS, topics=TRACKED_TOPICS) -> list[str]:
    """'<Platform>_<Topic>' names of the feedback files, topic capitalised."""
    return [f"{p}_{t[:1].upper()}{t[1:]}" for p in platforms for t in topics]


def read_feedback_files(spark: SparkSession, base: str, platforms=PLATFORMS,
                        topics=TRACKED_TOPICS, n_slices: int = SLICES,
                        extension: str = ".csv", **csv_options) -> DataFrame:
    """Read the wide '<Platform>_<Topic>.csv' files, each by its own header, so that
    their columns may stand in any order.

    Each row is tagged with ``source_file`` from the name of the file it came
    from.  A missing file is an error, not a silent gap.  IDs and slices are read
    as text and cast as whole numbers; a fractional value fails the job.
    """
    names = feedback_file_names(platforms, topics)
    paths = [f"{base.rstrip('/')}/{n}{extension}" for n in names]
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError("feedback files not found: " + ", ".join(missing))
    files = [csv_reader(spark, **csv_options).csv(p) for p in paths]
    if len({tuple(f.columns) for f in files}) == 1:  # one scan will do
        return _wide_csv(csv_reader(spark, **csv_options).csv(paths), n_slices)
    return reduce(DataFrame.unionByName, [_wide_csv(f, n_slices) for f in files])
