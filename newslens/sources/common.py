"""Helpers shared by the readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def whole_number(text, name: str) -> Column:
    """Cast a text field to bigint, accepting forms such as '42', ' 42 ' or '1e+05'.

    A value that is not a number, or has a fractional part, fails the job rather
    than being rounded or silently nulled.  Null and empty stay null.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    d = t.try_cast("decimal(38,10)")
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("bigint"))
        .when(d.isNull(), F.raise_error(F.concat(F.lit(f"{name}: not a number: "), t)).cast("bigint"))
        .when(d != F.floor(d), F.raise_error(F.concat(F.lit(f"{name}: not a whole number: "), t))
              .cast("bigint"))
        .otherwise(d.cast("bigint"))
    )


def require_columns(df: DataFrame, required, what: str) -> None:
    """Fail with a clear message when a required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def csv_reader(spark: SparkSession, **options):
    """A CSV reader with a header, every column as text, doubled quotes as escapes.

    ``multiLine`` stays off unless asked for, so large files still split across tasks.
    """
    opts = {"header": "true", "inferSchema": "false", "escape": '"', "mode": "PERMISSIVE"}
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.options(**opts)
