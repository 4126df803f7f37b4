"""Exact global positions without a single-task window.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sorts each group in
one task, which fails when one group holds a large share of the rows.  Here the
rows are range-partitioned on (group, order) so every task sorts a slice, each
task's rows of a group are counted, and a running sum over those few counts
gives each slice its starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.session import checkpoint_root


def global_positions(df: DataFrame, group_cols, order_cols, n_partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1-based, within the group, by ``order_cols``) and
    ``group_size``.  ``order_cols`` (Columns or names) should make the order total.
    The sorted, numbered rows are checkpointed to the shared checkpoint folder so
    the numbering is fixed and survives lost executors."""
    spark = df.sparkSession
    checkpoint_root(spark)
    group_cols = list(group_cols)
    if n_partitions is None:
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = df.repartitionByRange(n_partitions, *keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    stats = tagged.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_id").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.select(
        *group_cols, "_part", "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*group_cols)).alias("group_size"))
    s = stats.alias("s")
    t = tagged.alias("t")
    cond = F.col("t._part") == F.col("s._part")
    for c in group_cols:
        cond = cond & F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    out_cols = [F.col(f"t.{c}") for c in df.columns]
    return t.join(s, cond).select(
        *out_cols,
        (F.col("s._offset") + F.col("t._id") - F.col("s._first") + 1).cast("bigint").alias("position"),
        F.col("s.group_size").cast("bigint").alias("group_size"))
