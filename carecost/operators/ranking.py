"""Global row ranks without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task. Here the rows
are range-partitioned, sorted and checkpointed, so that the counts and the ranks come from the
same partitions; each partition's row count gives a prefix sum
(a table with one row per partition), and a row's rank is its partition's offset plus its
position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecost.session import checkpoint_dir


def global_rank(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """Add a 0-based rank column in ascending ``order`` (ties in an arbitrary order).

    Ranks are consecutive integers from 0. ``order`` should make rows unique for the rank to
    be reproducible.
    """
    cols = list(order)
    checkpoint_dir(df.sparkSession)
    ordered = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_id", F.monotonically_increasing_id())).checkpoint()
    blocks = ordered.groupBy("_pid").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    prefix = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_pid", "_first",
                            F.coalesce(F.sum("_cnt").over(prefix), F.lit(0)).alias("_start"))
    ranked = ordered.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(name, F.col("_start") + F.col("_id") - F.col("_first")).drop(
        "_pid", "_id", "_first", "_start")


def value_positions(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """One row per distinct non-null ``value`` of each group with its place in ascending order.

    ``_n`` is the number of rows with that value, ``_before`` the rows of the group with a
    smaller one, ``_total`` the group's rows. Rows are counted per value first, inside the map
    tasks, so a common value is one row afterwards. The counts are range-partitioned by (group,
    value) and checkpointed; running totals need only the counts of one partition at a time.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(c) for c in group]
    counts = (df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
                .repartitionByRange(*keys, F.col(value)).withColumn("_pid", F.spark_partition_id())).checkpoint()
    blocks = counts.groupBy(*group, "_pid").agg(F.sum("_n").alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*group, "_pid", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
                            F.sum("_rows").over(Window.partitionBy(*group)).alias("_total"))
    smaller = Window.partitionBy(*group, "_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    within = counts.withColumn("_inside", F.coalesce(F.sum("_n").over(smaller), F.lit(0)))
    return within.join(offsets, [*group, "_pid"]).select(
        *group, value, "_n", (F.col("_start") + F.col("_inside")).alias("_before"), "_total")


def group_ranks(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Add SQL-style ``rank`` (1-based, ties share the lowest rank), ``percent_rank`` and
    ``group_size`` of ``value`` within each group."""
    places = value_positions(df, group, value)
    percent = F.when(F.col("_total") > 1, F.col("_before") / (F.col("_total") - 1)).otherwise(F.lit(0.0))
    return df.join(places, [*group, value]).select(
        *df.columns, (F.col("_before") + 1).cast("int").alias("rank"), percent.alias("percent_rank"),
        F.col("_total").alias("group_size"))
