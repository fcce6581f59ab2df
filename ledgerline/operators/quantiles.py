"""Exact medians and quantiles per group without gathering a group in one task.

Spark's ``median`` keeps, per group, a map of every distinct value in the
memory of one task; a group holding a large share of all rows would not fit.
Here the median is found by rank instead:

1. count each (group, value) pair, a shuffle on both columns, so a hot group
   is spread over many tasks;
2. range-partition the pairs by (group, value) and number them within each
   (group, task) slice: a slice is never larger than one task's share; the
   numbered pairs are checkpointed, so every later step sees one assignment;
3. turn the per-slice totals (one row per group and task) into offsets with a
   window over the group's slices, giving every pair its global rank range;
4. pick the values at the wanted ranks with a decomposable ``min``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def ranked_values(df: DataFrame, keys: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """(``keys``, ``value``, ``upto``, ``total``): rows of the group up to and including each distinct non-null value."""
    keys = list(keys)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n")))
    ranged = counted.repartitionByRange(n_parts, *keys, value).withColumn("__slice", F.spark_partition_id())
    in_slice = Window.partitionBy(*keys, "__slice").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    # The slice numbers come from the range partitioning, whose bounds are sampled
    # each time it runs; both uses below must see one and the same assignment, so
    # the numbered pairs are checkpointed once to the shared checkpoint folder.
    checkpoint_root(spark)
    ranged = ranged.withColumn("__upto", F.sum("__n").over(in_slice)).checkpoint()
    slices = ranged.groupBy(*keys, "__slice").agg(F.sum("__n").alias("__slice_n"))
    before = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("__offset", F.coalesce(F.sum("__slice_n").over(before), F.lit(0))).withColumn(
        "total", F.sum("__slice_n").over(Window.partitionBy(*keys)))
    return ranged.join(slices, [*keys, "__slice"]).select(*keys, value, (F.col("__offset") + F.col("__upto")).alias("upto"), "total")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median",
                 partitions: int | None = None) -> DataFrame:
    """Per group of ``keys``, the median of non-null ``value`` (mean of the two middle values).

    Groups whose values are all null are absent from the result.
    """
    ranked = ranked_values(df, keys, value, partitions)
    # 0-based middle ranks: (total - 1) div 2 and total div 2; a value covers ranks below ``upto``.
    low = F.floor((F.col("total") - 1) / 2)
    high = F.floor(F.col("total") / 2)
    picked = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("upto") > low, F.col(value))).alias("__lo"),
        F.min(F.when(F.col("upto") > high, F.col(value))).alias("__hi"),
    )
    return picked.select(*keys, ((F.col("__lo").cast("double") + F.col("__hi").cast("double")) / 2).alias(out))


def quantile_edges(df: DataFrame, keys: Sequence[str], value: str, parts: int, out: str = "edges") -> DataFrame:
    """Per group, the distinct values that cut it into ``parts`` equal shares, in order.

    Edge k is the smallest value that at least k / ``parts`` of the rows do not exceed.
    """
    reached = [F.min(F.when(F.col("upto") * parts >= F.col("total") * k, F.col(value))) for k in range(1, parts)]
    return ranked_values(df, keys, value).groupBy(*keys).agg(F.array_distinct(F.array(*reached)).alias(out))
