"""SQL ``RANK()`` within a partition that stays balanced when one key is hot.

``rank = 1 + number of rows in the partition with a smaller order value``;
equal values share a rank, gaps follow ties, and NULLs come last.

``block`` coarsens the order value without ever decreasing as it grows, such
as the day of a timestamp.  ``RANK()`` runs over one block of one key, and the
key's rows in earlier blocks are added from a small table of counts.  Rows
without an order value all share one rank, which is counted and never sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _joined(rows: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = counts.select(*[F.col(k).alias(f"_rk_k_{k}") for k in keys], "_rk_before")
    same = [F.col(k).eqNullSafe(F.col(f"_rk_k_{k}")) for k in keys]
    return rows.join(renamed, same, "left").drop(*[f"_rk_k_{k}" for k in keys])


def rank_within(df: DataFrame, partition: Sequence[str], order: str, rank_col: str,
                block: Callable[[Column], Column] = lambda value: value) -> DataFrame:
    """Add ``rank_col`` (INT) ranking ``order`` ascending within ``partition``."""
    keys = list(partition)
    timed = df.where(F.col(order).isNotNull()).withColumn("_rk_block", block(F.col(order)))
    counts = timed.groupBy(*keys, "_rk_block").agg(F.count(F.lit(1)).alias("_rk_n"))
    earlier = Window.partitionBy(*keys).orderBy("_rk_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_rk_before", F.sum("_rk_n").over(earlier))
    within = F.rank().over(Window.partitionBy(*keys, "_rk_block").orderBy(order))
    ranked = _joined(timed.withColumn("_rk", within), offsets, [*keys, "_rk_block"]).drop("_rk_block")
    totals = counts.groupBy(*keys).agg(F.sum("_rk_n").alias("_rk_before"))
    last = _joined(df.where(F.col(order).isNull()).withColumn("_rk", F.lit(1)), totals, keys)
    rank = F.col("_rk") + F.coalesce("_rk_before", F.lit(0))
    return ranked.unionByName(last).withColumn(rank_col, rank.cast("int")).drop("_rk", "_rk_before")
