"""Things found together in baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_baskets(rows: DataFrame, keys: Sequence[str], item: str) -> DataFrame:
    """The baskets of ``keys`` as ascending sets of items, ``items``, and how many keys have each, ``baskets``."""
    return rows.groupBy(*keys).agg(F.array_sort(F.collect_set(item)).alias("items")) \
        .groupBy("items").agg(F.count(F.lit(1)).alias("baskets"))


def item_counts(baskets: DataFrame) -> DataFrame:
    """``baskets`` that hold each ``item``."""
    return baskets.select(F.explode("items").alias("item"), "baskets").groupBy("item").agg(F.sum("baskets").alias("baskets"))


def pair_counts(baskets: DataFrame) -> DataFrame:
    """``baskets`` that hold both items of each pair ``a`` < ``b``.

    Pairs are formed once per distinct basket, weighted by how often it
    occurs, and summed before they are shuffled.
    """
    following = F.expr("transform(items, (x, i) -> struct(x AS a, slice(items, i + 2, size(items)) AS others))")
    pairs = baskets.select(F.explode(following).alias("_p"), "baskets").select("_p.a", F.explode("_p.others").alias("b"), "baskets")
    return pairs.groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))
