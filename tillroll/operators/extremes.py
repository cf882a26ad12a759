"""Group extremes without windows over whole groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence, columns: Sequence[str]) -> DataFrame:
    """Exactly one row per key: the one with the smallest ``order`` tuple.

    ``order`` holds Columns compared left to right (put a tiebreak last).
    Implemented as ``min_by`` so that partial aggregation reduces every key,
    however hot, to one row per task before the shuffle.
    """
    picked = F.min_by(F.struct(*columns), F.struct(*order)).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in columns])


def extreme_rows(df: DataFrame, value: str, keys: Sequence[str] = (), which: str = "max") -> DataFrame:
    """All rows whose ``value`` equals the largest (or smallest, or either) per key.

    Ties are kept.  With no keys the extreme is an uncorrelated scalar
    subquery; with keys it is a grouped aggregate joined back on
    (keys, value) - an equi-join, never a nested loop.  NULL values never
    qualify.
    """
    aggs = {"max": [F.max(value)], "min": [F.min(value)], "both": [F.max(value), F.min(value)]}[which]
    if not keys:
        bounds = df.agg(*[a.alias(f"_b{i}") for i, a in enumerate(aggs)])
        cond = None
        for i in range(len(aggs)):
            term = F.col(value) == bounds.select(f"_b{i}").scalar()
            cond = term if cond is None else (cond | term)
        return df.where(cond)
    extremes = None
    for agg in aggs:
        part = df.groupBy(*keys).agg(agg.alias(value))
        extremes = part if extremes is None else extremes.union(part)
    if len(aggs) > 1:
        extremes = extremes.distinct()
    return df.join(extremes.where(F.col(value).isNotNull()), [*keys, value], "left_semi")
