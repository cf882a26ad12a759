"""Weighted sums where the weight comes from the first matching rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_rate(rules: Sequence[tuple[Column, object]], default) -> Column:
    """CASE WHEN p1 THEN r1 WHEN p2 THEN r2 ... ELSE default END."""
    expr = None
    for predicate, rate in rules:
        expr = F.when(predicate, F.lit(rate)) if expr is None else expr.when(predicate, F.lit(rate))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def rule_weighted_sum(df: DataFrame, keys: Sequence[str], amount: str,
                      rules: Sequence[tuple[Column, object]], default, alias: str) -> DataFrame:
    """``SUM(amount * rate)`` per key; NULL amounts earn nothing, all-NULL gives NULL."""
    return df.groupBy(*keys).agg(F.sum(F.col(amount) * rule_rate(rules, default)).alias(alias))
