"""Ordinary least squares of y on x as an aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """n, slope, intercept and r2 per key (one row overall without keys).

    Uses Spark's numerically stable ``regr_*`` aggregates; slope, intercept
    and r2 are NULL when fewer than two points exist or every x is equal.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.regr_slope(ys, xs).alias("slope"),
            F.regr_intercept(ys, xs).alias("intercept"), F.regr_r2(ys, xs).alias("r2")]
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return pairs.groupBy(*keys).agg(*aggs) if keys else pairs.agg(*aggs)
