"""Share of rows per key that carry no failure marker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.rounding import round_ratio


def success_rate(df: DataFrame, keys: Sequence[str], failure: str, alias: str,
                 places: int = 2) -> DataFrame:
    """``(1 - failures / rows) * 100`` per key, rounded half away from zero.

    Also returns the row count ``_rows`` and failure count ``_failures``.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"),
                                   F.count(failure).alias("_failures"))
    pct = round_ratio((F.col("_rows") - F.col("_failures")) * F.lit(100), F.col("_rows"), places)
    return counts.withColumn(alias, pct)
