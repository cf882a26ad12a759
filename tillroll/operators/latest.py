"""Latest row per key, ties broken by the highest value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """One row per key: the ``value`` at the latest ``time``; among rows sharing
    that time, the highest ``value``.

    ``max(struct(time, value))`` is commutative and idempotent, so the result
    does not depend on how input is split or ordered and re-applying it to
    its own output changes nothing - the property incremental merges rely on.
    """
    return (df.groupBy(key).agg(F.max(F.struct(time, value)).alias("_w"))
            .select(key, F.col(f"_w.{value}").alias(value), F.col(f"_w.{time}").alias(time)))
