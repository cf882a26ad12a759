"""Enrich rows from a lookup that holds one row per distinct variant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_by_variant(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], changed: Column) -> DataFrame:
    """Left-join ``lookup`` (keyed by ``keys``, NULL matching NULL) onto ``rows``.

    ``changed`` marks the rows that can match.  Only they are joined; the
    others, often one hot variant, get NULL lookup columns and never enter a
    shuffle.  Tasks keep their part of the lookup in memory and stream the
    rows past it, so rows are never sorted; Spark splits common variants as
    skewed partitions.
    """
    renamed = lookup.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                            *[c for c in lookup.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    matched = rows.where(changed).join(renamed.hint("shuffle_hash"), cond, "left").drop(*[f"_k_{k}" for k in keys])
    unmatched = rows.where(~changed)
    for c in lookup.columns:
        if c not in keys:
            unmatched = unmatched.withColumn(c, F.lit(None).cast(lookup.schema[c].dataType))
    return matched.unionByName(unmatched)
