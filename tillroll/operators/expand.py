"""Regenerate repeated rows from a count without building unbounded arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 4096


def repeat_rows(df: DataFrame, count_col: str, chunk: int = CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times (0 or NULL gives none); ``count_col`` is dropped.

    A count is first split into chunks of at most ``chunk`` copies, and the
    chunk rows are redistributed before the copies are generated, so one
    row with a huge count becomes many bounded tasks instead of one array of
    that size in one task.
    """
    n = F.coalesce(F.col(count_col).cast("bigint"), F.lit(0))
    chunks = F.sequence(F.lit(0).cast("bigint"), F.ceil(n / F.lit(chunk)).cast("bigint") - F.lit(1))
    with_chunks = (df.where(n > 0)
                   .withColumn("_chunk", F.explode(chunks))
                   .withColumn("_copies", F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * F.lit(chunk))))
    spread = with_chunks.repartition(F.xxhash64(*[c for c in with_chunks.columns if c != "_copies"]))
    return (spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .drop("_chunk", "_copies", "_copy", count_col))
