"""Running totals over a whole table, without a task that sees all of it."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir


def totals_before(rows: DataFrame, order: Sequence[Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of the whole number ``amount`` over all rows that sort before this one.

    Rows are dealt out by ranges of ``order`` and kept that way by a
    checkpoint.  Each range is summed by itself and starts from the total of
    the ranges before it; only those totals, one number per range, pass through
    the session.  Rows that ``order`` can't tell apart stand in any order, and
    in one range, so order by something that sets many equal rows apart.
    """
    checkpoint_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).withColumns({"_range": F.spark_partition_id(), "_amount": amount}).checkpoint()
    totals = sorted(ranged.groupBy("_range").agg(F.sum("_amount")).collect())
    starts = itertools.accumulate((total or 0 for _, total in totals), initial=0)
    offsets = rows.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(totals, starts)],
                                                "_range int, _start long")
    earlier = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_within", F.coalesce(F.sum("_amount").over(earlier), F.lit(0)))
    return within.join(offsets, "_range").withColumn(name, F.col("_start") + F.col("_within")) \
        .drop("_range", "_amount", "_start", "_within")
