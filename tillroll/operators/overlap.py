"""How many intervals hold at the same moment, per fixed-length slot of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_slots(intervals: DataFrame, start: str, end: str, slot: int) -> DataFrame:
    """Cut intervals [start, end) of whole numbers at multiples of ``slot``: one row per piece.

    Adds ``slot_start``, and narrows ``start`` and ``end`` to the piece.
    Intervals without a length drop out.
    """
    def floored(value: Column) -> Column:
        return value - F.pmod(value, F.lit(slot))

    lasting = intervals.where(F.col(start) < F.col(end))
    cut = lasting.withColumn("slot_start", F.explode(F.sequence(floored(F.col(start)), floored(F.col(end) - 1), F.lit(slot).cast("long"))))
    return cut.withColumns({start: F.greatest(start, "slot_start"), end: F.least(F.col(end), F.col("slot_start") + slot)})


def peak_overlap(pieces: DataFrame, start: str, end: str, keys: Sequence[str], block: int) -> DataFrame:
    """``peak`` per ``keys``: the most pieces [start, end) that hold at one and the same moment.

    A sweep over interval ends: each moment adds the pieces that start and
    takes away those that end there.  The sum runs within blocks of ``block``
    time units, which start from the total of the blocks before them, so no
    task sweeps more than one block of one key.
    """
    moments = pieces.select(*keys, F.explode(F.array(
        F.struct(F.col(start).alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col(end).alias("moment"), F.lit(-1).alias("change")))).alias("_e")).select(*keys, "_e.*")
    moments = moments.groupBy(*keys, "moment").agg(F.sum("change").alias("change")) \
        .withColumn("_block", F.col("moment") - F.pmod("moment", F.lit(block)))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys, "_block").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    blocks = moments.withColumn("_within", F.sum("change").over(upto)).groupBy(*keys, "_block").agg(
        F.sum("change").alias("_total"), F.max("_within").alias("_most"))
    before = F.coalesce(F.sum("_total").over(earlier), F.lit(0))
    return blocks.withColumn("_peak", before + F.col("_most")).groupBy(*keys).agg(F.max("_peak").alias("peak"))
