"""Fixed-length periods counted from an origin date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.timeparts import period_start


def period_counts(df: DataFrame, day: str, origin: str, days: int = 7, out: str = "week_start",
                  count_alias: str = "count", distinct: str | None = None) -> DataFrame:
    """Rows (or distinct ``distinct`` values) per period; days before the origin are dropped."""
    bucketed = (df.where(F.to_date(F.col(day)) >= F.lit(origin).cast("date"))
                .withColumn(out, period_start(day, origin, days)))
    measure = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    return bucketed.groupBy(out).agg(measure.alias(count_alias))


def date_spine(df: DataFrame, day: str, origin: str, days: int = 7, out: str = "week_start") -> DataFrame:
    """Every period start from ``origin`` through the period holding the latest ``day``.

    The spine is generated from a one-row aggregate (the latest day), so it
    needs no recursion and no driver round trip.  When every day precedes the
    origin, the spine is just the origin.
    """
    origin_col = F.lit(origin).cast("date")
    latest = df.agg(F.max(F.to_date(F.col(day))).alias("_latest"))
    last = F.greatest(origin_col, F.coalesce(period_start(F.col("_latest"), origin, days), origin_col))
    steps = F.floor(F.datediff(last, origin_col) / F.lit(days)).cast("int")
    return (latest.select(F.explode(F.sequence(F.lit(0), steps)).alias("_k"))
            .select(F.date_add(origin_col, F.col("_k") * F.lit(days)).alias(out)))
