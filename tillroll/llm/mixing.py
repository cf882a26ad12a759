"""Mixing sources of documents to target weights.

A source that should give more words than it has is taken whole as often as it
fits, and what is then still missing is a budget for one more, partial round.
Each document has a fixed point, a hash of its key, and a budget takes the
documents with the lowest points; so a smaller budget always takes a part of
what a larger one takes.  The threshold is found from histograms of words by
source and range of points.  Only the range in which the budget runs out is
counted again in finer steps, so nothing is ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import written

#: Points are whole numbers of so many bits, and each histogram splits a range by so many of them.
POINT_BITS, STEP_BITS = 60, 12


def word_count(text: Column) -> Column:
    """Words of a text, being what ASCII white space separates; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_targets(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Add ``target`` to sources with a ``source_size`` and a ``weight``.

    The words of all sources are shared out by weight.  No source gets more
    than ``most_repeats`` times its size; what that leaves over is shared by
    the others, again by weight, until no source is above.
    """
    most = F.col("source_size") * most_repeats
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    share, full_before = (total or 0) / (weights or 1), 0
    while True:
        full = most <= F.col("weight") * F.lit(float(share))
        number, words, weights = sources.agg(F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if number == full_before or not weights:
            break
        share, full_before = (total - words) / weights, number
    return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(float(share))))


def thresholds(points: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where each source's budget runs out.

    ``points`` has ``source``, ``size`` and ``point``, and ``budgets`` the
    ``budget`` of each source, less than its size.  Returns by ``source`` the
    ``threshold``: all points below it are taken, and ``left`` of the
    ``at_threshold`` words that lie on it.
    """
    found = None
    for shift in range(POINT_BITS - STEP_BITS, -1, -STEP_BITS):
        histogram = points.groupBy("source", F.shiftright("point", shift).alias("range")).agg(
            F.sum("size").alias("words"), F.min("point").alias("low"), F.max("point").alias("high"))
        earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        counted = histogram.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).withColumnRenamed("source", "_source")
        boundary = written(
            counted.join(budgets, F.col("_source").eqNullSafe(F.col("source")))
            .filter((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("words")))
            .select("source", "range", "words", "low", "high", (F.col("budget") - F.col("before")).alias("budget")), "boundary-ranges")
        one = boundary.filter("low = high").select("source", F.col("low").alias("threshold"), F.col("budget").alias("left"),
                                                   F.col("words").alias("at_threshold"))
        found = one if found is None else found.union(one)
        budgets = boundary.filter("low < high").select("source", "budget")
        if budgets.isEmpty():
            break
        inside = boundary.filter("low < high").select(F.col("source").alias("_source"), "low", "high")
        points = written(points.join(inside, F.col("source").eqNullSafe(F.col("_source")) & F.col("point").between(F.col("low"), F.col("high")))
                         .select("source", "size", "point"), "boundary-points")
    return found


def mixed(docs: DataFrame, weights: DataFrame, most_repeats: int = 3, key: Sequence[str] = ("doc_id",),
          source_column: str = "source", size_column: str = "size") -> DataFrame:
    """How many words of each document the mix takes.

    ``weights`` holds ``source`` and ``weight`` once per source; a source
    without a positive weight gives nothing.  All rows and columns are kept,
    and ``source_size``, ``target`` and ``taken`` are added, replacing columns
    of those names.  ``taken`` counts repeats: twice the document's size means
    that it is read twice.  The document on a source's threshold gives only its
    first words, so sources meet their targets to the word; rows with the same
    ``key`` share a point and what is taken there.  A null size counts as 0
    and a null source is a source of its own.  An empty table stays empty.
    """
    docs = docs.select(F.struct("*").alias("row"), docs[source_column].alias("source"),
                       F.coalesce(docs[size_column].cast("long"), F.lit(0)).alias("size"),
                       F.shiftrightunsigned(F.xxhash64(*[docs[c] for c in key]), 64 - POINT_BITS).alias("point"))
    points = written(docs.select("source", "size", "point"), "points")
    sizes = points.groupBy("source").agg(F.sum("size").alias("source_size")).withColumnRenamed("source", "_source")
    weights = weights.select("source", F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).alias("weight"))
    sources = written(sizes.join(weights, F.col("_source").eqNullSafe(F.col("source")), "left")
                      .select(F.col("_source").alias("source"), "source_size", F.coalesce("weight", F.lit(0)).alias("weight")), "sources")
    wanted = F.round("target").cast("long")
    repeats = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(F.lit(0))
    planned = written(with_targets(sources, most_repeats).withColumn("repeats", repeats)
                      .withColumn("budget", wanted - F.col("repeats") * F.col("source_size")), "targets")
    limits = thresholds(points, planned.select("source", "budget")).withColumnRenamed("source", "_limited")
    plan = written(planned.join(limits, F.col("source").eqNullSafe(F.col("_limited")), "left")
                   .select(F.col("source").alias("_source"), "source_size", "target", "repeats", "threshold", "left", "at_threshold"), "mix")

    part = F.when(F.col("point") < F.col("threshold"), F.col("size")) \
        .when(F.col("point") == F.col("threshold"), F.floor(F.col("size") * F.col("left") / F.col("at_threshold"))).otherwise(F.lit(0))
    added = {"source_size": F.col("source_size"), "target": F.col("target"),
             "taken": (F.col("repeats") * F.col("size") + part).cast("long")}
    kept = [F.col("row")[c].alias(c) for c in docs.schema["row"].dataType.names if c not in added]
    return docs.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(*kept, *[c.alias(name) for name, c in added.items()])
