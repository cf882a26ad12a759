"""Streaming jobs over deliveries and rating submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.rounding import round_ratio
from tillroll.plans.ratings import merge_submissions, merged_table, valid_submissions
from tillroll.sources.store import TableStore
from tillroll.streaming.common import batch_sink, read_batches, run_available, unchanged

SUCCESS_TABLE = "deliveries_stream_runner_counts_v1"
RATINGS_TABLE = "ratings_stream_latest_v3"


def runner_success_rate(store: TableStore, stream: DataFrame) -> DataFrame:
    """Running per-courier order and cancellation counts (state per courier, update mode)."""
    counts = stream.groupBy("runner_id").agg(F.count(F.lit(1)).alias("orders"),
                                             F.count("cancellation").alias("cancelled"))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_sink(store, {SUCCESS_TABLE: unchanged}))
    run_available(writer, store, SUCCESS_TABLE)
    return success_report(store)


def success_report(store: TableStore) -> DataFrame:
    state = read_batches(store, SUCCESS_TABLE, "runner_id long, orders long, cancelled long")
    latest = state.groupBy("runner_id").agg(F.max_by(F.struct("orders", "cancelled"), "batch_id").alias("_s"))
    orders, cancelled = F.col("_s.orders"), F.col("_s.cancelled")
    return latest.select("runner_id", orders.cast("bigint").alias("orders"),
                         cancelled.cast("bigint").alias("cancelled"),
                         round_ratio((orders - cancelled) * F.lit(100), orders, 2)
                         .alias("successful_delivery_percentage"))


def ratings_upsert(store: TableStore, stream: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge streamed rating submissions into a table with one row per order.

    The latest valid submission by rated_at wins, so late and replayed ones
    change nothing.  A batch that stops half-way leaves the table as it was and
    is merged again on restart.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_submissions(store, RATINGS_TABLE, valid_submissions(batch, deliveries))

    run_available(stream.writeStream.foreachBatch(merge), store, RATINGS_TABLE)
    return merged_table(store, RATINGS_TABLE).read()
