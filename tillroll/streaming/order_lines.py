"""Streaming jobs over order lines: validated ingest, hourly counts, topping usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.ingredients import VARIANT, _variant_usage
from tillroll.plans.orders import delivered_orders
from tillroll.plans.quality import LINE_COLUMNS, classify_order_lines
from tillroll.sources.store import TableStore
from tillroll.streaming.common import as_ntz, batch_sink, event_time, read_batches, run_available, unchanged

INGEST_TABLE = "order_lines_stream_clean_v2"
QUARANTINE_TABLE = "order_lines_stream_quarantine_v2"
LINE_SCHEMA = ("order_id long, customer_id long, pizza_id long, exclusions string, extras string, "
               "order_time timestamp_ntz")
HOURLY_TABLE = "order_lines_stream_hourly_state_v1"
USAGE_TABLE = "order_lines_stream_topping_usage_v1"
# Lines may arrive this long after lines with later order times and still count.
LATE_ARRIVAL = "20 days"


def ingest_order_lines(store: TableStore, stream: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Validate streamed lines; append accepted ones to the clean table and rejects to quarantine.

    Returns the clean table: one row per accepted line so far.
    """
    def accepted(batch: DataFrame) -> DataFrame:
        return classify_order_lines(batch, names, toppings).where(F.col("reason").isNull()).drop("reason")

    def rejected(batch: DataFrame) -> DataFrame:
        return classify_order_lines(batch, names, toppings).where(F.col("reason").isNotNull())

    sink = batch_sink(store, {INGEST_TABLE: accepted, QUARANTINE_TABLE: rejected})
    run_available(stream.writeStream.foreachBatch(sink), store, INGEST_TABLE)
    return clean_order_lines(store)


def clean_order_lines(store: TableStore) -> DataFrame:
    return read_batches(store, INGEST_TABLE, LINE_SCHEMA).select(*LINE_COLUMNS)


def quarantined_order_lines(store: TableStore) -> DataFrame:
    return read_batches(store, QUARANTINE_TABLE, f"{LINE_SCHEMA}, reason string").select(*LINE_COLUMNS, "reason")


def hourly_pizza_counts(store: TableStore, stream: DataFrame) -> DataFrame:
    """Pizzas and distinct orders per clock hour of order time, late lines included.

    State is kept per (hour window, order) under a 20-day watermark and
    emitted in update mode; each batch records the running line count of
    the keys it touched, and the report takes each key's latest count.
    """
    keyed = (stream.withColumn("_event", event_time("order_time"))
             .withWatermark("_event", LATE_ARRIVAL)
             .groupBy(F.window("_event", "1 hour").alias("_w"), "order_id")
             .agg(F.count(F.lit(1)).alias("lines")))
    out = keyed.select(F.unix_micros(F.col("_w.start")).alias("window_micros"), "order_id", "lines")
    writer = out.writeStream.outputMode("update").foreachBatch(batch_sink(store, {HOURLY_TABLE: unchanged}))
    run_available(writer, store, HOURLY_TABLE)
    return hourly_report(store)


def hourly_report(store: TableStore) -> DataFrame:
    state = read_batches(store, HOURLY_TABLE, "window_micros long, order_id long, lines long")
    latest = state.groupBy("window_micros", "order_id").agg(F.max_by("lines", "batch_id").alias("lines"))
    per_hour = latest.groupBy("window_micros").agg(F.sum("lines").cast("bigint").alias("pizzas"),
                                                  F.count(F.lit(1)).alias("orders"))
    start = as_ntz(F.timestamp_micros(F.col("window_micros")))
    return per_hour.select(start.alias("window_start"),
                           F.timestamp_add("HOUR", F.lit(1), start).alias("window_end"), "pizzas", "orders")


def topping_usage(store: TableStore, stream: DataFrame, deliveries: DataFrame, recipes: DataFrame,
                  toppings: DataFrame) -> DataFrame:
    """Running net topping use of delivered lines; each batch adds its own (additive) totals."""
    def usage(batch: DataFrame) -> DataFrame:
        delivered = batch.join(delivered_orders(deliveries), "order_id", "left_semi")
        counted = delivered.groupBy(*VARIANT).agg(F.count(F.lit(1)).alias("_lines"))
        return _variant_usage(counted, [], recipes, toppings)

    writer = stream.writeStream.foreachBatch(batch_sink(store, {USAGE_TABLE: usage}))
    run_available(writer, store, USAGE_TABLE)
    return usage_report(store)


def usage_report(store: TableStore) -> DataFrame:
    return (read_batches(store, USAGE_TABLE, "topping_name string, total_qty long").groupBy("topping_name")
            .agg(F.sum("total_qty").cast("bigint").alias("total_qty")))
