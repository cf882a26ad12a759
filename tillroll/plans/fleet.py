"""Planning from delivery times: couriers on the road by the hour, and a forecast of how long an order takes."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.timeparts import epoch_micros, from_epoch_micros, minutes_crossed
from tillroll.functions.tokens import token_count
from tillroll.operators.overlap import in_slots, peak_overlap
from tillroll.sources.store import TableStore

MINUTE = 60_000_000
HOUR = 60 * MINUTE

MODEL = "delivery_time_model"
#: Orders from this day on are forecast; earlier ones are learnt from.
FORECAST_FROM = datetime.date(2022, 10, 1)
#: What is known when an order is placed.
FEATURES = ["distance_km", "pizzas", "changes", "lunch", "evening", "weekend"]


def hourly_peak(deliveries: DataFrame) -> DataFrame:
    """Per clock hour: deliveries on the road, their couriers, and the most at one moment.

    A delivery is on the road from its pickup for ``duration`` minutes, the end
    excluded.  Only delivered orders with a pickup time and a duration count.
    """
    start = epoch_micros("pickup_time")
    on_road = deliveries.where(F.col("cancellation").isNull() & F.col("pickup_time").isNotNull() & (F.col("duration") > 0)) \
        .select("runner_id", start.alias("start"), (start + F.col("duration").cast("long") * MINUTE).alias("end"))
    pieces = in_slots(on_road, "start", "end", HOUR)
    counts = pieces.groupBy("slot_start").agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("runner_id").alias("couriers"))
    peaks = peak_overlap(pieces, "start", "end", ["slot_start"], block=MINUTE)
    return counts.join(peaks, "slot_start").select(from_epoch_micros("slot_start").alias("hour_start"), "deliveries", "couriers",
                                                   F.col("peak").cast("bigint").alias("peak"))


def slow_deliveries(lines: DataFrame, deliveries: DataFrame, target: int = 45) -> DataFrame:
    """Per courier and day: delivered orders, those that took over ``target`` minutes to the doorstep, and the slowest."""
    placed = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    known = deliveries.where(F.col("cancellation").isNull()).dropna(subset=["pickup_time", "duration"])
    minutes = minutes_crossed("order_time", "pickup_time") + F.col("duration")
    timed = placed.join(known, "order_id").select("runner_id", F.to_date("pickup_time").alias("day"), minutes.alias("minutes"))
    return timed.groupBy("runner_id", "day").agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("minutes") > target).alias("breaches"),
                                                 F.max("minutes").cast("bigint").alias("worst_minutes"))


def usable_orders(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered orders whose times and distance are known: ``actual_minutes`` to the doorstep and the features."""
    placed = lines.groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.count(F.lit(1)).cast("double").alias("pizzas"),
        F.sum(token_count("exclusions") + token_count("extras")).cast("double").alias("changes"))
    known = deliveries.where(F.col("cancellation").isNull()).dropna(subset=["pickup_time", "duration", "distance"])
    hour, day = F.hour("order_time"), F.dayofweek("order_time")
    return placed.join(known.select("order_id", "pickup_time", "duration", "distance"), "order_id").select(
        "order_id", "order_time", (minutes_crossed("order_time", "pickup_time") + F.col("duration")).cast("bigint").alias("actual_minutes"),
        F.col("distance").cast("double").alias("distance_km"), "pizzas", "changes",
        hour.between(11, 14).cast("double").alias("lunch"), hour.between(17, 21).cast("double").alias("evening"),
        day.isin(1, 7).cast("double").alias("weekend"))


def train_delivery_time(store: TableStore, orders: DataFrame, before: datetime.date = FORECAST_FROM) -> bool:
    """Fit the minutes to the doorstep on orders placed before a day, and store the model; False without such orders."""
    learnt_from = orders.where(F.col("order_time") < F.lit(before).cast("timestamp_ntz"))
    if learnt_from.isEmpty():
        return False
    regression = LinearRegression(featuresCol="features", labelCol="actual_minutes", predictionCol="predicted_minutes",
                                  regParam=1e-6, solver="normal")
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(learnt_from)
    model.write().overwrite().save(store.path(MODEL))
    return True


def forecast_delivery_time(store: TableStore, orders: DataFrame) -> DataFrame:
    """``predicted_minutes`` of each order by the stored model, beside the actual ones."""
    scored = PipelineModel.load(store.path(MODEL)).transform(orders)
    return scored.select("order_id", "actual_minutes", "predicted_minutes")


def delivery_time_forecast(store: TableStore, lines: DataFrame, deliveries: DataFrame, start: datetime.date = FORECAST_FROM) -> DataFrame:
    """Train on orders placed before ``start``, and forecast the later ones with the stored model."""
    orders = usable_orders(lines, deliveries)
    if not train_delivery_time(store, orders, start):
        return orders.limit(0).select("order_id", "actual_minutes", F.lit(0.0).alias("predicted_minutes"))
    return forecast_delivery_time(store, orders.where(F.col("order_time") >= F.lit(start).cast("timestamp_ntz")))
