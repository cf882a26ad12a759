"""Approximate reports stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions import minutes_crossed
from tillroll.sources import read_tables


def test_distinct_customers_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = jobs.approx_distinct_customers(spark, folder).collect()[0][0]
    exact = jobs.distinct_customers(spark, folder).collect()[0][0]
    assert abs(approx - exact) <= 0.05 * exact
    daily = jobs.approx_daily_distinct_customers(spark, folder)
    purchases = read_tables(spark, folder, "diner_purchases")[0]
    exact_daily = purchases.groupBy("order_date").agg(F.count_distinct("customer_id").alias("exact"))
    worst = daily.join(exact_daily, "order_date").select(
        F.max(F.abs(F.col("approx_customers") - F.col("exact")) / F.col("exact"))).collect()[0][0]
    assert worst <= 0.05


def test_quantiles_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["runner_id"]: r for r in jobs.pickup_minute_quantiles(spark, folder).collect()}
    lines, deliveries = read_tables(spark, folder, "pizza_order_lines", "pizza_deliveries")
    pickups = (lines.select("order_id", "order_time").distinct()
               .join(deliveries.where("cancellation IS NULL AND pickup_time IS NOT NULL"), "order_id")
               .select("runner_id", minutes_crossed("order_time", "pickup_time").alias("m")))
    values = {}
    for r in pickups.collect():
        values.setdefault(r["runner_id"], []).append(r["m"])
    for runner, mins in values.items():
        mins.sort()
        n = len(mins)
        tol = max(1, math.floor(0.01 * n))
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(mins) if v == got[runner][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tol


def test_top_extras_counts_every_token(spark):
    from tillroll.plans import ingredients
    lines = spark.createDataFrame([("1, 2",), ("2",), ("2",), (None,), ("97",)], "extras string")
    toppings = spark.createDataFrame([(1, "Olive"), (2, "Basil"), (3, "Tuna")], "topping_id long, topping_name string")
    assert {tuple(r) for r in ingredients.top_extras(lines, toppings).collect()} == {("Olive", 1), ("Basil", 3)}
