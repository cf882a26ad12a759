"""Cross-report invariants on the real tables: totals agree between reports that share facts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions import token_count
from tillroll.sources import read_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _one(df):
    return df.collect()[0][0]


def test_row_level_reports_keep_their_rows(spark, folder):
    lines, names, recipes, toppings, purchases = read_tables(
        spark, folder, "pizza_order_lines", "pizza_names", "pizza_recipes", "pizza_toppings", "diner_purchases")
    named = lines.join(names, "pizza_id", "left_semi")
    assert jobs.order_labels(spark, folder).count() == named.count()
    assert jobs.member_rank(spark, folder).count() == purchases.count()
    known = toppings.select(F.col("topping_id").cast("string").alias("_t"))
    with_known = (recipes.select("pizza_id", F.explode(F.split("toppings", ",")).alias("_t"))
                  .select("pizza_id", F.trim("_t").alias("_t")).join(known, "_t").select("pizza_id").distinct())
    assert jobs.ingredient_lists(spark, folder).count() == named.join(with_known, "pizza_id", "left_semi").count()


def test_delivered_totals_agree(spark, folder):
    lines, deliveries = read_tables(spark, folder, "pizza_order_lines", "pizza_deliveries")
    delivered = lines.join(deliveries.where("cancellation IS NULL").select("order_id"), "order_id", "left_semi")
    split_total = _one(jobs.change_split(spark, folder).agg(F.sum("count_pizza_delivered")))
    assert split_total == delivered.count()
    by_type = _one(jobs.delivered_by_type(spark, folder).agg(F.sum("count_pizza_delivered")))
    assert by_type == delivered.join(read_tables(spark, folder, "pizza_names")[0], "pizza_id", "left_semi").count()
    extras = _one(delivered.agg(F.sum(token_count("extras"))))
    assert _one(jobs.revenue_with_extras(spark, folder)) - _one(jobs.revenue(spark, folder)) == extras


def test_monthly_usage_sums_to_all_time_usage(spark, folder):
    monthly = {r[0]: r[1] for r in jobs.topping_usage_by_month(spark, folder)
               .groupBy("topping_name").agg(F.sum("total_qty")).collect()}
    overall = {r[0]: r[1] for r in jobs.ingredient_usage(spark, folder).collect()}
    assert monthly == overall


def test_batch_and_stream_success_rates_agree(spark, folder):
    batch = {r[0]: r[1] for r in jobs.success_rate(spark, folder).collect()}
    scorecard = {r["runner_id"]: r["success_pct"] for r in jobs.runner_scorecard(spark, folder).collect()
                 if r["orders"]}
    assert {k: v for k, v in batch.items() if k in scorecard} == scorecard
