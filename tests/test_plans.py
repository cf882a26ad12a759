"""Physical-plan shape: no Python workers, no cartesian products, pruned scans, stable under repartition."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import attach_by_variant, task_count
from tillroll.plans import loyalty, quality
from tillroll.sources import read_tables

import inspect

# Reports that write tables return a re-read of what they wrote; their plans are plain scans.
WRITERS = {"loyalty_batch", "metrics_batch", "experience_batch", "ingredient_batch", "pricing_batch",
           "ratings_table", "delivery_report", "add_product", "add_recipe", "ratings_upsert", "store_for"}
PLAIN_REPORTS = [fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                 if fn.__module__ == jobs.__name__ and not name.startswith(("_", "ingest_", "validate_", "stream_"))
                 and name not in WRITERS]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLAIN_REPORTS, ids=[j.__name__ for j in PLAIN_REPORTS])
def test_no_python_or_cartesian_operators(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert forbidden not in plan
    # A window without a partition spec would move every row into one task.
    assert not [line for line in plan.splitlines() if "Window [" in line and "], [], [" in line]


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.visit_days(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<customer_id:string,order_date:date>" in plan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    purchases, menu, members = read_tables(spark, f"{data_dir}/sf0.001", "diner_purchases", "diner_menu",
                                           "diner_members")
    base = collections.Counter(tuple(r) for r in loyalty.member_rank(purchases, menu, members).collect())
    shuffled = loyalty.member_rank(purchases.repartition(13), menu, members.repartition(5))
    assert collections.Counter(tuple(r) for r in shuffled.collect()) == base


def test_year_range_reaches_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(jobs.promo_points_for_year(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(order_date,2023-01-01)" in plan
    assert "LessThanOrEqual(order_date,2023-01-31)" in plan


def test_task_count_follows_the_rows(spark):
    assert [task_count(spark.range(n), spark.range(5), rows_per_task=10) for n in (0, 5, 6, 95)] == [1, 1, 2, 10]


def test_validated_ratings_are_not_merged_into_few_tasks(spark, data_dir):
    ratings, deliveries = read_tables(spark, f"{data_dir}/sf0.001", "runner_ratings", "pizza_deliveries")
    assert "REPARTITION_BY_NUM" in _plan(quality.classify_ratings(ratings, deliveries))


@pytest.fixture
def no_broadcast(spark):
    """Joins as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lines_are_not_sorted_to_attach_a_lookup(spark, no_broadcast):
    lines = spark.createDataFrame([(1, "a"), (2, None)], "id int, list string")
    lookup = spark.createDataFrame([("a", "A")], "list string, text string")
    attached = attach_by_variant(lines, lookup, ["list"], F.col("list").isNotNull())
    assert "Sort" not in _plan(attached)
    assert sorted(map(tuple, attached.collect())) == [(1, "a", "A"), (2, None, None)]


def test_lines_are_not_shuffled_by_pizza_for_ingredient_lists(spark, data_dir, no_broadcast):
    plan = _plan(jobs.ingredient_lists(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin [pizza_id" in plan


def test_customer_days_are_not_merged_into_few_tasks(spark, data_dir):
    plan = _plan(jobs.customer_profile(spark, f"{data_dir}/sf0.001"))
    assert plan.count("REPARTITION_BY_NUM") >= 2


def test_ledger_days_are_not_merged_into_few_tasks(spark, data_dir):
    plan = _plan(jobs.points_ledger(spark, f"{data_dir}/sf0.001"))
    assert plan.count("REPARTITION_BY_NUM") == 2
    assert "ENSURE_REQUIREMENTS" not in plan


def test_recommendations_are_scored_and_ranked_without_a_shuffle_of_scores(spark, data_dir):
    plan = _plan(jobs.member_menu_recommendations(spark, f"{data_dir}/sf0.001"))
    scored = plan[plan.index("sum(similarity"):]
    assert "REPARTITION_BY_NUM" in scored
    assert "ENSURE_REQUIREMENTS" not in scored[:scored.index("REPARTITION_BY_NUM")]
