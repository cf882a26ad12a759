"""Planning and cross-order analyses on small hand-made rows and against brute force; all rows are made up."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import totals_before
from tillroll.operators.overlap import in_slots, peak_overlap
from tillroll.plans import facts, fleet, tastes
from tillroll.sources import TableStore, read_tables
from tillroll.sources.schemas import (DINER_MEMBERS, DINER_MENU, DINER_PURCHASES, PIZZA_DELIVERIES, PIZZA_NAMES,
                                      PIZZA_ORDER_LINES, PIZZA_TOPPINGS, RUNNER_RATINGS)

D, T = dt.date, dt.datetime


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_totals_before_equal_a_running_sum(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(40)]), k, rng.randrange(5)) for k in range(500)]
    df = spark.createDataFrame(rows, "key int, number int, amount int").repartition(7)
    got = totals_before(df, [F.col("key").asc_nulls_last(), F.col("number").desc()], F.col("amount"), "before")
    total, expected = 0, []
    for key, number, amount in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, -r[1])):
        expected.append((number, total))
        total += amount
    assert sorted((r["number"], r["before"]) for r in got.collect()) == sorted(expected)
    assert totals_before(df.limit(0), [F.col("number")], F.lit(1), "before").count() == 0


def test_peak_of_intervals_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(start, start + rng.choice([0, 1, 5, 60, 250])) for start in (rng.randrange(1000) for _ in range(400))]
    pieces = in_slots(spark.createDataFrame(rows, "start long, end long"), "start", "end", 100)
    got = {r["slot_start"]: r["peak"] for r in peak_overlap(pieces, "start", "end", ["slot_start"], block=10).collect()}
    held = [sum(a <= t < b for a, b in rows) for t in range(1300)]
    assert got == {t: max(held[t:t + 100]) for t in range(0, 1300, 100) if max(held[t:t + 100])}


def _delivery(order, runner, pickup, duration, distance="2.0", cancelled=None):
    return order, runner, pickup, distance and Decimal(distance), duration, cancelled


def test_hourly_peak(spark):
    deliveries = spark.createDataFrame([
        _delivery(1, 1, T(2022, 1, 1, 22, 50), 10),          # ends as the hour does
        _delivery(2, 1, T(2022, 1, 1, 23, 0), 70),           # past midnight, same courier twice
        _delivery(3, 1, T(2022, 1, 1, 23, 30), 10),
        _delivery(4, 2, T(2022, 1, 1, 23, 40), 5),           # starts as the one before ends
        _delivery(5, 3, T(2022, 1, 1, 23, 0), 0),
        _delivery(6, 3, None, 10),
        _delivery(7, 3, T(2022, 1, 1, 23, 0), None),
        _delivery(8, 3, T(2022, 1, 1, 23, 0), 30, cancelled="late"),
    ], PIZZA_DELIVERIES)
    assert _rows(fleet.hourly_peak(deliveries)) == [
        (T(2022, 1, 1, 22), 1, 1, 1), (T(2022, 1, 1, 23), 3, 2, 2), (T(2022, 1, 2, 0), 1, 1, 1)]
    assert fleet.hourly_peak(deliveries.limit(0)).count() == 0


def test_forecast_beats_the_mean_on_orders_it_never_saw(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lines, deliveries = read_tables(spark, folder, "pizza_order_lines", "pizza_deliveries")
    learnt = fleet.usable_orders(lines, deliveries).where("order_time < '2022-10-01'").agg(F.avg("actual_minutes")).first()[0]
    rows = jobs.delivery_time_forecast(spark, folder).collect()
    assert len({r["order_id"] for r in rows}) == len(rows) > 1000 and all(r["predicted_minutes"] is not None for r in rows)
    by_mean = sum(abs(r["actual_minutes"] - learnt) for r in rows)
    assert sum(abs(r["actual_minutes"] - r["predicted_minutes"]) for r in rows) <= 0.85 * by_mean


def test_forecast_uses_the_stored_model(spark, data_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    lines, deliveries = read_tables(spark, f"{data_dir}/sf0.001", "pizza_order_lines", "pizza_deliveries")
    first = fleet.delivery_time_forecast(store, lines, deliveries)
    orders = fleet.usable_orders(lines, deliveries).where("order_time >= '2022-10-01'")
    again = fleet.forecast_delivery_time(TableStore(spark, str(tmp_path)), orders)
    assert _rows(again) == _rows(first) != []
    nothing = fleet.delivery_time_forecast(store, lines, deliveries, start=D(2020, 1, 1))
    assert nothing.count() == 0 and nothing.columns == first.columns


@pytest.fixture(scope="module")
def diner(spark):
    menu = spark.createDataFrame([(k, f"dish {k}", Decimal(k)) for k in range(1, 6)] + [(6, "free", None)], DINER_MENU)
    visits = {("ann", 1): [1, 2, 2], ("ann", 2): [1, 2, 99], ("bob", 1): [1, 2, 3], ("cy", 1): [3, None], ("cy ", 5): [99], ("di", 5): [1, 2]}
    purchases = [(who, D(2022, 1, day), item) for (who, day), items in visits.items() for item in items]
    members = spark.createDataFrame([(who, D(2022, 1, 1)) for who in ("ann", "di", "cy", "bob", "eve", "cy ")], DINER_MEMBERS)
    return spark.createDataFrame(purchases, DINER_PURCHASES), menu, members


def test_item_pairs(diner):
    purchases, menu, _ = diner
    got = {tuple(r)[:5]: (r["support"], r["lift"]) for r in tastes.menu_item_pairs(purchases, menu).collect()}
    # five baskets: three of 1 and 2, one of 1 to 3, one of 3 alone
    assert got == {(1, 2, 4, 4, 4): (0.8, 1.25), (1, 3, 4, 2, 1): (0.2, pytest.approx(5 / 8)), (2, 3, 4, 2, 1): (0.2, pytest.approx(5 / 8))}
    assert tastes.menu_item_pairs(purchases.where("product_id = 99"), menu).count() == 0


def test_recommendations(diner):
    purchases, menu, members = diner
    got = {tuple(r)[:3]: r["score"] for r in tastes.menu_recommendations(purchases, members, menu).collect()}
    # 1 and 2 have three buyers, 3 has two, and one customer bought all of them
    to_third = 1 / 6**0.5
    assert got == {("ann", 1, 3): pytest.approx(2 * to_third), ("di", 1, 3): pytest.approx(2 * to_third),
                   ("cy", 1, 1): pytest.approx(to_third), ("cy", 2, 2): pytest.approx(to_third)}
    assert tastes.menu_recommendations(purchases, members, menu, most=1).where("customer_id = 'cy'").count() == 1
    assert tastes.menu_recommendations(purchases.limit(0), members, menu).count() == 0


def test_segments(diner):
    purchases, menu, _ = diner
    assert _rows(tastes.customer_segments(purchases, menu)) == [
        ("ann", 3, 2, Decimal("8.00"), 3, 5, 5), ("bob", 4, 1, Decimal("6.00"), 1, 1, 4), ("cy", 4, 1, Decimal("3.00"), 1, 1, 2),
        ("cy ", 0, 1, Decimal("0.00"), 4, 1, 1), ("di", 0, 1, Decimal("3.00"), 4, 1, 2)]
    assert tastes.customer_segments(purchases.limit(0), menu).count() == 0


@pytest.fixture(scope="module")
def pizza(spark):
    t = T(2022, 5, 1, 12)
    lines = [(1, 10, 1, None, None, t), (1, 10, 1, None, None, t), (1, 10, 2, "3, 7", None, t), (2, 11, 1, "7,3", "", t), (3, 12, 5, None, "7 , 3,3", t),
             (4, 13, 1, "7, 3, 3", " ", t), (4, 9, 1, "3,x,99", "03", t + dt.timedelta(minutes=5)), (5, 14, 2, ",x,99", None, t)]
    deliveries = [_delivery(1, 1, t + dt.timedelta(minutes=9), 20, "3.3"), _delivery(2, 2, None, None, None, ""),
                  _delivery(3, 2, t - dt.timedelta(minutes=1), 20, None), _delivery(4, 2, t, 20), _delivery(8, 2, None, 5)]
    ratings = [(1, 5, t), (1, 2, t), (1, 9, t + dt.timedelta(days=1)), (1, 1, t - dt.timedelta(days=1)), (2, 4, t), (9, 4, t), (9, 4, t), (8, 3, t)]
    names = [(1, "Meatlovers"), (2, "Vegetarian"), (3, "MEATLOVERS")]
    tables = [(lines, PIZZA_ORDER_LINES), (deliveries, PIZZA_DELIVERIES), (names, PIZZA_NAMES), (ratings, RUNNER_RATINGS)]
    return [spark.createDataFrame(*table) for table in tables]


def test_order_facts_are_replaced_by_a_rerun(spark, pizza, tmp_path):
    store, t = TableStore(spark, str(tmp_path)), T(2022, 5, 1, 12)
    expected = [
        (1, 10, t, 3, "delivered", 1, Decimal("3.3"), 5, 34, Decimal("0.99"), Decimal("33.01")),
        (2, 11, t, 1, "cancelled", 2, None, None, 0, Decimal("0.00"), Decimal("0.00")),
        (3, 12, t, 1, "delivered", 2, None, None, 0, Decimal("0.00"), Decimal("0.00")),
        (4, 13, t, 2, "delivered", 2, Decimal("2.0"), None, 24, Decimal("0.60"), Decimal("23.40")),
        (5, 14, t, 1, "unassigned", None, None, None, 0, Decimal("0.00"), Decimal("0.00"))]
    first = facts.build_order_facts(store, *pizza)
    key = lambda rows: sorted(rows, key=lambda r: r[0])
    assert key(map(tuple, first.collect())) == expected
    lines, *others = pizza
    assert key(map(tuple, facts.build_order_facts(store, lines.where("order_id > 2"), *others).collect())) == expected[2:]
    assert key(map(tuple, first.collect())) == expected  # who still reads the earlier snapshot can finish


def test_orders_that_disagree(spark, pizza, tmp_path):
    lines, deliveries, _, ratings = pizza
    store = TableStore(spark, str(tmp_path))
    assert _rows(facts.reconcile_orders(store, lines, deliveries, ratings)) == [
        (3, "early_pickup"), (4, "mixed_customer"), (4, "mixed_time"), (5, "no_delivery"), (8, "no_lines"), (9, "unknown_order")]
    agreed = store.read("pizza_order_lines_agreed", lines.schema)
    assert collections.Counter(map(tuple, agreed.collect())) == collections.Counter(map(tuple, lines.where("order_id < 3").collect()))
    assert [r["order_id"] for r in store.read("pizza_deliveries_agreed").orderBy("order_id").collect()] == [1, 2]


def test_custom_pizzas_ignore_the_order_of_toppings(spark, pizza):
    toppings = spark.createDataFrame([(3, "Basil"), (7, "Olive"), (12, "Rice")], PIZZA_TOPPINGS)
    assert _rows(facts.custom_pizzas(pizza[0], toppings)) == [(1, "3", "3", 1, 1), (1, "3, 7", "", 2, 2), (2, "3, 7", "", 1, 1), (5, "", "3, 7", 1, 1)]
    assert facts.custom_pizzas(pizza[0].limit(0), toppings).count() == 0
