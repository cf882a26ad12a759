"""Small hand-made tables (made up for these tests) with the corner cases each report must handle."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.plans import delivery, ingredients, loyalty, orders, pricing
from tillroll.sources.schemas import (DINER_MEMBERS, DINER_MENU, DINER_PURCHASES, PIZZA_COURIERS,
                                      PIZZA_DELIVERIES, PIZZA_NAMES, PIZZA_ORDER_LINES, PIZZA_RECIPES,
                                      PIZZA_TOPPINGS)

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def diner(spark):
    menu = spark.createDataFrame([(1, "soup", Decimal("8")), (2, "sushi", Decimal("12")),
                                  (3, "rice", Decimal("5"))], DINER_MENU)
    members = spark.createDataFrame([("1", D(2022, 1, 10)), ("2", D(2022, 1, 28))], DINER_MEMBERS)
    purchases = spark.createDataFrame([
        ("1", D(2022, 1, 3), 1),   # first-day tie
        ("1", D(2022, 1, 3), 2),   # first-day tie
        ("1", D(2022, 1, 10), 3),  # join day
        ("1", D(2022, 1, 16), 1),  # last promo day
        ("1", D(2022, 1, 17), 1),  # first day after the promo
        ("1", D(2022, 1, 17), 1),  # duplicate row
        ("1", D(2023, 1, 5), 2),   # January of another year
        ("2", D(2022, 1, 20), 2),  # before joining
        ("2", D(2022, 2, 1), 3),   # promo week, outside January
        ("3", D(2022, 1, 5), 3),   # not a member
    ], DINER_PURCHASES)
    return purchases, menu, members


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_total_spend_and_points(diner):
    purchases, menu, _ = diner
    assert _as_dict(loyalty.total_spend(purchases, menu), "customer_id", "total_amount") == \
        {"1": Decimal("61.00"), "2": Decimal("17.00"), "3": Decimal("5.00")}
    assert _as_dict(loyalty.points(purchases, menu), "customer_id", "total_point") == \
        {"1": Decimal("850.00"), "2": Decimal("290.00"), "3": Decimal("50.00")}


def test_visit_days_first_top_and_favourite(diner):
    purchases, menu, _ = diner
    assert _as_dict(loyalty.visit_days(purchases), "customer_id", "number_of_day") == {"1": 5, "2": 2, "3": 1}
    assert _as_dict(loyalty.first_item(purchases, menu), "customer_id", "first_ordered_product") == \
        {"1": "soup", "2": "sushi", "3": "rice"}
    assert [tuple(r) for r in loyalty.top_item(purchases, menu).collect()] == [("soup", 4)]
    fav = sorted(tuple(r) for r in loyalty.favourite_item(purchases, menu).collect())
    assert fav == [("1", "soup"), ("2", "rice"), ("2", "sushi"), ("3", "rice")]


def test_anchor_days(diner):
    purchases, menu, members = diner
    assert sorted(tuple(r) for r in loyalty.first_after_join(purchases, members, menu).collect()) == \
        [("1", "soup"), ("2", "rice")]
    assert sorted(tuple(r) for r in loyalty.last_before_join(purchases, members, menu).collect()) == \
        [("1", "rice"), ("2", "sushi")]
    assert sorted(tuple(r) for r in loyalty.pre_member_spend(purchases, members, menu).collect()) == \
        [("1", 2, Decimal("20.00")), ("2", 1, Decimal("12.00"))]


def test_promo_points(diner):
    purchases, menu, members = diner
    assert _as_dict(loyalty.promo_points(purchases, members, menu), "customer_id", "jan_point") == \
        {"1": Decimal("980.00"), "2": Decimal("240.00")}
    assert _as_dict(loyalty.promo_points_for_year(purchases, members, menu, 2023), "customer_id", "jan_point") == \
        {"1": Decimal("240.00")}


def test_member_rank_shares_ranks_and_leaves_gaps(diner):
    purchases, menu, members = diner
    ranked = loyalty.member_rank(purchases, menu, members).where("customer_id = '1'").orderBy("order_date")
    assert [r["ranking"] for r in ranked.collect()] == [None, None, 1, 2, 3, 3, 5]
    assert ranked.count() == 7


def test_first_item_null_product_and_exact_ids(spark, diner):
    _, menu, _ = diner
    purchases = spark.createDataFrame([
        ("4", D(2022, 1, 2), None), ("4", D(2022, 1, 2), 3),   # NULL product counts as highest
        ("5", D(2022, 1, 2), None),                              # only a NULL product: no row
        ("6", D(2022, 1, 2), 900),                               # off-menu first choice: no row
        ("6", D(2022, 1, 3), 1),
        ("6 ", D(2022, 1, 1), 2),                                # trailing space: another customer
    ], DINER_PURCHASES)
    assert _as_dict(loyalty.first_item(purchases, menu), "customer_id", "first_ordered_product") == \
        {"4": "rice", "6 ": "sushi"}


@pytest.fixture(scope="module")
def pizza(spark):
    names = spark.createDataFrame([(1, "Meatlovers"), (2, "Vegetarian")], PIZZA_NAMES)
    toppings = spark.createDataFrame([(1, "Olive"), (2, "Basil"), (3, "Cheese"), (10, "Anchovy")], PIZZA_TOPPINGS)
    recipes = spark.createDataFrame([(1, "1, 3, 10"), (2, "2, 3")], PIZZA_RECIPES)
    couriers = spark.createDataFrame([(1, D(2021, 1, 1)), (2, D(2021, 1, 7)), (3, D(2021, 1, 15)),
                                      (4, D(2020, 12, 31))], PIZZA_COURIERS)
    lines = spark.createDataFrame([
        (1, 7, 1, None, None, T(2021, 1, 3, 10, 0, 50)),   # minute boundary
        (1, 7, 1, None, None, T(2021, 1, 3, 10, 0, 50)),   # duplicate line
        (2, 7, 1, "10", "3, 3", T(2021, 1, 4, 18, 30)),    # repeated extra
        (3, 8, 2, "2, 3", None, T(2021, 1, 4, 23, 55)),    # every topping removed
        (4, 8, 2, "1", "1", T(2021, 1, 9, 18, 5)),         # exclusion cancels extra
    ], PIZZA_ORDER_LINES)
    deliveries = spark.createDataFrame([
        (1, 1, T(2021, 1, 3, 10, 10, 10), Decimal("10.0"), 20, None),
        (2, 1, T(2021, 1, 4, 18, 45), Decimal("12.5"), 30, None),
        (3, 2, T(2021, 1, 5, 0, 7), Decimal("5.0"), 15, None),
        (4, 2, None, None, None, "customer"),
    ], PIZZA_DELIVERIES)
    return lines, deliveries, names, toppings, recipes, couriers


def _one(df):
    return df.collect()[0][0]


def test_order_counts(pizza):
    lines, deliveries, *_ = pizza
    assert _one(orders.pizzas_ordered(lines)) == 5
    assert _one(orders.distinct_customers(lines)) == 2
    assert _one(orders.successful_deliveries(deliveries)) == 3
    assert _one(orders.largest_order(lines, deliveries)) == 2
    assert _one(orders.both_changes(lines, deliveries)) == 1


def test_weekly_signups_skip_empty_and_early(pizza):
    *_, couriers = pizza
    got = [tuple(r) for r in delivery.weekly_signups(couriers).orderBy("week_start").collect()]
    assert got == [(D(2021, 1, 1), 2), (D(2021, 1, 15), 1)]
    filled = [tuple(r) for r in delivery.weekly_signups_filled(couriers).orderBy("week_start").collect()]
    assert filled == [(D(2021, 1, 1), 2), (D(2021, 1, 8), 0), (D(2021, 1, 15), 1)]


def test_pickup_minutes_count_boundaries(pizza):
    lines, deliveries, *_ = pizza
    assert _as_dict(delivery.pickup_minutes(lines, deliveries), "runner_id", "avg_time_needed_for_pickup_min") == \
        {1: 13.0, 2: 12.0}


def test_duration_extremes_rank_nulls_last(pizza):
    _, deliveries, *_ = pizza
    assert _one(delivery.duration_range(deliveries)) == 15
    got = {r["order_id"]: r["number_of_pickup"] for r in delivery.duration_extremes(deliveries).collect()}
    assert got == {2: 2, 3: 1}


def test_success_rate(pizza):
    _, deliveries, *_ = pizza
    assert _as_dict(delivery.runner_success_rate(deliveries), "runner_id", "successful_delivery_percentage") == \
        {1: 100.0, 2: 50.0}


def test_most_common_changes(pizza):
    lines, _, _, toppings, *_ = pizza
    assert _one(ingredients.top_extra(lines, toppings)) == "Cheese"
    assert _one(ingredients.top_exclusion(lines, toppings)) == "Anchovy"


def test_order_label(pizza):
    lines, _, names, toppings, *_ = pizza
    got = {r["order_id"]: r["order_item"] for r in ingredients.order_labels(lines, names, toppings).collect()}
    assert got[2] == "Meatlovers - Exclude Anchovy - Extra Cheese, Cheese"
    assert got[1] == "Meatlovers"


def test_ingredient_list(pizza):
    lines, _, names, toppings, recipes, _ = pizza
    out = ingredients.ingredient_lists(lines, recipes, names, toppings).collect()
    assert len(out) == 5
    by_order = {}
    for r in out:
        by_order.setdefault(r["order_id"], []).append(r["ingredient_list"])
    assert by_order[1] == ["Meatlovers: Anchovy, Cheese, Olive"] * 2
    assert by_order[2] == ["Meatlovers: 2xCheese, Olive"]
    assert by_order[3] == ["Vegetarian: Basil, Cheese"]
    assert by_order[4] == ["Vegetarian: Basil, Cheese"]


def test_ingredient_usage(pizza):
    lines, deliveries, _, toppings, recipes, _ = pizza
    got = _as_dict(ingredients.ingredient_usage(lines, deliveries, recipes, toppings), "topping_name", "total_qty")
    assert got == {"Cheese": 5, "Olive": 3, "Anchovy": 2, "Basil": 0}


def test_revenue_and_profit(pizza):
    lines, deliveries, names, *_ = pizza
    assert _one(pricing.revenue(lines, deliveries, names)) == 46
    assert _one(pricing.revenue_with_extras(lines, deliveries, names)) == 48
    assert _one(pricing.net_profit(lines, deliveries, names)) == Decimal("37.75")
