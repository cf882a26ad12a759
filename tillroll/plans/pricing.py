"""Revenue, profit and the rated delivery report.

Fixed prices: 12 for the pizza named exactly ``Meatlovers``, 10 for
``Vegetarian``, nothing for any other name.  Delivered lines are first
counted per (pizza, extras list) or per order, so the price lookup and the
token counting run on aggregated rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.timeparts import minutes_crossed
from tillroll.functions.tokens import token_count
from tillroll.operators import rollup_then_join
from tillroll.plans.delivery import speed_column
from tillroll.plans.orders import delivered_lines, delivered_orders

MONEY = DecimalType(38, 2)
DISTANCE_SUM = DecimalType(38, 1)
# Price per pizza by exact pizza name.
PRICES = {"Meatlovers": 12, "Vegetarian": 10}
# Courier pay per km.
PAY_PER_KM = Decimal("0.30")


def price_column(prices: dict[str, int] = PRICES) -> F.Column:
    expr = None
    for name, price in prices.items():
        cond = F.col("pizza_name") == F.lit(name)
        expr = F.when(cond, F.lit(price)) if expr is None else expr.when(cond, F.lit(price))
    return expr.cast("bigint")


def revenue(lines: DataFrame, deliveries: DataFrame, names: DataFrame) -> DataFrame:
    """Delivered revenue at the fixed prices; NULL when no delivered line is priced."""
    per_pizza = delivered_lines(lines, deliveries).groupBy("pizza_id").agg(F.count(F.lit(1)).alias("_n"))
    priced = per_pizza.join(names, "pizza_id")
    return priced.agg(F.sum(price_column() * F.col("_n")).cast("bigint").alias("total_revenue"))


def revenue_with_extras(lines: DataFrame, deliveries: DataFrame, names: DataFrame,
                        extra_price: int = 1) -> DataFrame:
    """Delivered revenue plus ``extra_price`` per extras token on every delivered line."""
    per_variant = (delivered_lines(lines, deliveries).groupBy("pizza_id", "extras")
                   .agg(F.count(F.lit(1)).alias("_n")))
    with_names = per_variant.join(names, "pizza_id", "left")
    totals = with_names.agg(
        F.sum(price_column() * F.col("_n")).alias("_pizzas"),
        F.sum(token_count("extras") * F.col("_n")).alias("_extras"))
    return totals.select((F.col("_pizzas") + F.coalesce(F.col("_extras"), F.lit(0)) * F.lit(extra_price))
                         .cast("bigint").alias("total_revenue"))


def _order_revenue(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Per order with at least one named line: its priced revenue (NULL if nothing priced)."""
    per_pizza = lines.groupBy("order_id", "pizza_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_pizza.join(names, "pizza_id").groupBy("order_id")
            .agg(F.sum(price_column() * F.col("_n")).alias("_revenue")))


def net_profit(lines: DataFrame, deliveries: DataFrame, names: DataFrame,
               pay_per_km: Decimal = PAY_PER_KM) -> DataFrame:
    """Delivered revenue minus courier pay per km, each order's distance counted once."""
    per_order = _order_revenue(lines, names).join(
        deliveries.where(F.col("cancellation").isNull()).select("order_id", "distance"), "order_id")
    totals = per_order.agg(F.sum("_revenue").alias("_revenue"), F.sum("distance").alias("_km"))
    profit = F.col("_revenue").cast(MONEY) - F.lit(pay_per_km).cast(DecimalType(4, 2)) * F.col("_km")
    return totals.select(profit.cast(MONEY).alias("net_profit"))


def daily_revenue(lines: DataFrame, deliveries: DataFrame, names: DataFrame,
                  pay_per_km: Decimal = PAY_PER_KM) -> DataFrame:
    """Per order day: delivered pizzas, revenue, extras tokens, distance and net profit."""
    named = lines.join(names, "pizza_id", "left")
    per_order = (named.groupBy("order_id", F.to_date("order_time").alias("order_date"))
                 .agg(F.count(F.lit(1)).alias("_pizzas"),
                      F.sum(F.coalesce(price_column(), F.lit(0))).alias("_revenue"),
                      F.sum(token_count("extras")).alias("_extras")))
    delivered = (per_order.join(deliveries.where(F.col("cancellation").isNull())
                                .select("order_id", "distance"), "order_id"))
    per_day = delivered.groupBy("order_date").agg(
        F.sum("_pizzas").cast("bigint").alias("pizzas"),
        F.sum("_revenue").cast("bigint").alias("revenue"),
        F.sum("_extras").cast("bigint").alias("extras"),
        F.sum("distance").cast(DISTANCE_SUM).alias("distance_km"))
    profit = F.col("revenue").cast(MONEY) - F.lit(pay_per_km).cast(DecimalType(4, 2)) * F.col("distance_km")
    return per_day.withColumn("net_profit", profit.cast(MONEY))


def delivery_report(ratings_table: DataFrame, lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per rated order with lines: customer, courier, rating, times, speed, pizza count.

    ``ratings_table`` is the per-order ratings table (order_id, ratings).
    """
    rated = ratings_table.select("order_id", "ratings").join(deliveries, "order_id")
    # Lines of an order that disagree count for one order, placed by the earliest line's customer.
    first = F.min(F.struct("order_time", "customer_id"))
    per_order = lines.groupBy("order_id").agg(first.alias("_first"), F.count(F.lit(1)).alias("total_no_of_pizza_per_order"))
    joined = per_order.select("order_id", "_first.*", "total_no_of_pizza_per_order").join(rated, "order_id")
    return joined.select(
        "customer_id", "order_id", "runner_id", F.col("ratings").cast("int").alias("ratings"),
        "order_time", "pickup_time",
        minutes_crossed("order_time", "pickup_time").alias("time_between_order_and_pickup"),
        F.col("duration").alias("delivery_duration"),
        speed_column().alias("avg_speed_km_per_hr"),
        "total_no_of_pizza_per_order")


__all__ = ["revenue", "revenue_with_extras", "net_profit", "daily_revenue", "delivery_report",
           "delivered_orders"]
