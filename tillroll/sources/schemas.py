"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring one) fixes column types
at the edge, so a file written with a different physical type fails fast
rather than silently changing results downstream.
"""

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DINER_MENU = _schema(("product_id", LongType()), ("product_name", StringType()),
                     ("price", DecimalType(10, 2)))
DINER_MEMBERS = _schema(("customer_id", StringType()), ("join_date", DateType()))
DINER_PURCHASES = _schema(("customer_id", StringType()), ("order_date", DateType()),
                          ("product_id", LongType()))

PIZZA_TOPPINGS = _schema(("topping_id", LongType()), ("topping_name", StringType()))
PIZZA_TOPPING_COSTS = _schema(("topping_id", LongType()), ("unit_cost", DecimalType(6, 2)))
PIZZA_NAMES = _schema(("pizza_id", LongType()), ("pizza_name", StringType()))
PIZZA_RECIPES = _schema(("pizza_id", LongType()), ("toppings", StringType()))
PIZZA_COURIERS = _schema(("runner_id", LongType()), ("registration_date", DateType()))
PIZZA_ORDER_LINES = _schema(("order_id", LongType()), ("customer_id", LongType()),
                            ("pizza_id", LongType()), ("exclusions", StringType()),
                            ("extras", StringType()), ("order_time", TimestampNTZType()))
PIZZA_DELIVERIES = _schema(("order_id", LongType()), ("runner_id", LongType()),
                           ("pickup_time", TimestampNTZType()), ("distance", DecimalType(5, 1)),
                           ("duration", IntegerType()), ("cancellation", StringType()))
RUNNER_RATINGS = _schema(("order_id", LongType()), ("ratings", IntegerType()),
                         ("rated_at", TimestampNTZType()))

SCHEMAS = {
    "diner_menu": DINER_MENU,
    "diner_members": DINER_MEMBERS,
    "diner_purchases": DINER_PURCHASES,
    "pizza_toppings": PIZZA_TOPPINGS,
    "pizza_topping_costs": PIZZA_TOPPING_COSTS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_couriers": PIZZA_COURIERS,
    "pizza_order_lines": PIZZA_ORDER_LINES,
    "pizza_deliveries": PIZZA_DELIVERIES,
    "runner_ratings": RUNNER_RATINGS,
}
