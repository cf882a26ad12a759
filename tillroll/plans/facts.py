"""One row per pizza order, and whether lines, deliveries and ratings agree about it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from tillroll.functions.tokens import list_tokens, token_id
from tillroll.operators import latest_per_key
from tillroll.plans.pricing import MONEY, PAY_PER_KM, price_column
from tillroll.plans.ratings import MAX_RATING, MIN_RATING
from tillroll.sources.schemas import PIZZA_DELIVERIES, PIZZA_ORDER_LINES
from tillroll.sources.store import TableStore
from tillroll.sources.versions import VersionedTable

FACTS_TABLE = "pizza_order_facts"
FACTS_SCHEMA = StructType([
    StructField("order_id", LongType()), StructField("customer_id", LongType()), StructField("order_time", TimestampNTZType()),
    StructField("pizzas", LongType()), StructField("status", StringType()), StructField("runner_id", LongType()),
    StructField("distance", DecimalType(5, 1)), StructField("ratings", IntegerType()), StructField("revenue", LongType()),
    StructField("courier_pay", MONEY), StructField("profit", MONEY)])


def order_facts(lines: DataFrame, deliveries: DataFrame, names: DataFrame, ratings: DataFrame,
                pay_per_km: Decimal = PAY_PER_KM) -> DataFrame:
    """One row per order with lines: who, when, outcome, rating, revenue, courier pay and profit.

    An order is ``delivered``, ``cancelled`` or, without a delivery row,
    ``unassigned``; only delivered ones earn, cost or are rated.
    """
    first = F.min(F.struct("order_time", "customer_id"))
    per_order = lines.join(names, "pizza_id", "left").groupBy("order_id").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("pizzas"), F.sum(F.coalesce(price_column(), F.lit(0))).alias("_revenue"))
    outcome = F.when(F.col("cancellation").isNull(), "delivered").otherwise("cancelled")
    outcomes = deliveries.select("order_id", "runner_id", "distance", outcome.alias("_outcome"))
    rated = latest_per_key(ratings.where(F.col("ratings").between(MIN_RATING, MAX_RATING)), "order_id", "rated_at", "ratings")
    joined = per_order.join(outcomes, "order_id", "left").join(rated.select("order_id", "ratings"), "order_id", "left")
    status = F.coalesce("_outcome", F.lit("unassigned"))

    def if_delivered(value, otherwise=None):
        return F.when(status == "delivered", value).otherwise(F.lit(otherwise))

    pay = F.coalesce(F.lit(pay_per_km).cast(DecimalType(4, 2)) * F.col("distance"), F.lit(0))
    facts = joined.select(
        "order_id", "_first.customer_id", "_first.order_time", "pizzas", status.alias("status"), "runner_id", "distance",
        if_delivered(F.col("ratings")).cast("int").alias("ratings"), if_delivered(F.col("_revenue"), 0).cast("bigint").alias("revenue"),
        if_delivered(pay, 0).cast(MONEY).alias("courier_pay"))
    return facts.withColumn("profit", (F.col("revenue") - F.col("courier_pay")).cast(MONEY))


def build_order_facts(store: TableStore, *tables: DataFrame) -> DataFrame:
    """Publish the facts as a new snapshot of their table, and read it.  Readers keep the last one until it is complete."""
    table = VersionedTable(store, FACTS_TABLE, FACTS_SCHEMA)
    table.publish(order_facts(*tables))
    return table.read()


def order_problems(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Disagreements between the three tables: one row per order and ``problem``.

    The tables are counted into one row per order by a single shuffle.
    """
    missing = [F.lit(None).cast(t) for t in ("bigint", "timestamp_ntz", "timestamp_ntz")]

    def part(rows: DataFrame, source: str, customer=missing[0], time=missing[1], pickup=missing[2]) -> DataFrame:
        return rows.select("order_id", F.lit(source).alias("source"), customer.alias("customer"), time.alias("time"), pickup.alias("pickup"))

    together = part(lines, "lines", F.col("customer_id"), F.col("order_time")) \
        .union(part(deliveries, "deliveries", pickup=F.col("pickup_time"))).union(part(ratings, "ratings"))
    orders = together.groupBy("order_id").agg(
        *[F.bool_or(F.col("source") == s).alias(s) for s in ("lines", "deliveries", "ratings")],
        (F.min("customer") != F.max("customer")).alias("mixed_customer"), (F.min("time") != F.max("time")).alias("mixed_time"),
        (F.min("pickup") < F.min("time")).alias("early_pickup"))
    checks = {
        "no_delivery": F.col("lines") & ~F.col("deliveries"),
        "no_lines": F.col("deliveries") & ~F.col("lines"),
        "unknown_order": ~F.col("lines") & ~F.col("deliveries"),
        **{name: F.col(name) for name in ("mixed_customer", "mixed_time", "early_pickup")},
    }
    found = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))
    return orders.select("order_id", F.explode(found).alias("problem"))


def reconcile_orders(store: TableStore, lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Write the problems, and the lines and deliveries of orders that have none; return the problems."""
    store.write(order_problems(lines, deliveries, ratings), "pizza_order_problems")
    problems = store.read("pizza_order_problems", "order_id long, problem string")
    faulty = problems.select("order_id").distinct()
    for rows, name, schema in ((lines, "pizza_order_lines_agreed", PIZZA_ORDER_LINES), (deliveries, "pizza_deliveries_agreed", PIZZA_DELIVERIES)):
        store.write(rows.join(faulty, "order_id", "left_anti").select(*schema.fieldNames()), name)
    return problems


def custom_pizzas(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """How often each pizza is ordered with the same toppings removed and added.

    Lists that name the same toppings count together, whatever their order,
    spacing and repeats.  Each distinct list is read once.
    """
    changed = lines.where(F.col("exclusions").isNotNull() | F.col("extras").isNotNull()) \
        .groupBy("pizza_id", "exclusions", "extras", "customer_id").agg(F.count(F.lit(1)).alias("_lines"))
    lists = changed.select(F.explode(F.array("exclusions", "extras")).alias("_list")).where(F.col("_list").isNotNull()).distinct()
    named = lists.select("_list", F.explode(list_tokens(F.col("_list"))).alias("_token")) \
        .select("_list", token_id(F.col("_token")).alias("topping_id")).join(toppings.select("topping_id"), "topping_id", "left_semi")
    sets = named.groupBy("_list").agg(F.array_join(F.array_sort(F.collect_set("topping_id")).cast("array<string>"), ", ").alias("_set"))
    for column, name in (("exclusions", "removed"), ("extras", "added")):
        changed = changed.join(sets.toDF(column, name), column, "left").withColumn(name, F.coalesce(name, F.lit("")))
    per_customer = changed.where("removed != '' or added != ''").groupBy("pizza_id", "removed", "added", "customer_id") \
        .agg(F.sum("_lines").alias("_lines"))
    return per_customer.groupBy("pizza_id", "removed", "added").agg(
        F.sum("_lines").cast("bigint").alias("pizzas"), F.count("customer_id").alias("customers"))
