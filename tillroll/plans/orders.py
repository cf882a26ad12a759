"""Order-volume analyses over pizza order lines, deliveries and pizza names.

Lines are pizza-grain with no line key; identical lines are separate pizzas.
"Delivered" means the order's delivery row has a NULL cancellation; lines
are restricted to delivered orders with a left-semi join, which never
multiplies lines and lets the optimizer drop the delivery columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.rounding import round_ratio
from tillroll.functions.timeparts import day_name, weekday_index
from tillroll.operators import period_counts

ORIGIN = "2021-01-01"
NO_CHANGES = "No Changes"
CHANGED = "At least 1 change"


def delivered_orders(deliveries: DataFrame) -> DataFrame:
    """Order ids whose delivery row has no cancellation."""
    return deliveries.where(F.col("cancellation").isNull()).select("order_id")


def delivered_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    return lines.join(delivered_orders(deliveries), "order_id", "left_semi")


def pizzas_ordered(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("count_pizza_order"))


def distinct_customers(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_distinct("customer_id").alias("count_distinct_customers"))


def distinct_orders(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_distinct("order_id").alias("count_distinct_orders"))


def successful_deliveries(deliveries: DataFrame) -> DataFrame:
    return (deliveries.where(F.col("cancellation").isNull())
            .agg(F.count(F.lit(1)).alias("count_successful_delivery")))


def successful_deliveries_per_runner(deliveries: DataFrame) -> DataFrame:
    return (deliveries.where(F.col("cancellation").isNull()).groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("count_successful_delivery")))


def delivered_by_type(lines: DataFrame, deliveries: DataFrame, names: DataFrame) -> DataFrame:
    """Delivered pizzas per pizza name (names compare exactly)."""
    per_pizza = delivered_lines(lines, deliveries).groupBy("pizza_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_pizza.join(names, "pizza_id").groupBy("pizza_name")
            .agg(F.sum("_n").alias("count_pizza_delivered")))


def customer_type_mix(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Pizzas ordered per customer and pizza name, cancelled orders included."""
    per_pizza = lines.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_pizza.join(names, "pizza_id").groupBy("customer_id", "pizza_name")
            .agg(F.sum("_n").alias("count_pizza_ordered")))


def largest_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Most lines in one delivered order (NULL when none)."""
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_order.join(delivered_orders(deliveries), "order_id", "left_semi")
            .agg(F.max("_n").alias("max_count_pizza_per_order")))


def change_label() -> F.Column:
    unchanged = F.col("exclusions").isNull() & F.col("extras").isNull()
    return F.when(unchanged, F.lit(NO_CHANGES)).otherwise(F.lit(CHANGED))


def change_split(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered pizzas per customer, split into unchanged and changed ones."""
    return (delivered_lines(lines, deliveries)
            .groupBy("customer_id", change_label().alias("change_on_pizza"))
            .agg(F.count(F.lit(1)).alias("count_pizza_delivered")))


def both_changes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered pizzas with both an exclusions and an extras list."""
    both = lines.where(F.col("exclusions").isNotNull() & F.col("extras").isNotNull())
    return (delivered_lines(both, deliveries)
            .agg(F.count(F.lit(1)).alias("count_pizza_delivered_both_exclusions_and_extras")))


def by_hour(lines: DataFrame) -> DataFrame:
    """Pizzas ordered per hour of day, in hour order."""
    return (lines.groupBy(F.hour("order_time").alias("order_hour"))
            .agg(F.count(F.lit(1)).alias("count_pizza")))


def by_weekday(lines: DataFrame) -> DataFrame:
    """Distinct orders per weekday, Sunday first."""
    return (lines.groupBy(weekday_index("order_time").alias("_dow"), day_name("order_time").alias("day_name"))
            .agg(F.count_distinct("order_id").alias("count_order"))
            .orderBy("_dow").select("day_name", "count_order"))


def heatmap_weekday_hour(lines: DataFrame) -> DataFrame:
    """Distinct orders and pizzas per (weekday, hour).

    Lines are first reduced to (order, weekday, hour) counts so the distinct
    count and the line count come from one aggregate.
    """
    per_order = (lines.groupBy("order_id", day_name("order_time").alias("day_name"),
                               F.hour("order_time").alias("order_hour"))
                 .agg(F.count(F.lit(1)).alias("_lines")))
    return (per_order.groupBy("day_name", "order_hour")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("_lines").alias("pizzas")))


def weekly_order_counts(lines: DataFrame) -> DataFrame:
    """Distinct orders per 7-day period from 2021-01-01."""
    per_order = lines.select("order_id", F.to_date("order_time").alias("_day")).distinct()
    return period_counts(per_order, "_day", ORIGIN, 7, out="week_start", count_alias="count_orders",
                         distinct="order_id")


def customer_order_summary(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per customer: orders, pizzas, delivered/cancelled orders, first/last time, distance.

    Lines are rolled up to order grain before the delivery join, so each
    order's distance counts once.
    """
    per_order = (lines.groupBy("customer_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.min("order_time").alias("_first"),
                      F.max("order_time").alias("_last")))
    status = deliveries.select("order_id", "cancellation", "distance",
                               F.lit(True).alias("_has_delivery"))
    joined = per_order.join(status, "order_id", "left")
    delivered = F.col("_has_delivery") & F.col("cancellation").isNull()
    cancelled = F.col("cancellation").isNotNull()
    tenths = F.when(delivered, (F.col("distance") * F.lit(10)).cast("bigint"))
    out = joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("pizzas"),
        F.count(F.when(delivered, F.lit(1))).alias("delivered"),
        F.count(F.when(cancelled, F.lit(1))).alias("cancelled"),
        F.min("_first").alias("first_order_time"),
        F.max("_last").alias("last_order_time"),
        F.sum(tenths).alias("_tenths"), F.count(tenths).alias("_measured"))
    return out.select("customer_id", "orders", "pizzas", "delivered", "cancelled", "first_order_time",
                      "last_order_time",
                      round_ratio(F.col("_tenths"), F.col("_measured") * F.lit(10), 2).alias("avg_distance"))


def approx_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++; each value counts once, however hot)."""
    return lines.agg(F.approx_count_distinct("customer_id", rsd=rsd).alias("approx_distinct_customers"))


def retention_by_cohort(lines: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again k months later.

    A customer's cohort is the month of their first order.  For every
    (cohort, months_since_first) with activity: ``customers`` ordering in
    that month, ``cohort_size`` and ``retention_pct`` (2 places, half away
    from zero).  Lines are reduced to distinct (customer, month) pairs by a
    partial aggregate first, so the busiest customer adds at most one row
    per month.
    """
    active = lines.select("customer_id", F.trunc(F.to_date("order_time"), "month").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    with_cohort = active.join(first, "customer_id")
    months_since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    per_offset = (with_cohort.groupBy("cohort_month", months_since.alias("months_since_first"))
                  .agg(F.count(F.lit(1)).alias("customers")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (per_offset.join(sizes, "cohort_month")
            .select("cohort_month", "months_since_first", "customers", "cohort_size",
                    round_ratio(F.col("customers") * F.lit(100), F.col("cohort_size"), 2).alias("retention_pct")))
