"""Restaurant spend and loyalty analyses over purchases, menu and members.

Purchases are item-grain with no line key: identical rows are separate
items and always count.  Ids and names compare exactly (case and trailing
spaces matter).

One customer can hold a large share of all purchases.  Joins with the
members table therefore never take raw purchase rows: purchases are first
counted per (customer, date, product), dealt out by customer and date into
tasks of bounded size, and row-level reports join back on
(customer, date), which spreads any customer over their purchase days.
Per-customer extremes and ranks are aggregates or windows over those
day-level rows, bounded by the calendar, not by data volume.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.operators import (asof_anchor, extreme_rows, first_per_group, flag_since_anchor,
                                rule_weighted_sum, task_count)

MONEY = DecimalType(38, 2)
# Points per currency unit, and the doubled rate for the named product.
BASE_RATE = 10
BONUS_RATE = 20
BONUS_PRODUCT_NAME = "sushi"
# January promotion: doubled rate on join day and the six days after it, and for this product id.
PROMO_DAYS = 7
PROMO_PRODUCT_ID = 2


def _menu_prices(menu: DataFrame) -> DataFrame:
    return menu.select("product_id", "product_name", "price")


def _daily_items(purchases: DataFrame, tasks: int | None = None) -> DataFrame:
    """Purchases counted per (customer, date, product): ``_n`` identical rows.

    One task holds all rows of a customer's day, so sums per day need no other shuffle.
    """
    dealt = purchases.repartition(tasks or task_count(purchases), "customer_id", "order_date")
    return dealt.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("_n"))


def total_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Sum of menu prices per customer over purchases of known products."""
    return (purchases.select("customer_id", "product_id")
            .join(menu.select("product_id", "price"), "product_id")
            .groupBy("customer_id")
            .agg(F.sum("price").cast(MONEY).alias("total_amount")))


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase dates per customer."""
    return (purchases.groupBy("customer_id")
            .agg(F.count_distinct("order_date").alias("number_of_day")))


def first_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's first item: earliest date, then lowest product_id (NULL last).

    The choice is made over all purchases; a chosen product missing from the
    menu gives the customer no row.
    """
    first = first_per_group(
        purchases, ["customer_id"],
        [F.col("order_date"), F.col("product_id").isNull(), F.col("product_id")],
        ["product_id"])
    return (first.join(menu.select("product_id", "product_name"), "product_id")
            .select("customer_id", F.col("product_name").alias("first_ordered_product")))


def top_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Products bought the most times overall, ties kept.

    The maximum is taken over every product_id group (NULL and off-menu ids
    included); only menu products at that maximum are returned.
    """
    counts = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("sales_count"))
    top = extreme_rows(counts, "sales_count", which="max")
    return top.join(menu.select("product_id", "product_name"), "product_id") \
        .select("product_name", "sales_count")


def favourite_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought products, ties kept, sorted by customer."""
    counts = purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    top = extreme_rows(counts, "_n", keys=["customer_id"], which="max")
    return (top.join(menu.select("product_id", "product_name"), "product_id")
            .select("customer_id", "product_name"))


def first_after_join(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Items bought on each member's first purchase day strictly after joining."""
    rows = asof_anchor(purchases, members, "customer_id", "order_date", "join_date",
                       direction="forward", inclusive=False)
    return rows.join(menu.select("product_id", "product_name"), "product_id") \
        .select("customer_id", "product_name")


def last_before_join(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Items bought on each member's last purchase day on or before joining."""
    rows = asof_anchor(purchases, members, "customer_id", "order_date", "join_date",
                       direction="backward", inclusive=True)
    return rows.join(menu.select("product_id", "product_name"), "product_id") \
        .select("customer_id", "product_name")


def pre_member_spend(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Item count and spend per member strictly before joining, highest spend first."""
    before = (_daily_items(purchases).join(members, "customer_id")
              .where(F.col("order_date") < F.col("join_date"))
              .join(menu.select("product_id", "price"), "product_id"))
    return (before.groupBy("customer_id")
            .agg(F.sum("_n").cast("bigint").alias("item_count"),
                 F.sum(F.col("price") * F.col("_n")).cast(MONEY).alias("amount_spent")))


def points(purchases: DataFrame, menu: DataFrame, bonus_name: str = BONUS_PRODUCT_NAME) -> DataFrame:
    """Loyalty points of every customer: 10 per unit of price, 20 for the bonus product name."""
    priced = purchases.select("customer_id", "product_id").join(_menu_prices(menu), "product_id", "left")
    out = rule_weighted_sum(priced, ["customer_id"], "price",
                            [(F.col("product_name") == F.lit(bonus_name), BONUS_RATE)], BASE_RATE,
                            "total_point")
    return out.withColumn("total_point", F.col("total_point").cast(MONEY))


def points_ledger(purchases: DataFrame, menu: DataFrame, bonus_name: str = BONUS_PRODUCT_NAME) -> DataFrame:
    """Points that each customer earned per purchase day, and the balance after it."""
    tasks = task_count(purchases)
    priced = _daily_items(purchases, tasks).join(_menu_prices(menu), "product_id", "left") \
        .withColumn("_amount", F.col("price") * F.col("_n"))
    earned = rule_weighted_sum(priced, ["customer_id", "order_date"], "_amount",
                               [(F.col("product_name") == F.lit(bonus_name), BONUS_RATE)], BASE_RATE, "_points")
    upto = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    day = earned.select("customer_id", "order_date", F.coalesce("_points", F.lit(0)).cast(MONEY).alias("points_earned"))
    return day.repartition(tasks, "customer_id").withColumn("balance", F.sum("points_earned").over(upto).cast(MONEY))


def _promo_points(member_purchases: DataFrame, menu: DataFrame) -> DataFrame:
    priced = (member_purchases.join(_menu_prices(menu), "product_id", "left")
              .withColumn("_amount", F.col("price") * F.col("_n")))
    days_in = F.datediff(F.col("order_date"), F.col("join_date"))
    rules = [(days_in.between(0, PROMO_DAYS - 1), BONUS_RATE),
             (F.col("product_id") == F.lit(PROMO_PRODUCT_ID), BONUS_RATE)]
    out = rule_weighted_sum(priced, ["customer_id"], "_amount", rules, BASE_RATE, "jan_point")
    return out.withColumn("jan_point", F.col("jan_point").cast(MONEY))


def promo_points(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Members' January points (any year): doubled in their first week and for product 2."""
    january = _daily_items(purchases.where(F.month("order_date") == F.lit(1)))
    return _promo_points(january.join(members, "customer_id"), menu)


def promo_points_for_year(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                          year: int = 2023) -> DataFrame:
    """Members' points for January of one year; the date range reaches the Parquet scan."""
    first, last = datetime.date(year, 1, 1), datetime.date(year, 1, 31)
    january = _daily_items(purchases.where(F.col("order_date").between(F.lit(first), F.lit(last))))
    return _promo_points(january.join(members, "customer_id"), menu)


def member_flag(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases of known products with name, price and a Y/N membership flag."""
    priced = purchases.join(_menu_prices(menu), "product_id")
    flagged = flag_since_anchor(priced, members, "customer_id", "order_date", "join_date")
    return flagged.select("customer_id", "order_date", "product_name", "price", "member")


def member_rank(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase with its flag and, for member-time rows, the rank of its date.

    The rank is 1 plus the number of the customer's member-time rows on
    earlier dates (ties share a rank, gaps follow).  Flag and rank are
    computed once per (customer, date) - a running sum of row counts over the
    customer's days - and joined back to the purchases on (customer, date).
    """
    days = (purchases.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
            .join(members.select("customer_id", "join_date"), "customer_id", "left"))
    is_member = F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date"))
    earlier = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    ranked = days.select(
        "customer_id", "order_date",
        F.when(is_member, F.lit("Y")).otherwise(F.lit("N")).alias("member"),
        F.when(is_member, F.lit(1) + F.coalesce(F.sum(F.when(is_member, F.col("_n"))).over(earlier), F.lit(0)))
        .cast("int").alias("ranking"))
    priced = purchases.join(_menu_prices(menu), "product_id", "left")
    return (priced.join(ranked, ["customer_id", "order_date"], "left")
            .select("customer_id", "order_date", "product_name", "price",
                    F.coalesce(F.col("member"), F.lit("N")).alias("member"), "ranking"))


def customer_profile(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One row per purchasing customer: spend, visit days, points and membership.

    Purchases are reduced to (customer, date, product) counts, priced and
    summed per (customer, date).  Only these days are dealt out by customer,
    flagged and summed again, so a busy customer takes no more room than the
    calendar has days.
    """
    tasks = task_count(purchases)
    priced = _daily_items(purchases, tasks).join(_menu_prices(menu), "product_id", "left")
    rate = F.when(F.col("product_name") == F.lit(BONUS_PRODUCT_NAME), F.lit(BONUS_RATE)) \
        .otherwise(F.lit(BASE_RATE))
    per_day = priced.groupBy("customer_id", "order_date").agg(
        F.sum(F.col("price") * F.col("_n")).alias("_spend"),
        F.sum(F.col("price") * rate * F.col("_n")).alias("_points"))
    joined = members.select("customer_id", "join_date").repartition(tasks, "customer_id")
    per_day = (per_day.repartition(tasks, "customer_id").join(joined, "customer_id", "left")
               .groupBy("customer_id", "order_date", "join_date")
               .agg(F.sum("_spend").alias("_spend"), F.sum("_points").alias("_points")))
    before = F.col("join_date").isNotNull() & (F.col("order_date") < F.col("join_date"))
    return (per_day.groupBy("customer_id").agg(
        F.sum("_spend").cast(MONEY).alias("total_amount"),
        F.count(F.lit(1)).alias("number_of_day"),
        F.sum("_points").cast(MONEY).alias("total_point"),
        F.when(F.max(F.col("join_date").isNotNull()), F.lit("Y")).otherwise(F.lit("N")).alias("is_member"),
        F.max("join_date").alias("join_date"),
        F.sum(F.when(before, F.col("_spend"))).cast(MONEY).alias("pre_member_amount")))


def cohort_weekly_spend(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Member spend by join-cohort week (Monday on or before joining) and weeks since joining."""
    joined = (_daily_items(purchases).join(members, "customer_id")
              .where(F.col("order_date") >= F.col("join_date"))
              .join(menu.select("product_id", "price"), "product_id", "left"))
    # Monday on or before the join date (dayofweek: Sunday=1 ... Saturday=7).
    cohort = F.date_sub(F.col("join_date"), F.pmod(F.dayofweek("join_date") + F.lit(5), F.lit(7)))
    offset = F.floor(F.datediff(F.col("order_date"), F.col("join_date")) / F.lit(7)).cast("int")
    per_customer = (joined.groupBy(cohort.alias("cohort_week"), offset.alias("week_offset"), "customer_id")
                    .agg(F.sum(F.col("price") * F.col("_n")).alias("_amount")))
    return (per_customer.groupBy("cohort_week", "week_offset")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("_amount").cast(MONEY).alias("amount")))


def member_monthly_spend(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Members' spend, items and visit days per calendar month, split by before/after joining.

    ``period`` is 'before' for purchases dated before the join date and
    'member' from the join date on.  Unknown products and NULL prices add no
    spend but still count as items and visits.
    """
    joined = (_daily_items(purchases).join(members, "customer_id")
              .join(menu.select("product_id", "price"), "product_id", "left"))
    period = F.when(F.col("order_date") < F.col("join_date"), F.lit("before")).otherwise(F.lit("member"))
    month = F.trunc(F.col("order_date"), "month").alias("month")
    per_customer = (joined.groupBy(month, period.alias("period"), "customer_id")
                    .agg(F.sum("_n").alias("_items"), F.count_distinct("order_date").alias("_days"),
                         F.sum(F.col("price") * F.col("_n")).alias("_amount")))
    return (per_customer.groupBy("month", "period")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("_items").cast("bigint").alias("items"),
                 F.sum("_days").cast("bigint").alias("visit_days"), F.sum("_amount").cast(MONEY).alias("amount")))


def approx_daily_customers(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per purchase day (HyperLogLog++, ~1% standard error)."""
    return purchases.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd=rsd).alias("approx_customers"))
