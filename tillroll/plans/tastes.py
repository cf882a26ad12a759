"""What restaurant customers buy together, what else they may like, and how valuable they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.rounding import round_ratio
from tillroll.operators import task_count, totals_before
from tillroll.operators.baskets import distinct_baskets, item_counts, pair_counts
from tillroll.session import checkpoint_dir


# Members that one task scores: it holds a score for each of them and each product.
MEMBERS_PER_TASK = 1_000


def _on_menu(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    return purchases.join(menu.select("product_id"), "product_id", "left_semi")


def menu_item_pairs(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Products bought on one visit: support and lift of each pair.

    A visit is one customer on one day, and its basket the set of menu products
    bought.  Lift tells how much more often two products meet than chance
    would have it.
    """
    checkpoint_dir(purchases.sparkSession)
    baskets = distinct_baskets(_on_menu(purchases, menu), ["customer_id", "order_date"], "product_id").checkpoint()
    visits = baskets.agg(F.sum("baskets")).first()[0]
    single = item_counts(baskets)
    a, b = (single.toDF(f"product_{x}", f"visits_{x}") for x in "ab")
    both = pair_counts(baskets).toDF("product_a", "product_b", "visits_both")
    together, total = F.col("visits_both").cast("double"), F.lit(visits).cast("double")
    return both.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "visits_a", "visits_b", "visits_both", (together / total).alias("support"),
        (together * total / (F.col("visits_a").cast("double") * F.col("visits_b"))).alias("lift"))


def sales_by_month(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Monthly sales of each menu product, its share of the month, and its sales in the month before."""
    month = F.trunc("order_date", "month").alias("month")
    sold = purchases.groupBy(month, "product_id").agg(F.count(F.lit(1)).alias("items")).join(menu, "product_id")
    amount = (F.col("items") * F.col("price")).cast(DecimalType(38, 2))
    sold = sold.withColumn("amount", amount).withColumn("_cents", (F.col("amount") * 100).cast("bigint"))
    all_products, product = Window.partitionBy("month"), Window.partitionBy("product_id").orderBy("month")
    total = F.sum("_cents").over(all_products)
    follows = F.add_months(F.lag("month").over(product), 1) == F.col("month")
    return sold.withColumns({"_total": total, "_previous": F.when(follows, F.lag("amount").over(product))}).select(
        "month", "product_id", "product_name", "items", "amount",
        F.when(F.col("_total") != 0, round_ratio(F.col("_cents") * 100, F.col("_total"), 2)).alias("share"),
        F.col("_previous").alias("previous_amount"))


def menu_recommendations(purchases: DataFrame, members: DataFrame, menu: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` menu products for each member that they never bought, best first.

    Two products are similar if many customers bought both: the cosine of
    their buyers.  A product scores the sum of its similarities to all that
    the member bought.  Members with equal product sets get equal lists, so
    each set is scored once.  Tasks hold whole members, few enough for their
    scores to be summed in memory and ranked without a shuffle.
    """
    checkpoint_dir(purchases.sparkSession)
    bought = _on_menu(purchases, menu).groupBy("customer_id").agg(F.array_sort(F.collect_set("product_id")).alias("items")).checkpoint()
    sets = bought.groupBy("items").agg(F.count(F.lit(1)).alias("baskets"))
    buyers = item_counts(sets)
    a, b = buyers.toDF("a", "buyers_a"), buyers.toDF("b", "buyers_b")
    pairs = pair_counts(sets).join(a, "a").join(b, "b").withColumn(
        "similarity", F.col("baskets") / F.sqrt(F.col("buyers_a").cast("double") * F.col("buyers_b")))
    # each product is also paired with itself, to tell what a member already bought
    itself = buyers.select(F.col("item").alias("a"), F.col("item").alias("b"), F.lit(0.0).alias("similarity"))
    similar = pairs.select("a", "b", "similarity").union(pairs.select("b", "a", "similarity")).union(itself).checkpoint()

    own = bought.join(members.select("customer_id"), "customer_id", "left_semi")
    # the checkpoint keeps the numbers of the sets
    wanted = own.select("items").distinct().withColumn("set", F.monotonically_increasing_id()).checkpoint()
    dealt = wanted.repartition(task_count(wanted, rows_per_task=MEMBERS_PER_TASK), "set")
    scores = dealt.select("set", F.explode("items").alias("a")).join(F.broadcast(similar), "a") \
        .groupBy("set", "b").agg(F.sum("similarity").alias("score"), F.max(F.col("a") == F.col("b")).alias("owned")).where(~F.col("owned"))
    # sums of equal parts can differ in their last digits, so those don't decide the order
    ranked = F.array_sort(F.collect_list(F.struct((-F.round("score", 10)).alias("order"), F.col("b").alias("product_id"), "score")))
    best = scores.groupBy("set").agg(F.slice(ranked, 1, most).alias("best")).join(wanted, "set").select("items", "best")
    return own.join(best, "items").select("customer_id", F.posexplode("best").alias("position", "product")).select(
        "customer_id", (F.col("position") + 1).cast("int").alias("position"), "product.product_id", "product.score")


def _score(customers: DataFrame, total: int, measure: str, worst_first: Column, name: str) -> DataFrame:
    """Add ``name``, from 1 to 5 by the share of customers with a worse value of ``measure``.

    Customers are counted per value first, so the values are what is sorted.
    """
    values = customers.groupBy(measure).agg(F.count(F.lit(1)).alias("_customers"))
    worse = totals_before(values, [worst_first], F.col("_customers"), "_worse")
    score = 1 + F.floor(5 * F.col("_worse") / F.lit(total)).cast("int")
    return customers.join(worse.select(measure, score.alias(name)), measure)


def customer_segments(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every customer, each scored from 1 (worst) to 5."""
    checkpoint_dir(purchases.sparkSession)
    days = purchases.join(menu.select("product_id", "price"), "product_id", "left").groupBy("customer_id", "order_date") \
        .agg(F.sum("price").alias("amount"))
    customers = days.groupBy("customer_id").agg(F.max("order_date").alias("last"), F.count(F.lit(1)).alias("visits"),
                                                F.coalesce(F.sum("amount"), F.lit(0)).cast(DecimalType(38, 2)).alias("amount")).checkpoint()
    latest, total = customers.agg(F.max("last"), F.count(F.lit(1))).first()
    customers = customers.select("customer_id", F.datediff(F.lit(latest), "last").alias("recency_days"), "visits", "amount")
    for measure, order, name in (("recency_days", F.col("recency_days").desc(), "recency_score"),
                                 ("visits", F.col("visits"), "frequency_score"), ("amount", F.col("amount"), "spend_score")):
        customers = _score(customers, total, measure, order, name)
    return customers.select("customer_id", "recency_days", "visits", "amount", "recency_score", "frequency_score", "spend_score")
