"""Ingest checks: validate input rows, keep the clean ones and quarantine the rest.

Every check gives each input row one outcome.  Accepted rows go unchanged to
the clean table, the others with their reason to the quarantine table, so the
two always add up to the input.  Reasons are checked in a fixed order and the
first that applies wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.tokens import is_integer_token, list_tokens, token_id
from tillroll.operators import attach_by_variant, repeat_rows, task_count
from tillroll.sources.store import TableStore

LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]
DELIVERY_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation"]
RATING_COLUMNS = ["order_id", "ratings", "rated_at"]
PURCHASE_COLUMNS = ["customer_id", "order_date", "product_id"]


def _first_reason(*checks: tuple[F.Column, str]) -> F.Column:
    expr = None
    for failed, reason in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def quarantine_name(name: str) -> str:
    return f"{name}_quarantine"


def write_classified(store: TableStore, name: str, classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write rows without a ``reason`` to the clean table ``name`` and the rest to its quarantine table."""
    accepted = classified.where(F.col("reason").isNull()).drop("reason")
    rejected = classified.where(F.col("reason").isNotNull())
    store.write(accepted, name)
    store.write(rejected, quarantine_name(name))
    return store.read(name, accepted.schema), store.read(quarantine_name(name), rejected.schema)


def classify_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    known = menu.select("product_id", F.lit(True).alias("_known"))
    joined = purchases.join(known, "product_id", "left")
    return joined.select(*PURCHASE_COLUMNS,
                         _first_reason((F.col("_known").isNull(), "unknown_product")).alias("reason"))


def ingest_diner(store: TableStore, purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Load the restaurant tables; purchases of unknown products go to quarantine."""
    store.write(menu, "diner_menu")
    store.write(members, "diner_members")
    _, quarantine = write_classified(store, "diner_purchases_clean", classify_purchases(purchases, menu))
    return quarantine.select(*PURCHASE_COLUMNS, "reason")


def _list_status(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per distinct list text: whether it holds a non-integer token or an unknown id."""
    lists = (lines.select(F.col("exclusions").alias("_list"))
             .union(lines.select(F.col("extras").alias("_list")))
             .where(F.col("_list").isNotNull()).distinct())
    tokens = lists.select("_list", F.explode(list_tokens(F.col("_list"))).alias("_tok"))
    known = toppings.select(F.col("topping_id").alias("_id"), F.lit(True).alias("_known"))
    checked = (tokens.withColumn("_id", token_id(F.col("_tok")))
               .join(known, "_id", "left")
               .select("_list", (~is_integer_token(F.col("_tok"))).alias("_bad"),
                       (is_integer_token(F.col("_tok")) & F.col("_known").isNull()).alias("_unknown")))
    return checked.groupBy("_list").agg(F.max("_bad").alias("_bad"), F.max("_unknown").alias("_unknown"))


def classify_order_lines(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Reason per line: unknown_pizza, bad_token, unknown_topping (first that applies) or NULL.

    Token checks run once per distinct list text.  Lines without any list -
    the bulk of the data - skip that join entirely.
    """
    known_pizza = names.select("pizza_id", F.lit(True).alias("_named"))
    named = lines.join(known_pizza, "pizza_id", "left")
    has_list = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    status = _list_status(lines, toppings)
    pairs = lines.where(has_list).select("exclusions", "extras").distinct()
    excl = status.select(F.col("_list").alias("exclusions"), F.col("_bad").alias("_bad_x"),
                         F.col("_unknown").alias("_unk_x"))
    extra = status.select(F.col("_list").alias("extras"), F.col("_bad").alias("_bad_e"),
                          F.col("_unknown").alias("_unk_e"))
    pair_status = (pairs.join(excl, "exclusions", "left").join(extra, "extras", "left")
                   .select("exclusions", "extras",
                           (F.coalesce("_bad_x", F.lit(False)) | F.coalesce("_bad_e", F.lit(False))).alias("_bad"),
                           (F.coalesce("_unk_x", F.lit(False)) | F.coalesce("_unk_e", F.lit(False))).alias("_unknown")))
    checked = attach_by_variant(named, pair_status, ["exclusions", "extras"], has_list)
    reason = _first_reason((F.col("_named").isNull(), "unknown_pizza"), (F.col("_bad"), "bad_token"),
                           (F.col("_unknown"), "unknown_topping"))
    return checked.select(*LINE_COLUMNS, reason.alias("reason"))


def validate_order_lines(store: TableStore, lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    _, quarantine = write_classified(store, "pizza_order_lines_clean",
                                     classify_order_lines(lines, names, toppings))
    return quarantine.select(*LINE_COLUMNS, "reason")


def classify_deliveries(deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    # Few ids are unknown, so that list is joined rather than all couriers: a busy courier stays spread out.
    unknown = (deliveries.select("runner_id").distinct().join(couriers, "runner_id", "left_anti")
               .select(F.col("runner_id").alias("_id"), F.lit(True).alias("_unknown")))
    joined = deliveries.join(unknown, F.col("runner_id").eqNullSafe(F.col("_id")), "left")
    incomplete = F.col("cancellation").isNull() & (
        F.col("pickup_time").isNull() | F.col("distance").isNull() | F.col("duration").isNull())
    reason = _first_reason((F.col("_unknown"), "unknown_runner"), (incomplete, "incomplete_delivery"),
                           (F.col("duration") == F.lit(0), "zero_duration"))
    return joined.select(*DELIVERY_COLUMNS, reason.alias("reason"))


def validate_deliveries(store: TableStore, deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    _, quarantine = write_classified(store, "pizza_deliveries_clean", classify_deliveries(deliveries, couriers))
    return quarantine.select(*DELIVERY_COLUMNS, "reason")


def classify_ratings(ratings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Reason per submission: unknown_order, not_delivered, out_of_range, duplicate, or NULL.

    Of n identical otherwise-valid submissions one is accepted and n-1 are
    duplicates: rows are counted per distinct (order, rating, time) and reason,
    and the rejected copies are regenerated from the count in bounded chunks,
    so no group is ever collected into one array.  Both tables are dealt out by
    order into tasks of bounded size, which join and count without another
    shuffle.
    """
    tasks = task_count(ratings, deliveries)
    status = deliveries.select("order_id", F.lit(True).alias("_exists"), F.col("cancellation").alias("_cancel"))
    joined = ratings.repartition(tasks, "order_id").join(status.repartition(tasks, "order_id"), "order_id", "left")
    reason = _first_reason((F.col("_exists").isNull(), "unknown_order"),
                           (F.col("_cancel").isNotNull(), "not_delivered"),
                           (F.col("ratings").isNull() | ~F.col("ratings").between(1, 5), "out_of_range"))
    counted = (joined.select(*RATING_COLUMNS, reason.alias("_reason")).groupBy(*RATING_COLUMNS, "_reason")
               .agg(F.count(F.lit(1)).alias("_copies")))
    valid = F.col("_reason").isNull()
    accepted = counted.where(valid).select(*RATING_COLUMNS, F.lit(None).cast("string").alias("reason"))
    # The reason is never NULL here, so a reader of accepted rows skips this part, and one of rejected rows the other.
    rejected = counted.select(*RATING_COLUMNS, F.coalesce("_reason", F.lit("duplicate")).alias("reason"),
                              F.when(valid, F.col("_copies") - 1).otherwise(F.col("_copies")).alias("_rejected"))
    return accepted.unionByName(repeat_rows(rejected, "_rejected"))


def validate_ratings(store: TableStore, ratings: DataFrame, deliveries: DataFrame) -> DataFrame:
    _, quarantine = write_classified(store, "runner_ratings_clean", classify_ratings(ratings, deliveries))
    return quarantine.select(*RATING_COLUMNS, "reason")


def catalog_problems(names: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Disagreements between pizza names, recipes and toppings, one row per problem."""
    no_recipe = (names.join(recipes, "pizza_id", "left_anti")
                 .select("pizza_id", F.lit("no_recipe").alias("problem"), F.lit(None).cast("string").alias("topping_token")))
    no_name = (recipes.join(names, "pizza_id", "left_anti")
               .select("pizza_id", F.lit("no_name").alias("problem"), F.lit(None).cast("string").alias("topping_token")))
    tokens = recipes.select("pizza_id", F.explode(list_tokens(F.col("toppings"))).alias("_tok"))
    known = toppings.select(F.col("topping_id").alias("_id"), F.lit(True).alias("_known"))
    checked = tokens.withColumn("_id", token_id(F.col("_tok"))).join(known, "_id", "left")
    unknown = (checked.where(F.col("_known").isNull()).select("pizza_id", "_tok").distinct()
               .select("pizza_id", F.lit("unknown_topping").alias("problem"), F.col("_tok").alias("topping_token")))
    repeated = (checked.where(F.col("_id").isNotNull()).groupBy("pizza_id", "_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.min(F.regexp_replace("_tok", " ", "")).alias("_text"))
                .where(F.col("_n") > 1)
                .select("pizza_id", F.lit("repeated_topping").alias("problem"), F.col("_text").alias("topping_token")))
    return no_recipe.unionByName(no_name).unionByName(unknown).unionByName(repeated)


def check_catalog(store: TableStore, names: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    problems = catalog_problems(names, recipes, toppings)
    store.write(problems, "pizza_catalog_problems")
    return store.read("pizza_catalog_problems", problems.schema)
