"""Ingredient analyses: recipe names, common changes, labels, ingredient lists, usage.

Exclusions, extras and recipes are comma-separated topping ids.  Lines
repeat the same few lists, and roughly half of all lines change nothing, so:

* per-line text (labels, ingredient lists) is computed once per distinct
  variant and joined back only to changed lines; unchanged lines take the
  per-pizza text through a join with the small pizza catalog;
* usage totals pre-aggregate lines by variant, explode only the distinct
  variants and weight each token by the variant's line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import (adjust_multiset, attach_by_variant, decode_list, exploded_ids, list_mode,
                                render_multiset)
from tillroll.plans.orders import delivered_lines

LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "order_time", "exclusions", "extras"]
VARIANT = ["pizza_id", "exclusions", "extras"]


def _unchanged() -> F.Column:
    return F.col("exclusions").isNull() & F.col("extras").isNull()


def recipe_names(recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Topping names of each named pizza in recipe order."""
    decoded = decode_list(recipes, "toppings", toppings, "topping_id", "topping_name", "name_list_of_ingredient")
    return (decoded.where(F.col("name_list_of_ingredient").isNotNull())
            .join(names, "pizza_id").select("pizza_name", "name_list_of_ingredient"))


def top_extra(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    return list_mode(lines, "extras", toppings, "topping_id", "topping_name", "most_common_extra")


def top_exclusion(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    return list_mode(lines, "exclusions", toppings, "topping_id", "topping_name", "most_common_exclusion")


def order_labels(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Every named line with ``<name>[ - Exclude <names>][ - Extra <names>]``."""
    named = lines.join(names, "pizza_id")
    pairs = named.where(~_unchanged()).select("exclusions", "extras").distinct()
    pairs = decode_list(pairs, "exclusions", toppings, "topping_id", "topping_name", "_excl")
    pairs = decode_list(pairs, "extras", toppings, "topping_id", "topping_name", "_extra")
    suffix = F.concat(F.coalesce(F.concat(F.lit(" - Exclude "), F.col("_excl")), F.lit("")),
                      F.coalesce(F.concat(F.lit(" - Extra "), F.col("_extra")), F.lit("")))
    pairs = pairs.select("exclusions", "extras", suffix.alias("_suffix"))
    labelled = attach_by_variant(named, pairs, ["exclusions", "extras"], ~_unchanged())
    label = F.concat(F.col("pizza_name"), F.coalesce(F.col("_suffix"), F.lit("")))
    return labelled.select(*LINE_COLUMNS, label.alias("order_item"))


def _recipe_tokens(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """(pizza_id, topping_id, topping_name) per known recipe token, repeats kept."""
    tokens = exploded_ids(recipes.select("pizza_id", "toppings"), "toppings", "topping_id")
    return tokens.join(toppings, "topping_id").select("pizza_id", "topping_id", "topping_name")


def _default_lists(recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per named pizza with a known recipe topping: every recipe token's name, sorted."""
    tokens = _recipe_tokens(recipes, toppings)
    ordered = F.array_sort(F.collect_list("topping_name"))
    defaults = tokens.groupBy("pizza_id").agg(F.array_join(ordered, ", ").alias("_default"))
    return defaults.join(names, "pizza_id")


def ingredient_lists(lines: DataFrame, recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Every line of a named pizza with a known recipe: ``<name>: 2xA, B, ...``.

    For a changed line each topping counts its recipe tokens, +1 if among the
    extras and -1 if among the exclusions (repeats within a list once); those
    above zero are listed, ``<n>x`` prefixed above one.  Unchanged lines, and
    changed lines where nothing stays positive, list every recipe token.
    """
    defaults = _default_lists(recipes, names, toppings)
    # A shuffle by pizza would leave most lines to the tasks of a few pizzas.
    catalogued = lines.join(F.broadcast(defaults), "pizza_id")
    variants = (catalogued.where(~_unchanged()).select(*VARIANT).distinct()
                .join(recipes.select("pizza_id", "toppings"), "pizza_id"))
    net = adjust_multiset(variants, VARIANT, "toppings", "extras", "exclusions", dedupe=True,
                          id_col="topping_id", qty_col="_qty")
    kept = net.where(F.col("_qty") > 0).join(toppings, "topping_id")
    rendered = render_multiset(kept, VARIANT, "topping_name", "_qty", "_changed")
    listed = attach_by_variant(catalogued, rendered, VARIANT, ~_unchanged())
    text = F.concat(F.col("pizza_name"), F.lit(": "), F.coalesce(F.col("_changed"), F.col("_default")))
    return listed.select(*LINE_COLUMNS, text.alias("ingredient_list"))


def _variant_usage(counted: DataFrame, keys: list[str], recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Net topping use from variant counts: recipe and extras tokens +1, exclusions -1, repeats counting."""
    with_recipe = counted.join(recipes.select("pizza_id", "toppings"), "pizza_id")
    # Tokens are expanded per variant but summed straight into (keys, topping).
    net = adjust_multiset(with_recipe, keys, "toppings", "extras", "exclusions",
                          dedupe=False, weight="_lines", id_col="topping_id", qty_col="_qty")
    return (net.join(toppings, "topping_id").groupBy(*keys, "topping_name")
            .agg(F.sum("_qty").cast("bigint").alias("total_qty")))


def ingredient_usage(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame,
                     toppings: DataFrame) -> DataFrame:
    """Net quantity of each topping over delivered lines whose pizza has a recipe."""
    counted = (delivered_lines(lines, deliveries).groupBy(*VARIANT)
               .agg(F.count(F.lit(1)).alias("_lines")))
    return _variant_usage(counted, [], recipes, toppings)


def usage_by_month(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame,
                   toppings: DataFrame) -> DataFrame:
    """Net topping use of delivered lines per calendar month of ordering."""
    month = F.trunc(F.to_date("order_time"), "month").alias("month")
    counted = (delivered_lines(lines, deliveries).groupBy(month, *VARIANT)
               .agg(F.count(F.lit(1)).alias("_lines")))
    return _variant_usage(counted, ["month"], recipes, toppings).select("month", "topping_name", "total_qty")


def cost_by_month(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame,
                  costs: DataFrame) -> DataFrame:
    """What the toppings of delivered pizzas cost, per month of ordering and pizza.

    Portions of toppings without a known cost add nothing and are counted apart.
    """
    keys = ["month", "pizza_id"]
    counted = delivered_lines(lines, deliveries).groupBy(F.trunc(F.to_date("order_time"), "month").alias("month"), *VARIANT) \
        .agg(F.count(F.lit(1)).alias("_lines")).join(recipes.select("pizza_id", "toppings"), "pizza_id")
    net = adjust_multiset(counted, keys, "toppings", "extras", "exclusions", dedupe=False, weight="_lines",
                          id_col="topping_id", qty_col="_qty")
    costed = net.join(toppings.select("topping_id"), "topping_id", "left_semi").join(costs, "topping_id", "left").groupBy(*keys).agg(
        F.sum(F.col("unit_cost") * F.col("_qty")).alias("_cost"), F.sum(F.when(F.col("unit_cost").isNull(), F.col("_qty"))).alias("_uncosted"))
    return counted.groupBy(*keys).agg(F.sum("_lines").cast("bigint").alias("pizzas")).join(costed, keys, "left").select(
        *keys, "pizzas", F.coalesce("_cost", F.lit(0)).cast("decimal(38,2)").alias("topping_cost"),
        F.coalesce("_uncosted", F.lit(0)).cast("bigint").alias("uncosted_portions"))


def top_extras(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """How often each known topping is an extra.

    Lines are counted per distinct extras list first, and only distinct lists
    are exploded.  That makes the counts exact for less than a sketch costs.
    """
    per_list = lines.where(F.col("extras").isNotNull()).groupBy("extras").agg(F.count(F.lit(1)).alias("_rows"))
    return (exploded_ids(per_list, "extras", "topping_id").join(toppings, "topping_id")
            .groupBy("topping_name").agg(F.sum("_rows").cast("bigint").alias("approx_count")))
