"""Entry points: one function per report, each taking ``(spark, folder)``.

``folder`` holds the input tables as ``<table>.parquet``.  Each job reads
the tables it needs with their declared schemas and returns the report as a
lazy DataFrame.  Jobs that maintain tables write them under
:func:`tillroll.session.output_root` for that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import delivery, facts, fleet, ingredients, loyalty, menu, orders, pricing, quality, ratings, tastes
from tillroll.plans.batches import run_analyses, run_steps
from tillroll.session import output_root
from tillroll.sources import TableStore, read_table, read_tables, stream_table
from tillroll.streaming import deliveries as stream_deliveries
from tillroll.streaming import order_lines as stream_lines


def store_for(spark: SparkSession, folder: str) -> TableStore:
    return TableStore(spark, output_root(spark, folder))


def _diner(spark, folder):
    return read_tables(spark, folder, "diner_purchases", "diner_menu", "diner_members")


# Restaurant spend and loyalty ------------------------------------------------------------

def total_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Total spent per customer: sum of menu prices of their purchases."""
    purchases, menu_, _ = _diner(spark, folder)
    return loyalty.total_spend(purchases, menu_)


def visit_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchase days per customer."""
    return loyalty.visit_days(read_table(spark, folder, "diner_purchases"))


def first_item(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first item: earliest day, lowest product id."""
    purchases, menu_, _ = _diner(spark, folder)
    return loyalty.first_item(purchases, menu_)


def top_item(spark: SparkSession, folder: str) -> DataFrame:
    """Most purchased menu product(s) overall, ties kept."""
    purchases, menu_, _ = _diner(spark, folder)
    return loyalty.top_item(purchases, menu_)


def favourite_item(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most purchased product(s), ties kept."""
    purchases, menu_, _ = _diner(spark, folder)
    return loyalty.favourite_item(purchases, menu_).orderBy("customer_id")


def first_after_join(spark: SparkSession, folder: str) -> DataFrame:
    """Items each member bought on their first purchase day after joining."""
    purchases, menu_, members = _diner(spark, folder)
    return loyalty.first_after_join(purchases, members, menu_)


def last_before_join(spark: SparkSession, folder: str) -> DataFrame:
    """Items each member bought on their last purchase day on or before joining."""
    purchases, menu_, members = _diner(spark, folder)
    return loyalty.last_before_join(purchases, members, menu_)


def pre_member_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Items and spend of each member before joining, highest spend first."""
    purchases, menu_, members = _diner(spark, folder)
    return loyalty.pre_member_spend(purchases, members, menu_).orderBy(F.col("amount_spent").desc_nulls_last())


def points(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty points per customer: 10 per unit of price, 20 for sushi."""
    purchases, menu_, _ = _diner(spark, folder)
    return loyalty.points(purchases, menu_)


def promo_points(spark: SparkSession, folder: str) -> DataFrame:
    """Members' January points with first-week and product-2 doubling."""
    purchases, menu_, members = _diner(spark, folder)
    return loyalty.promo_points(purchases, members, menu_)


def promo_points_for_year(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Members' points for January of one year (default 2023)."""
    purchases, menu_, members = _diner(spark, folder)
    return loyalty.promo_points_for_year(purchases, members, menu_, year)


def member_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases with name, price and a Y/N flag for membership at the time."""
    purchases, menu_, members = _diner(spark, folder)
    return loyalty.member_flag(purchases, menu_, members)


def member_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with its membership flag and member-time date rank."""
    purchases, menu_, members = _diner(spark, folder)
    return loyalty.member_rank(purchases, menu_, members)


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per restaurant customer: spend, visit days, points, membership."""
    purchases, menu_, members = _diner(spark, folder)
    return loyalty.customer_profile(purchases, menu_, members)


def member_cohort_weekly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Member spend by join-cohort week and weeks since joining."""
    purchases, menu_, members = _diner(spark, folder)
    return loyalty.cohort_weekly_spend(purchases, members, menu_)


def member_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Members' monthly spend, items and visit days before and after joining."""
    purchases, menu_, members = _diner(spark, folder)
    return loyalty.member_monthly_spend(purchases, members, menu_).orderBy("month", "period")


def approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct restaurant customers per day."""
    return loyalty.approx_daily_customers(read_table(spark, folder, "diner_purchases"))


def _loyalty_analyses(purchases, menu_, members):
    return [
        ("diner_01_total_spend", lambda: loyalty.total_spend(purchases, menu_)),
        ("diner_02_visit_days", lambda: loyalty.visit_days(purchases)),
        ("diner_03_first_item", lambda: loyalty.first_item(purchases, menu_)),
        ("diner_04_top_item", lambda: loyalty.top_item(purchases, menu_)),
        ("diner_05_favourite_item", lambda: loyalty.favourite_item(purchases, menu_)),
        ("diner_06_first_after_join", lambda: loyalty.first_after_join(purchases, members, menu_)),
        ("diner_07_last_before_join", lambda: loyalty.last_before_join(purchases, members, menu_)),
        ("diner_08_pre_member_spend", lambda: loyalty.pre_member_spend(purchases, members, menu_)),
        ("diner_09_points", lambda: loyalty.points(purchases, menu_)),
        ("diner_10_promo_points", lambda: loyalty.promo_points(purchases, members, menu_)),
        ("diner_11_member_flag", lambda: loyalty.member_flag(purchases, menu_, members)),
        ("diner_12_member_rank", lambda: loyalty.member_rank(purchases, menu_, members)),
    ]


def loyalty_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Whole spend-and-loyalty job: the twelve restaurant reports, each written as a table."""
    purchases, menu_, members = _diner(spark, folder)
    return run_analyses(store_for(spark, folder), _loyalty_analyses(purchases, menu_, members))


# Pizza order volume ----------------------------------------------------------------------

def _lines(spark, folder):
    return read_table(spark, folder, "pizza_order_lines")


def _lines_deliveries(spark, folder):
    return read_tables(spark, folder, "pizza_order_lines", "pizza_deliveries")


def pizzas_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pizzas ordered, cancelled orders included."""
    return orders.pizzas_ordered(_lines(spark, folder))


def distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct pizza customers."""
    return orders.distinct_customers(_lines(spark, folder))


def distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct pizza orders."""
    return orders.distinct_orders(_lines(spark, folder))


def successful_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Number of delivered orders."""
    return orders.successful_deliveries(read_table(spark, folder, "pizza_deliveries"))


def successful_deliveries_per_runner(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders per courier."""
    return orders.successful_deliveries_per_runner(read_table(spark, folder, "pizza_deliveries"))


def delivered_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered pizzas per pizza name."""
    lines, deliveries = _lines_deliveries(spark, folder)
    return orders.delivered_by_type(lines, deliveries, read_table(spark, folder, "pizza_names"))


def customer_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Pizzas ordered per customer and pizza name."""
    return (orders.customer_type_mix(_lines(spark, folder), read_table(spark, folder, "pizza_names"))
            .orderBy("customer_id", "pizza_name"))


def largest_order(spark: SparkSession, folder: str) -> DataFrame:
    """Most pizzas in one delivered order."""
    return orders.largest_order(*_lines_deliveries(spark, folder))


def change_split(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered pizzas per customer with and without changes."""
    return orders.change_split(*_lines_deliveries(spark, folder)).orderBy("customer_id", "change_on_pizza")


def both_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered pizzas with both exclusions and extras."""
    return orders.both_changes(*_lines_deliveries(spark, folder))


def by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Pizzas ordered per hour of day."""
    return orders.by_hour(_lines(spark, folder)).orderBy("order_hour")


def by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per weekday, Sunday first."""
    return orders.by_weekday(_lines(spark, folder))


def order_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and pizzas per weekday and hour."""
    return orders.heatmap_weekday_hour(_lines(spark, folder))


def weekly_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per 7-day period from 2021-01-01."""
    return orders.weekly_order_counts(_lines(spark, folder)).orderBy("week_start")


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pizza customer: orders, pizzas, outcomes, times, distance."""
    return orders.customer_order_summary(*_lines_deliveries(spark, folder))


def customer_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-order-month cohort of pizza customers ordering again k months later."""
    return orders.retention_by_cohort(_lines(spark, folder)).orderBy("cohort_month", "months_since_first")


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct pizza customers."""
    return orders.approx_customers(_lines(spark, folder))


def metrics_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Whole order-volume job: the ten order reports, each written as a table."""
    lines, deliveries = _lines_deliveries(spark, folder)
    names = read_table(spark, folder, "pizza_names")
    analyses = [
        ("pizza_a01_pizzas_ordered", lambda: orders.pizzas_ordered(lines)),
        ("pizza_a02_distinct_customers", lambda: orders.distinct_customers(lines)),
        ("pizza_a03_deliveries", lambda: orders.successful_deliveries(deliveries)),
        ("pizza_a04_delivered_by_type", lambda: orders.delivered_by_type(lines, deliveries, names)),
        ("pizza_a05_customer_type_mix", lambda: orders.customer_type_mix(lines, names)),
        ("pizza_a06_largest_order", lambda: orders.largest_order(lines, deliveries)),
        ("pizza_a07_change_split", lambda: orders.change_split(lines, deliveries)),
        ("pizza_a08_both_changes", lambda: orders.both_changes(lines, deliveries)),
        ("pizza_a09_by_hour", lambda: orders.by_hour(lines)),
        ("pizza_a10_by_weekday", lambda: orders.by_weekday(lines)),
    ]
    return run_analyses(store_for(spark, folder), analyses)


# Couriers and deliveries -----------------------------------------------------------------

def _deliveries(spark, folder):
    return read_table(spark, folder, "pizza_deliveries")


def weekly_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Courier sign-ups per 7-day period; empty periods omitted."""
    return delivery.weekly_signups(read_table(spark, folder, "pizza_couriers")).orderBy("week_start")


def weekly_signups_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Courier sign-ups per 7-day period with empty periods at zero."""
    return delivery.weekly_signups_filled(read_table(spark, folder, "pizza_couriers")).orderBy("week_start")


def pickup_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Average order-to-pickup minutes per courier."""
    return delivery.pickup_minutes(*_lines_deliveries(spark, folder)).orderBy("runner_id")


def prep_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Average order-to-pickup seconds per order size."""
    return delivery.prep_by_size(*_lines_deliveries(spark, folder)).orderBy("number_of_pizza_per_order")


def customer_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Average delivery distance per customer."""
    return delivery.customer_distance(*_lines_deliveries(spark, folder))


def duration_range(spark: SparkSession, folder: str) -> DataFrame:
    """Longest minus shortest delivery duration."""
    return delivery.duration_range(_deliveries(spark, folder))


def duration_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries at the longest or shortest duration with pickup rank."""
    return delivery.duration_extremes(_deliveries(spark, folder))


def speed(spark: SparkSession, folder: str) -> DataFrame:
    """Speed of each delivered order with the courier's pickup rank."""
    return delivery.speed(_deliveries(spark, folder))


def success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of each courier's orders not cancelled."""
    return delivery.runner_success_rate(_deliveries(spark, folder))


def cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled orders of couriers below 100% success, ranked by pickup."""
    return delivery.cancellations(_deliveries(spark, folder))


def cancellation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled orders per normalised reason with courier count and share."""
    return delivery.cancellation_reasons(_deliveries(spark, folder))


def prep_time_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of pickup seconds against pizzas per order."""
    return delivery.prep_time_fit(*_lines_deliveries(spark, folder))


def runner_speed_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier, the least-squares trend of speed over successive pickups."""
    return delivery.speed_trend(_deliveries(spark, folder))


def courier_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, deliveries and distance per courier per pickup day."""
    return delivery.courier_daily_load(_deliveries(spark, folder))


def courier_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per courier per day with the 28-day rolling mean rating."""
    ratings_, deliveries = read_tables(spark, folder, "runner_ratings", "pizza_deliveries")
    return delivery.rating_trend(ratings_, deliveries)


def runner_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per courier: orders, success, pickup minutes, distance, rating."""
    couriers, deliveries, lines, ratings_ = read_tables(
        spark, folder, "pizza_couriers", "pizza_deliveries", "pizza_order_lines", "runner_ratings")
    return delivery.runner_scorecard(couriers, deliveries, lines, ratings_)


def pickup_minute_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of pickup minutes per courier."""
    return delivery.pickup_minute_quantiles(*_lines_deliveries(spark, folder))


def experience_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Whole courier job: the nine delivery reports, each written as a table."""
    couriers, deliveries, lines = read_tables(spark, folder, "pizza_couriers", "pizza_deliveries",
                                              "pizza_order_lines")
    analyses = [
        ("pizza_b01_weekly_signups", lambda: delivery.weekly_signups(couriers)),
        ("pizza_b02_pickup_minutes", lambda: delivery.pickup_minutes(lines, deliveries)),
        ("pizza_b03_prep_by_size", lambda: delivery.prep_by_size(lines, deliveries)),
        ("pizza_b04_customer_distance", lambda: delivery.customer_distance(lines, deliveries)),
        ("pizza_b05_duration_range", lambda: delivery.duration_range(deliveries)),
        ("pizza_b05_duration_extremes", lambda: delivery.duration_extremes(deliveries)),
        ("pizza_b06_speed", lambda: delivery.speed(deliveries)),
        ("pizza_b07_success_rate", lambda: delivery.runner_success_rate(deliveries)),
        ("pizza_b07_cancellations", lambda: delivery.cancellations(deliveries)),
    ]
    return run_analyses(store_for(spark, folder), analyses)


# Ingredients ------------------------------------------------------------------------------

def _catalog(spark, folder):
    return read_tables(spark, folder, "pizza_names", "pizza_recipes", "pizza_toppings")


def recipe_names(spark: SparkSession, folder: str) -> DataFrame:
    """Topping names of each pizza in recipe order."""
    names, recipes, toppings = _catalog(spark, folder)
    return ingredients.recipe_names(recipes, names, toppings)


def top_extra(spark: SparkSession, folder: str) -> DataFrame:
    """Most commonly added extra topping."""
    return ingredients.top_extra(_lines(spark, folder), read_table(spark, folder, "pizza_toppings"))


def top_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Most commonly excluded topping."""
    return ingredients.top_exclusion(_lines(spark, folder), read_table(spark, folder, "pizza_toppings"))


def order_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Readable label of every order line: pizza, exclusions and extras."""
    names, _, toppings = _catalog(spark, folder)
    return ingredients.order_labels(_lines(spark, folder), names, toppings)


def ingredient_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Alphabetical ingredient list of every order line with 2x prefixes."""
    names, recipes, toppings = _catalog(spark, folder)
    return ingredients.ingredient_lists(_lines(spark, folder), recipes, names, toppings)


def ingredient_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Net quantity of each topping over delivered pizzas, most used first."""
    _, recipes, toppings = _catalog(spark, folder)
    lines, deliveries = _lines_deliveries(spark, folder)
    return ingredients.ingredient_usage(lines, deliveries, recipes, toppings).orderBy(F.col("total_qty").desc())


def topping_usage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Net topping use of delivered pizzas per month."""
    _, recipes, toppings = _catalog(spark, folder)
    lines, deliveries = _lines_deliveries(spark, folder)
    return ingredients.usage_by_month(lines, deliveries, recipes, toppings)


def approx_top_extras(spark: SparkSession, folder: str) -> DataFrame:
    """Extra toppings above 0.5% of all extras, with their counts."""
    return ingredients.top_extras(_lines(spark, folder), read_table(spark, folder, "pizza_toppings"))


def ingredient_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Whole ingredient job: the six ingredient reports, each written as a table."""
    names, recipes, toppings = _catalog(spark, folder)
    lines, deliveries = _lines_deliveries(spark, folder)
    analyses = [
        ("pizza_c01_recipes", lambda: ingredients.recipe_names(recipes, names, toppings)),
        ("pizza_c02_top_extra", lambda: ingredients.top_extra(lines, toppings)),
        ("pizza_c03_top_exclusion", lambda: ingredients.top_exclusion(lines, toppings)),
        ("pizza_c04_order_label", lambda: ingredients.order_labels(lines, names, toppings)),
        ("pizza_c05_ingredient_list", lambda: ingredients.ingredient_lists(lines, recipes, names, toppings)),
        ("pizza_c06_ingredient_usage", lambda: ingredients.ingredient_usage(lines, deliveries, recipes, toppings)),
    ]
    return run_analyses(store_for(spark, folder), analyses)


# Pricing, ratings and menu changes -----------------------------------------------------------

def revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered revenue at fixed pizza prices."""
    lines, deliveries = _lines_deliveries(spark, folder)
    return pricing.revenue(lines, deliveries, read_table(spark, folder, "pizza_names"))


def revenue_with_extras(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered revenue plus 1 per extra topping."""
    lines, deliveries = _lines_deliveries(spark, folder)
    return pricing.revenue_with_extras(lines, deliveries, read_table(spark, folder, "pizza_names"))


def net_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered revenue minus courier pay per km."""
    lines, deliveries = _lines_deliveries(spark, folder)
    return pricing.net_profit(lines, deliveries, read_table(spark, folder, "pizza_names"))


def daily_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day: delivered pizzas, revenue, extras, distance, profit."""
    lines, deliveries = _lines_deliveries(spark, folder)
    return pricing.daily_revenue(lines, deliveries, read_table(spark, folder, "pizza_names"))


def ratings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the courier ratings table: one valid rating per delivered order."""
    ratings_, deliveries = read_tables(spark, folder, "runner_ratings", "pizza_deliveries")
    return ratings.rebuild_ratings_table(store_for(spark, folder), ratings_, deliveries)


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the ratings table, then reports from what was written."""
    store = store_for(spark, folder)
    ratings_, deliveries, lines = read_tables(spark, folder, "runner_ratings", "pizza_deliveries",
                                              "pizza_order_lines")
    table = ratings.rebuild_ratings_table(store, ratings_, deliveries)
    store.write(pricing.delivery_report(table, lines, deliveries), "delivery_report")
    return store.read("delivery_report").orderBy("order_id")


def add_product(spark: SparkSession, folder: str) -> DataFrame:
    """Add the Supreme pizza to the names table unless present."""
    return menu.add_product(store_for(spark, folder), read_table(spark, folder, "pizza_names"))


def add_recipe(spark: SparkSession, folder: str) -> DataFrame:
    """Add a recipe listing every topping for the new pizza unless present."""
    _, recipes, toppings = _catalog(spark, folder)
    return menu.add_recipe(store_for(spark, folder), recipes, toppings)


def ratings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Initial ratings load, then merge of later submissions; latest valid wins."""
    ratings_, deliveries = read_tables(spark, folder, "runner_ratings", "pizza_deliveries")
    return ratings.upsert_ratings(store_for(spark, folder), ratings_, deliveries)


def pricing_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Whole pricing job: revenue, ratings table, report, profit, menu extension."""
    store = store_for(spark, folder)
    lines, deliveries, ratings_ = read_tables(spark, folder, "pizza_order_lines", "pizza_deliveries",
                                              "runner_ratings")
    names, recipes, toppings = _catalog(spark, folder)
    # Revenue and profit read the input names, so they never see the added pizza; the report
    # reads the ratings table written by the step before it.
    steps = [
        [("pizza_d01_revenue", lambda: pricing.revenue(lines, deliveries, names)),
         ("pizza_d02_revenue_with_extras", lambda: pricing.revenue_with_extras(lines, deliveries, names)),
         ("pizza_d03_ratings_table", lambda: ratings.rebuild_ratings_table(store, ratings_, deliveries))],
        [("pizza_d04_delivery_report",
          lambda: pricing.delivery_report(ratings.read_ratings_table(store), lines, deliveries)),
         ("pizza_d05_net_profit", lambda: pricing.net_profit(lines, deliveries, names))],
        [("pizza_e01_add_product", lambda: menu.add_product(store, names)),
         ("pizza_e02_add_recipe", lambda: menu.add_recipe(store, recipes, toppings))],
    ]
    return run_steps(store, steps)


# Ingest checks ------------------------------------------------------------------------------

def ingest_diner_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load restaurant tables; quarantine purchases of unknown products."""
    purchases, menu_, members = _diner(spark, folder)
    return quality.ingest_diner(store_for(spark, folder), purchases, menu_, members)


def ingest_pizza_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Report disagreements between pizza names, recipes and toppings."""
    names, recipes, toppings = _catalog(spark, folder)
    return quality.check_catalog(store_for(spark, folder), names, recipes, toppings)


def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine order lines with unknown pizzas, bad tokens or unknown toppings."""
    names, _, toppings = _catalog(spark, folder)
    return quality.validate_order_lines(store_for(spark, folder), _lines(spark, folder), names, toppings)


def validate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine deliveries with unknown couriers, missing data or zero duration."""
    return quality.validate_deliveries(store_for(spark, folder), _deliveries(spark, folder),
                                       read_table(spark, folder, "pizza_couriers"))


def validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid, undelivered, out-of-range or duplicate ratings."""
    ratings_, deliveries = read_tables(spark, folder, "runner_ratings", "pizza_deliveries")
    return quality.validate_ratings(store_for(spark, folder), ratings_, deliveries)


# Streaming -----------------------------------------------------------------------------------

def stream_order_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order lines through validation into a clean table."""
    names, _, toppings = _catalog(spark, folder)
    return stream_lines.ingest_order_lines(store_for(spark, folder),
                                           stream_table(spark, folder, "pizza_order_lines"), names, toppings)


def stream_hourly_pizza_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream pizzas and orders per clock hour, late lines included."""
    return stream_lines.hourly_pizza_counts(store_for(spark, folder),
                                            stream_table(spark, folder, "pizza_order_lines"))


def stream_topping_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Stream running net topping use of delivered pizzas."""
    _, recipes, toppings = _catalog(spark, folder)
    return stream_lines.topping_usage(store_for(spark, folder), stream_table(spark, folder, "pizza_order_lines"),
                                      _deliveries(spark, folder), recipes, toppings)


def stream_runner_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Stream running success rate per courier."""
    return stream_deliveries.runner_success_rate(store_for(spark, folder),
                                                 stream_table(spark, folder, "pizza_deliveries"))


def stream_ratings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream rating submissions into a per-order latest-rating table."""
    return stream_deliveries.ratings_upsert(store_for(spark, folder), stream_table(spark, folder, "runner_ratings"),
                                            _deliveries(spark, folder))


# Planning and analysis across orders -----------------------------------------------------------

def fleet_hourly_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Most deliveries on the road at one moment of each clock hour."""
    return fleet.hourly_peak(_deliveries(spark, folder))


def delivery_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from order to doorstep of the latest orders, by a model trained on earlier ones."""
    return fleet.delivery_time_forecast(store_for(spark, folder), *_lines_deliveries(spark, folder))


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order fact table: one row per order with outcome, rating, revenue and profit."""
    lines, deliveries = _lines_deliveries(spark, folder)
    names, ratings_ = read_tables(spark, folder, "pizza_names", "runner_ratings")
    return facts.build_order_facts(store_for(spark, folder), lines, deliveries, names, ratings_)


def reconcile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Disagreements between lines, deliveries and ratings; orders without any are passed on."""
    return facts.reconcile_orders(store_for(spark, folder), *_lines_deliveries(spark, folder),
                                  read_table(spark, folder, "runner_ratings"))


def custom_pizza_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """How often each pizza is ordered with the same toppings removed and added."""
    return facts.custom_pizzas(_lines(spark, folder), read_table(spark, folder, "pizza_toppings"))


def menu_item_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Menu products bought together on one visit, with support and lift."""
    purchases, menu_, _ = _diner(spark, folder)
    return tastes.menu_item_pairs(purchases, menu_)


def member_menu_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five menu products that each member never bought but similar customers buy."""
    purchases, menu_, members = _diner(spark, folder)
    return tastes.menu_recommendations(purchases, members, menu_)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every restaurant customer scored from 1 to 5 on recency, frequency and spend."""
    purchases, menu_, _ = _diner(spark, folder)
    return tastes.customer_segments(purchases, menu_)


def slow_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier and day, delivered orders that took over 45 minutes to the doorstep."""
    return fleet.slow_deliveries(*_lines_deliveries(spark, folder))


def topping_cost_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of the toppings of delivered pizzas per month and pizza."""
    _, recipes, toppings = _catalog(spark, folder)
    return ingredients.cost_by_month(*_lines_deliveries(spark, folder), recipes, toppings,
                                     read_table(spark, folder, "pizza_topping_costs"))


def points_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Points account of every customer: points earned per purchase day and the balance."""
    purchases, menu_, _ = _diner(spark, folder)
    return loyalty.points_ledger(purchases, menu_)


def menu_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales of each menu product with its share and its previous month."""
    purchases, menu_, _ = _diner(spark, folder)
    return tastes.sales_by_month(purchases, menu_)
