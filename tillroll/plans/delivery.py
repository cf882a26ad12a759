"""Courier and delivery-performance analyses.

Times carry no zone; minute and second differences count boundaries
crossed (see :mod:`tillroll.functions.timeparts`).  Averages and
percentages are rounded half away from zero from exact integer sums.
Pickup ranks are per courier and blocked by pickup day: the rank is the
courier's pickups on earlier days plus the rank within the day, so even a
courier with a large share of all deliveries is ranked in day-sized pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.rounding import round_ratio
from tillroll.functions.timeparts import minutes_crossed, seconds_crossed
from tillroll.operators import (date_spine, extreme_rows, least_squares,
                                period_counts, rank_within, rollup_then_join, success_rate)
from tillroll.plans.ratings import latest_ratings
from tillroll.plans.orders import ORIGIN

DISTANCE_SUM = DecimalType(38, 1)


def _delivered(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(F.col("cancellation").isNull())


def _order_times(lines: DataFrame) -> DataFrame:
    """The distinct (order_id, order_time) pairs."""
    return lines.select("order_id", "order_time").distinct()


def _order_starts(lines: DataFrame) -> DataFrame:
    """One row per order: its earliest time and its number of lines."""
    return lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"),
                                         F.count(F.lit(1)).alias("number_of_pizza_per_order"))


def _tenths(col: str = "distance") -> F.Column:
    return (F.col(col) * F.lit(10)).cast("bigint")


def weekly_signups(couriers: DataFrame) -> DataFrame:
    """Sign-ups per 7-day period from 2021-01-01; empty periods and earlier sign-ups omitted."""
    return period_counts(couriers, "registration_date", ORIGIN, 7, out="week_start",
                         count_alias="count_runners_signed_up")


def weekly_signups_filled(couriers: DataFrame) -> DataFrame:
    """As :func:`weekly_signups`, with every period up to the latest sign-up, empty ones at 0."""
    counts = weekly_signups(couriers)
    spine = date_spine(couriers, "registration_date", ORIGIN, 7, out="week_start")
    return (spine.join(counts, "week_start", "left")
            .select("week_start", F.coalesce("count_runners_signed_up", F.lit(0)).cast("bigint")
                    .alias("count_runners_signed_up")))


def pickup_minutes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes per courier over delivered orders, whole minutes."""
    joined = _order_times(lines).join(
        _delivered(deliveries).select("order_id", "runner_id", "pickup_time"), "order_id")
    minutes = minutes_crossed("order_time", "pickup_time")
    per_runner = joined.groupBy("runner_id").agg(F.sum(minutes).alias("_sum"), F.count(minutes).alias("_n"))
    return per_runner.select("runner_id", round_ratio("_sum", "_n", 0).alias("avg_time_needed_for_pickup_min"))


def prep_by_size(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean order-to-pickup seconds per order size (delivered orders), 2 places."""
    joined = rollup_then_join(lines, _delivered(deliveries).select("order_id", "pickup_time"), "order_id",
                              ["order_time"], [F.count(F.lit(1)).alias("number_of_pizza_per_order")])
    seconds = seconds_crossed("order_time", "pickup_time")
    per_size = (joined.groupBy("number_of_pizza_per_order")
                .agg(F.sum(seconds).alias("_sum"), F.count(seconds).alias("_n")))
    return per_size.select("number_of_pizza_per_order",
                           round_ratio("_sum", "_n", 2).alias("avg_time_needed_for_pickup_second"))


def customer_distance(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean delivered distance per customer, each order once, 2 places."""
    orders = lines.select("order_id", "customer_id").distinct()
    joined = orders.join(_delivered(deliveries).select("order_id", "distance"), "order_id")
    per_customer = joined.groupBy("customer_id").agg(F.sum(_tenths()).alias("_sum"),
                                                    F.count("distance").alias("_n"))
    return per_customer.select("customer_id",
                               round_ratio("_sum", F.col("_n") * F.lit(10), 2).alias("avg_distance_per_customer"))


def duration_range(deliveries: DataFrame) -> DataFrame:
    """Longest minus shortest duration over all delivery rows."""
    return deliveries.agg((F.max("duration") - F.min("duration")).cast("int").alias("max_duration_diff_in_min"))


def _pickup_rank(df: DataFrame, alias: str) -> DataFrame:
    return rank_within(df, ["runner_id"], "pickup_time", alias, block=F.to_date)


def duration_extremes(deliveries: DataFrame) -> DataFrame:
    """Rows at the longest or shortest duration, with the courier's pickup rank over all rows."""
    ranked = _pickup_rank(deliveries, "number_of_pickup")
    return (extreme_rows(ranked, "duration", which="both")
            .select("order_id", "runner_id", "distance", "duration", "number_of_pickup"))


def speed_column(places: int | None = 2) -> F.Column:
    """km/h = distance / (duration / 60); NULL for NULL inputs or zero duration.

    Rounded exactly from tenths of a km: speed = 6 * tenths / duration.
    """
    usable = F.col("distance").isNotNull() & F.col("duration").isNotNull() & (F.col("duration") != 0)
    if places is None:
        return F.when(usable, F.col("distance").cast("double") * F.lit(60.0) / F.col("duration"))
    return F.when(usable, round_ratio(_tenths() * F.lit(6), F.col("duration"), places))


def speed(deliveries: DataFrame) -> DataFrame:
    """Speed of each delivered order with the courier's pickup rank among delivered orders."""
    ranked = _pickup_rank(_delivered(deliveries), "number_of_pickup")
    return ranked.select("number_of_pickup", "runner_id", "distance", "duration",
                         speed_column().alias("speed_km_per_hour"))


def runner_success_rate(deliveries: DataFrame) -> DataFrame:
    """Percentage of each courier's orders that were not cancelled, 2 places."""
    return (success_rate(deliveries, ["runner_id"], "cancellation", "successful_delivery_percentage")
            .select("runner_id", "successful_delivery_percentage"))


def cancellations(deliveries: DataFrame) -> DataFrame:
    """Cancelled orders of couriers whose rounded success rate is below 100, ranked by pickup."""
    below = (runner_success_rate(deliveries)
             .where(F.col("successful_delivery_percentage") < F.lit(100.0)).select("runner_id"))
    cancelled = (deliveries.where(F.col("cancellation").isNotNull())
                 .join(below, "runner_id", "left_semi"))
    ranked = _pickup_rank(cancelled, "number_of_cancellation")
    return ranked.select("runner_id", "order_id", "cancellation", "number_of_cancellation")


def cancellation_reasons(deliveries: DataFrame) -> DataFrame:
    """Cancelled orders per normalised reason (trimmed, lower-cased): count, couriers, share."""
    cancelled = deliveries.where(F.col("cancellation").isNotNull())
    total = cancelled.agg(F.count(F.lit(1))).scalar()
    per_reason = (cancelled.groupBy(F.lower(F.trim(F.col("cancellation"))).alias("reason"))
                  .agg(F.count(F.lit(1)).alias("cancelled_orders"),
                       F.count_distinct("runner_id").alias("runners")))
    return per_reason.withColumn("share", round_ratio(F.col("cancelled_orders") * F.lit(100), total, 2))


def prep_time_fit(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Least-squares line of order-to-pickup seconds against pizzas per order."""
    sizes = _order_starts(lines)
    delivered = (_delivered(deliveries).where(F.col("pickup_time").isNotNull())
                 .select("order_id", "pickup_time"))
    points = sizes.join(delivered, "order_id").select(
        F.col("number_of_pizza_per_order").alias("x"),
        seconds_crossed("order_time", "pickup_time").alias("y"))
    return least_squares(points, "x", "y").select("n", "slope", "intercept", "r2")


def speed_trend(deliveries: DataFrame) -> DataFrame:
    """Per courier, the least-squares slope of speed against pickup rank."""
    usable = (_delivered(deliveries)
              .where(F.col("distance").isNotNull() & (F.col("duration") > 0) & F.col("pickup_time").isNotNull()))
    ranked = _pickup_rank(usable, "x").withColumn("y", speed_column(places=None))
    return least_squares(ranked, "x", "y", keys=["runner_id"]).select("runner_id", "n", "slope")


def runner_scorecard(couriers: DataFrame, deliveries: DataFrame, lines: DataFrame,
                     ratings: DataFrame) -> DataFrame:
    """One row per courier: orders, delivered, success %, pickup minutes, distance, rating."""
    delivered = F.col("cancellation").isNull()
    per_runner = deliveries.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(delivered, F.lit(1))).alias("delivered"),
        F.sum(F.when(delivered, F.col("distance"))).cast(DISTANCE_SUM).alias("total_distance"))
    pickups = _order_starts(lines).join(
        _delivered(deliveries).where(F.col("pickup_time").isNotNull())
        .select("order_id", "runner_id", "pickup_time"), "order_id")
    minutes = minutes_crossed("order_time", "pickup_time")
    per_runner_pickup = pickups.groupBy("runner_id").agg(F.sum(minutes).alias("_min_sum"),
                                                         F.count(minutes).alias("_min_n"))
    # One join both keeps delivered orders and brings the courier (order_id is unique in
    # deliveries, so grouping by (order_id, runner_id) is grouping by order).
    valid = (ratings.where(F.col("ratings").between(1, 5))
             .join(_delivered(deliveries).select("order_id", "runner_id"), "order_id"))
    rated = (valid.groupBy("order_id", "runner_id").agg(F.max(F.struct("rated_at", "ratings")).alias("_w"))
             .select("runner_id", F.col("_w.ratings").alias("ratings")))
    per_runner_rating = rated.groupBy("runner_id").agg(F.sum("ratings").alias("_r_sum"),
                                                       F.count("ratings").alias("_r_n"))
    out = (couriers.select("runner_id", "registration_date")
           .join(per_runner, "runner_id", "left")
           .join(per_runner_pickup, "runner_id", "left")
           .join(per_runner_rating, "runner_id", "left"))
    return out.select(
        "runner_id", "registration_date",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"),
        round_ratio(F.col("delivered") * F.lit(100), F.col("orders"), 2).alias("success_pct"),
        round_ratio("_min_sum", "_min_n", 0).alias("avg_pickup_min"),
        "total_distance",
        round_ratio("_r_sum", "_r_n", 2).alias("avg_rating"))


def pickup_minute_quantiles(lines: DataFrame, deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of pickup minutes per courier.

    ``percentile_approx`` keeps a bounded-size quantile summary per courier
    (rank error at most n / accuracy), merged across partitions.
    """
    pickups = _order_starts(lines).join(
        _delivered(deliveries).where(F.col("pickup_time").isNotNull())
        .select("order_id", "runner_id", "pickup_time"), "order_id")
    minutes = minutes_crossed("order_time", "pickup_time")
    q = F.percentile_approx(minutes, [0.5, 0.9], accuracy)
    return (pickups.groupBy("runner_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("runner_id", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def courier_daily_load(deliveries: DataFrame) -> DataFrame:
    """Per courier and pickup day: orders handed over, delivered orders and delivered distance.

    Rows without a pickup time have no day and are left out.  One aggregate
    over (courier, day) - partial aggregation keeps even the busiest courier
    spread across tasks.
    """
    delivered = F.col("cancellation").isNull()
    return (deliveries.where(F.col("pickup_time").isNotNull())
            .groupBy("runner_id", F.to_date("pickup_time").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(delivered, F.lit(1))).alias("delivered"),
                 F.sum(F.when(delivered, F.col("distance"))).cast(DISTANCE_SUM).alias("distance_km")))


def rating_trend(ratings: DataFrame, deliveries: DataFrame, days: int = 28) -> DataFrame:
    """Per courier and rating day: ratings given that day and the rolling mean over ``days`` days.

    Each delivered order counts with its latest valid rating, dated by when
    it was given.  Ratings are summed per (courier, day) first, and the
    rolling window runs over those daily rows - one per day a courier was
    rated - so its size is bounded by the calendar, not by the courier's
    volume.  The mean is rounded to 2 places, half away from zero.
    """
    latest = latest_ratings(ratings, deliveries).join(
        _delivered(deliveries).select("order_id", "runner_id"), "order_id")
    daily = (latest.groupBy("runner_id", F.to_date("rated_at").alias("rated_date"))
             .agg(F.count(F.lit(1)).alias("ratings"), F.sum("ratings").alias("_sum")))
    day_number = F.datediff(F.col("rated_date"), F.lit("1970-01-01").cast("date"))
    recent = Window.partitionBy("runner_id").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.select("runner_id", "rated_date", "ratings",
                        round_ratio(F.sum("_sum").over(recent), F.sum("ratings").over(recent), 2)
                        .alias("rolling_avg_rating"))
