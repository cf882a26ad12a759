"""Jobs that maintain tables: reruns replace or skip, never duplicate."""

from __future__ import annotations

import collections

import pytest

from tillroll import jobs
from tillroll.plans import ratings
from tillroll.sources import read_tables
from tillroll.jobs import store_for


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_menu_extension_is_idempotent(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = _bag(jobs.add_product(spark, folder))
    second = _bag(jobs.add_product(spark, folder))
    assert first == second and (3, "Supreme") in first
    recipes = jobs.add_recipe(spark, folder)
    assert recipes.where("pizza_id = 3").count() == 1
    row = recipes.where("pizza_id = 3").collect()[0]
    assert row["toppings"] == ", ".join(str(i) for i in range(1, 41))
    once = _bag(recipes)
    assert _bag(jobs.add_recipe(spark, folder)) == once


def test_ratings_table_rebuild_and_upsert(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = _bag(jobs.ratings_table(spark, folder))
    assert first == _bag(jobs.ratings_table(spark, folder))
    upserted = jobs.ratings_upsert(spark, folder)
    ratings_, deliveries = read_tables(spark, folder, "runner_ratings", "pizza_deliveries")
    expected = ratings.latest_ratings(ratings_, deliveries)
    assert _bag(upserted) == _bag(expected)
    # Merging the same submissions again changes nothing.
    store = store_for(spark, folder)
    again = ratings.merge_submissions(store, ratings.MERGED_TABLE, ratings.valid_submissions(ratings_, deliveries)
                                      .select("order_id", "ratings", "rated_at"))
    assert _bag(again) == _bag(expected)


def test_merge_rewrites_only_touched_order_ranges(spark, tmp_path):
    import datetime as dt
    from pyspark.sql import functions as F
    from tillroll.sources import TableStore
    store = TableStore(spark, str(tmp_path))
    t = dt.datetime(2022, 1, 1)
    # Made-up submissions: orders 0-299 in three ranges of 100 ids.
    first = spark.createDataFrame([(i, 3, t) for i in range(300)], "order_id long, ratings int, rated_at timestamp_ntz")
    bucket = F.floor(F.col("order_id") / 100).cast("bigint").alias("bucket")
    ratings.merged_table(store).publish(first.select("*", bucket))

    def files():
        table = ratings.merged_table(store).read()
        found = {}
        for r in table.select(bucket, F.input_file_name().alias("f")).distinct().collect():
            found.setdefault(r["bucket"], set()).add(r["f"])
        return found

    before = files()
    updates = spark.createDataFrame([(5, 5, t + dt.timedelta(days=1)), (7, 1, t - dt.timedelta(days=1)),
                                     (450, 4, t)], "order_id long, ratings int, rated_at timestamp_ntz")
    merged = {r["order_id"]: (r["ratings"], r["rated_at"])
              for r in ratings.merge_submissions(store, ratings.MERGED_TABLE, updates, bucket_width=100).collect()}
    after = files()
    assert merged[5] == (5, t + dt.timedelta(days=1))   # newer submission wins
    assert merged[7] == (3, t)                           # older submission changes nothing
    assert merged[450] == (4, t) and len(merged) == 301  # new order inserted
    assert after[1] == before[1] and after[2] == before[2]   # untouched ranges keep their files
    assert after[0] != before[0] and 4 in after


def test_a_merge_that_stops_half_way_loses_nothing(spark, tmp_path):
    import datetime as dt
    from pyspark.sql import functions as F
    from tillroll.sources import TableStore
    store, t = TableStore(spark, str(tmp_path)), dt.datetime(2022, 1, 1)
    columns = "order_id long, ratings int, rated_at timestamp_ntz"
    # Made-up submissions: orders 0-299 in three ranges of 100 ids, then a batch for the first range.
    ratings.merge_submissions(store, "rated", spark.createDataFrame([(i, 3, t) for i in range(300)], columns), 100)
    batch = spark.createDataFrame([(5, 5, t + dt.timedelta(days=1)), (50, 1, t)], columns)
    table = ratings.merged_table(store, "rated")
    # The files of the new version are there, in part, but readers were not switched to them.
    batch.limit(1).withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(f"{table.data}/v2-stopped")
    before = _bag(table.read())
    assert len(before) == 300
    merged = ratings.merge_submissions(store, "rated", batch, 100)
    assert _bag(merged) == before - collections.Counter([(5, 3, t)]) + collections.Counter([(5, 5, t + dt.timedelta(days=1))])
    assert _bag(ratings.merge_submissions(store, "rated", batch, 100)) == _bag(merged)
    assert ratings.merge_submissions(store, "rated", batch.limit(0), 100).count() == 300


def test_published_snapshots_replace_each_other(spark, tmp_path):
    from pyspark.sql import functions as F
    from tillroll.sources import TableStore, VersionedTable
    rows = spark.range(30).withColumn("part", F.col("id") % 3)
    parted = VersionedTable(TableStore(spark, str(tmp_path)), "parted", spark.range(1).schema, part="part")
    assert parted.read().count() == 0
    parted.publish(rows)
    parted.publish(rows.where("part = 1 and id < 9"))
    assert parted.read().count() == 23 and parted.read([1]).count() == 3
    parted.publish(rows.where("part = 2"), replace=True)
    assert sorted(r["id"] for r in parted.read().collect()) == list(range(2, 30, 3))
    parted.publish(rows.limit(0), replace=True)
    assert parted.read().count() == 0


def test_batches_overwrite_and_count_each_report(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    summary = dict(tuple(r) for r in jobs.metrics_batch(spark, folder).collect())
    assert summary == dict(tuple(r) for r in jobs.metrics_batch(spark, folder).collect())
    assert summary["pizza_a05_customer_type_mix"] == jobs.customer_type_mix(spark, folder).count()
    assert summary["pizza_a01_pizzas_ordered"] == 1


def test_validation_splits_every_row(spark, data_dir):
    folder = f"{data_dir}/odd"
    lines, deliveries, ratings_ = read_tables(spark, folder, "pizza_order_lines", "pizza_deliveries", "runner_ratings")
    for job, table, source in [(jobs.validate_order_lines, "pizza_order_lines_clean", lines),
                               (jobs.validate_deliveries, "pizza_deliveries_clean", deliveries),
                               (jobs.validate_ratings, "runner_ratings_clean", ratings_)]:
        rejected = job(spark, folder).count()
        clean = store_for(spark, folder).read(table)
        assert sorted(clean.columns) == sorted(source.columns)
        assert clean.count() + rejected == source.count()


BATCH_PARTS = {
    jobs.loyalty_batch: {"diner_01_total_spend": jobs.total_spend, "diner_02_visit_days": jobs.visit_days,
                         "diner_03_first_item": jobs.first_item, "diner_04_top_item": jobs.top_item,
                         "diner_05_favourite_item": jobs.favourite_item,
                         "diner_06_first_after_join": jobs.first_after_join,
                         "diner_07_last_before_join": jobs.last_before_join,
                         "diner_08_pre_member_spend": jobs.pre_member_spend, "diner_09_points": jobs.points,
                         "diner_10_promo_points": jobs.promo_points, "diner_11_member_flag": jobs.member_flag,
                         "diner_12_member_rank": jobs.member_rank},
    jobs.experience_batch: {"pizza_b01_weekly_signups": jobs.weekly_signups,
                            "pizza_b02_pickup_minutes": jobs.pickup_minutes,
                            "pizza_b03_prep_by_size": jobs.prep_by_size,
                            "pizza_b04_customer_distance": jobs.customer_distance,
                            "pizza_b05_duration_range": jobs.duration_range,
                            "pizza_b05_duration_extremes": jobs.duration_extremes, "pizza_b06_speed": jobs.speed,
                            "pizza_b07_success_rate": jobs.success_rate,
                            "pizza_b07_cancellations": jobs.cancellations},
    jobs.ingredient_batch: {"pizza_c01_recipes": jobs.recipe_names, "pizza_c02_top_extra": jobs.top_extra,
                            "pizza_c03_top_exclusion": jobs.top_exclusion, "pizza_c04_order_label": jobs.order_labels,
                            "pizza_c05_ingredient_list": jobs.ingredient_lists,
                            "pizza_c06_ingredient_usage": jobs.ingredient_usage},
    jobs.pricing_batch: {"pizza_d01_revenue": jobs.revenue, "pizza_d02_revenue_with_extras": jobs.revenue_with_extras,
                         "pizza_d03_ratings_table": jobs.ratings_table, "pizza_d04_delivery_report": jobs.delivery_report,
                         "pizza_d05_net_profit": jobs.net_profit, "pizza_e01_add_product": jobs.add_product,
                         "pizza_e02_add_recipe": jobs.add_recipe},
}


@pytest.mark.parametrize("batch", list(BATCH_PARTS), ids=[b.__name__ for b in BATCH_PARTS])
def test_batch_counts_match_each_report(spark, data_dir, batch):
    folder = f"{data_dir}/odd"
    summary = [tuple(r) for r in batch(spark, folder).collect()]
    assert [name for name, _ in summary] == list(BATCH_PARTS[batch])
    for name, count in summary:
        assert count == BATCH_PARTS[batch][name](spark, folder).count(), name
        assert _bag(store_for(spark, folder).read(name)) == _bag(BATCH_PARTS[batch][name](spark, folder)), name


def test_menu_extension_skips_existing_id(spark, tmp_path):
    from tillroll.plans import menu
    from tillroll.sources import TableStore
    from tillroll.sources.schemas import PIZZA_NAMES, PIZZA_RECIPES, PIZZA_TOPPINGS
    store = TableStore(spark, str(tmp_path))
    # Made-up catalog rows: id 3 is already taken by another pizza and already has a recipe.
    names = spark.createDataFrame([(1, "Meatlovers"), (3, "Margherita")], PIZZA_NAMES)
    recipes = spark.createDataFrame([(3, "2")], PIZZA_RECIPES)
    toppings = spark.createDataFrame([(10, "Anchovy"), (2, "Basil"), (1, "Olive")], PIZZA_TOPPINGS)
    assert _bag(menu.add_product(store, names)) == _bag(names)
    assert _bag(menu.add_recipe(store, recipes, toppings)) == _bag(recipes)
    fresh = TableStore(spark, str(tmp_path / "fresh"))
    added = menu.add_recipe(fresh, spark.createDataFrame([], PIZZA_RECIPES), toppings)
    assert [tuple(r) for r in added.collect()] == [(3, "1, 2, 10")]


def test_menu_extension_follows_its_input(spark, tmp_path):
    from tillroll.plans import menu
    from tillroll.sources import TableStore
    from tillroll.sources.schemas import PIZZA_NAMES
    store = TableStore(spark, str(tmp_path))
    menu.add_product(store, spark.createDataFrame([(1, "Meatlovers")], PIZZA_NAMES))
    grown = menu.add_product(store, spark.createDataFrame([(1, "Meatlovers"), (2, "Vegetarian")], PIZZA_NAMES))
    assert sorted(r["pizza_id"] for r in grown.collect()) == [1, 2, 3]


def test_validation_accepts_tables_without_rows(spark, data_dir, tmp_path):
    from tillroll.plans import quality
    from tillroll.sources import TableStore
    lines, deliveries, ratings_, names, toppings, couriers = read_tables(
        spark, f"{data_dir}/sf0.001", "pizza_order_lines", "pizza_deliveries", "runner_ratings", "pizza_names",
        "pizza_toppings", "pizza_couriers")
    store = TableStore(spark, str(tmp_path))
    assert quality.validate_order_lines(store, lines.limit(0), names, toppings).count() == 0
    assert quality.validate_deliveries(store, deliveries.limit(0), couriers).count() == 0
    assert quality.validate_ratings(store, ratings_.limit(0), deliveries).count() == 0


def test_reports_keep_one_row_per_order_when_lines_disagree(spark, data_dir):
    folder = f"{data_dir}/odd"
    report = jobs.delivery_report(spark, folder)
    assert report.count() == report.select("order_id").distinct().count()
