"""Streaming jobs: results equal the batch reports, and restarts neither lose nor repeat input."""

from __future__ import annotations

import collections
import tempfile

from pyspark.sql import functions as F

from tillroll.plans import delivery, ingredients, quality
from tillroll.plans.ratings import latest_ratings
from tillroll.sources import TableStore, read_table, read_tables, stream_table
from tillroll.streaming import deliveries as stream_deliveries
from tillroll.streaming import order_lines as stream_lines


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _split_into_files(df, folder, name, parts):
    """Write ``df`` as ``parts`` files named like arriving batches, in the given order."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.parquet(f"{folder}/_{name}_{i}")
    return [f"{folder}/_{name}_{i}" for i in range(parts)]


def _land(spark, staged, folder, name, index):
    """Make staged part ``index`` visible to the stream as ``<name>-<index>.parquet``."""
    import glob
    import shutil
    part = sorted(glob.glob(f"{staged[index]}/part-*.parquet"))[0]
    shutil.copy(part, f"{folder}/{name}-{index}.parquet")


def test_ingest_restarts_without_loss_or_duplicates(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    lines, names, toppings = read_tables(spark, source, "pizza_order_lines", "pizza_names", "pizza_toppings")
    landing = tempfile.mkdtemp(prefix="tillroll-landing-")
    staged = _split_into_files(lines, tempfile.mkdtemp(prefix="tillroll-staged-"), "pizza_order_lines", 3)
    store = TableStore(spark, tempfile.mkdtemp(prefix="tillroll-out-"))
    _land(spark, staged, landing, "pizza_order_lines", 0)
    first = stream_lines.ingest_order_lines(store, stream_table(spark, landing, "pizza_order_lines", 1), names, toppings)
    partial = first.count()
    for i in (1, 2):
        _land(spark, staged, landing, "pizza_order_lines", i)
    # A fresh query object resumes from the saved checkpoint.
    clean = stream_lines.ingest_order_lines(store, stream_table(spark, landing, "pizza_order_lines", 1), names, toppings)
    expected = quality.classify_order_lines(lines, names, toppings).where(F.col("reason").isNull()).drop("reason")
    assert 0 < partial < clean.count()
    assert _bag(clean) == _bag(expected)
    rejected = stream_lines.quarantined_order_lines(store).count()
    assert clean.count() + rejected == lines.count()
    # Running again with no new input changes nothing.
    again = stream_lines.ingest_order_lines(store, stream_table(spark, landing, "pizza_order_lines", 1), names, toppings)
    assert _bag(again) == _bag(expected)


def test_late_lines_count_in_their_hour(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    lines = read_table(spark, source, "pizza_order_lines")
    landing = tempfile.mkdtemp(prefix="tillroll-landing-")
    # Later-timed lines arrive first; the earliest tenth of the days arrives last.
    cut = lines.agg(F.percentile_approx("order_time", 0.1)).collect()[0][0]
    late = lines.where(F.col("order_time") < F.lit(cut))
    early = lines.where(F.col("order_time") >= F.lit(cut))
    staged_dir = tempfile.mkdtemp(prefix="tillroll-staged-")
    early.coalesce(1).write.parquet(f"{staged_dir}/a")
    late.coalesce(1).write.parquet(f"{staged_dir}/b")
    import glob
    import shutil
    shutil.copy(glob.glob(f"{staged_dir}/a/part-*.parquet")[0], f"{landing}/pizza_order_lines-0.parquet")
    shutil.copy(glob.glob(f"{staged_dir}/b/part-*.parquet")[0], f"{landing}/pizza_order_lines-1.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="tillroll-out-"))
    report = stream_lines.hourly_pizza_counts(store, stream_table(spark, landing, "pizza_order_lines", 1))
    hour = F.date_trunc("hour", F.col("order_time")).cast("timestamp_ntz")
    expected = lines.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("pizzas"), F.count_distinct("order_id").alias("orders"))
    got = {r["window_start"]: (r["pizzas"], r["orders"]) for r in report.collect()}
    want = {r["window_start"]: (r["pizzas"], r["orders"]) for r in expected.collect()}
    # Lines more than 20 days behind the latest seen time may be dropped; none here are that late
    # relative to their own file, so every hour must be present and exact.
    assert got == want


def test_stream_success_rate_and_ratings_equal_batch(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    deliveries, ratings = read_tables(spark, source, "pizza_deliveries", "runner_ratings")
    store = TableStore(spark, tempfile.mkdtemp(prefix="tillroll-out-"))
    rates = stream_deliveries.runner_success_rate(store, stream_table(spark, source, "pizza_deliveries"))
    batch = delivery.runner_success_rate(deliveries)
    assert _bag(rates.select("runner_id", "successful_delivery_percentage")) == _bag(batch)
    upserted = stream_deliveries.ratings_upsert(store, stream_table(spark, source, "runner_ratings"), deliveries)
    assert _bag(upserted) == _bag(latest_ratings(ratings, deliveries).select("order_id", "ratings", "rated_at"))


def test_stream_topping_usage_equals_batch(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    lines, deliveries, recipes, toppings = read_tables(spark, source, "pizza_order_lines", "pizza_deliveries",
                                                       "pizza_recipes", "pizza_toppings")
    landing = tempfile.mkdtemp(prefix="tillroll-landing-")
    staged = _split_into_files(lines, tempfile.mkdtemp(prefix="tillroll-staged-"), "pizza_order_lines", 3)
    for i in range(3):
        _land(spark, staged, landing, "pizza_order_lines", i)
    store = TableStore(spark, tempfile.mkdtemp(prefix="tillroll-out-"))
    got = stream_lines.topping_usage(store, stream_table(spark, landing, "pizza_order_lines", 1),
                                     deliveries, recipes, toppings)
    assert _bag(got) == _bag(ingredients.ingredient_usage(lines, deliveries, recipes, toppings))


def test_streams_read_folders_of_files(spark, data_dir, tmp_path):
    deliveries, ratings = read_tables(spark, f"{data_dir}/sf0.001", "pizza_deliveries", "runner_ratings")
    deliveries.repartition(3).write.parquet(str(tmp_path / "in" / "pizza_deliveries.parquet"))
    ratings.repartition(3).write.parquet(str(tmp_path / "in" / "runner_ratings.parquet"))
    store = TableStore(spark, str(tmp_path / "out"))
    rates = stream_deliveries.runner_success_rate(store, stream_table(spark, str(tmp_path / "in"), "pizza_deliveries"))
    assert _bag(rates.select("runner_id", "successful_delivery_percentage")) == _bag(delivery.runner_success_rate(deliveries))
    stream = stream_table(spark, str(tmp_path / "in"), "runner_ratings", 1)
    merged = stream_deliveries.ratings_upsert(store, stream, deliveries)
    assert _bag(merged) == _bag(latest_ratings(ratings, deliveries).select("order_id", "ratings", "rated_at"))
