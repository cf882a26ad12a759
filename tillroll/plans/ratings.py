"""The courier ratings table: rebuild from submissions, and incremental merges.

A submission counts when its order was delivered and its rating is 1-5.
Per order the table keeps the latest submission by ``rated_at`` (ties to the
highest rating).  That rule is a ``max`` over (rated_at, rating), so merges
are order-independent and idempotent, and a merge only needs the table rows
of the orders it touches.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from tillroll.operators import latest_per_key
from tillroll.plans.orders import delivered_orders
from tillroll.sources.store import TableStore
from tillroll.sources.versions import VersionedTable

RATINGS_TABLE = "runner_rating"
RATINGS_SCHEMA = StructType([StructField("order_id", LongType()), StructField("ratings", IntegerType())])
MERGED_TABLE = "runner_rating_latest"
MERGED_SCHEMA = StructType([StructField("order_id", LongType()), StructField("ratings", IntegerType()),
                            StructField("rated_at", TimestampNTZType())])
# The merged table is laid out in order-id ranges of this width, and each range is published by itself.
BUCKET_WIDTH = 1_000_000
MIN_RATING, MAX_RATING = 1, 5


def valid_submissions(ratings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Submissions rating a delivered order with a value from 1 to 5."""
    in_range = ratings.where(F.col("ratings").between(MIN_RATING, MAX_RATING))
    return in_range.join(delivered_orders(deliveries), "order_id", "left_semi")


def latest_ratings(ratings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(order_id, ratings, rated_at): the winning valid submission of each delivered order."""
    return latest_per_key(valid_submissions(ratings, deliveries), "order_id", "rated_at", "ratings")


def rebuild_ratings_table(store: TableStore, ratings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Drop and recreate the ratings table, load one valid rating per delivered order, read it back."""
    store.create_empty(RATINGS_TABLE, RATINGS_SCHEMA)
    rows = latest_ratings(ratings, deliveries).select("order_id", F.col("ratings").cast("int"))
    store.write(rows, RATINGS_TABLE, mode="append")
    return store.read(RATINGS_TABLE, RATINGS_SCHEMA)


def read_ratings_table(store: TableStore) -> DataFrame:
    return store.read(RATINGS_TABLE, RATINGS_SCHEMA)


def _bucket(width: int) -> F.Column:
    return F.floor(F.col("order_id") / F.lit(width)).cast("bigint")


def _by_range(rows: DataFrame) -> DataFrame:
    """Gather rows by order range, so that a range gets a few files and not one from every task."""
    return rows.repartitionByRange("bucket", "order_id")


def merged_table(store: TableStore, table: str = MERGED_TABLE) -> VersionedTable:
    return VersionedTable(store, table, MERGED_SCHEMA, part="bucket")


def merge_submissions(store: TableStore, table: str, submissions: DataFrame,
                      bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Merge (order_id, ratings, rated_at) submissions into ``table``: update or insert per order.

    Only the order-id ranges that the submissions touch are read, merged and
    published anew; every other range keeps its files.  Orders are rated soon
    after they are placed, so a merge usually touches only the newest ranges.
    The earlier version of a range stays until the new one is complete, and
    merging the same submissions again leaves the table unchanged, so a merge
    can stop at any point and be repeated.
    """
    ratings_table = merged_table(store, table)
    columns = MERGED_SCHEMA.fieldNames()
    submissions = submissions.select(*columns)
    touched = [r["bucket"] for r in submissions.select(_bucket(bucket_width).alias("bucket")).distinct().collect()]
    merged = latest_per_key(ratings_table.read(touched).unionByName(submissions), "order_id", "rated_at", "ratings")
    ratings_table.publish(_by_range(merged.select(*columns, _bucket(bucket_width).alias("bucket"))))
    return ratings_table.read()


def upsert_ratings(store: TableStore, ratings: DataFrame, deliveries: DataFrame,
                   cutoff: datetime.date = datetime.date(2022, 7, 1),
                   bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Initial load from submissions before ``cutoff``, then merge of all later ones."""
    valid = valid_submissions(ratings, deliveries)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    initial = latest_per_key(valid.where(F.col("rated_at") < cut), "order_id", "rated_at", "ratings")
    merged_table(store).publish(_by_range(initial.select(*MERGED_SCHEMA.fieldNames(), _bucket(bucket_width).alias("bucket"))),
                                replace=True)
    later = valid.where(F.col("rated_at") >= cut)
    return merge_submissions(store, MERGED_TABLE, later, bucket_width)
