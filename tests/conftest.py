"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with nulls and repeated rows).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["diner_menu", "diner_members", "diner_purchases", "pizza_toppings", "pizza_topping_costs", "pizza_names",
          "pizza_recipes", "pizza_couriers", "pizza_order_lines", "pizza_deliveries", "runner_ratings"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="tillroll-test-")
    session = (SparkSession.builder.master("local[*]").appName("tillroll-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.tillroll.warehouse", warehouse)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
