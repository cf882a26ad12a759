"""Menu extension: add a pizza name and its recipe to the catalog tables.

The extended tables live in the job's table store and are loaded from the input
tables on every run, before the new row is appended.  An id that is already there is left as it is,
so rerunning a change adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.schemas import PIZZA_NAMES, PIZZA_RECIPES
from tillroll.sources.store import TableStore

# The pizza added to the menu: id and name.
NEW_PIZZA_ID = 3
NEW_PIZZA_NAME = "Supreme"


def _extended(store: TableStore, name: str, source: DataFrame, row: DataFrame, schema) -> DataFrame:
    """Load ``source``, then append ``row`` unless its pizza id is there, and return the table."""
    columns = schema.fieldNames()
    new = row.join(source.select("pizza_id"), "pizza_id", "left_anti")
    store.write(source.select(*columns), name)
    store.write(new.select(*columns), name, mode="append")
    return store.read(name, schema)


def add_product(store: TableStore, names: DataFrame, pizza_id: int = NEW_PIZZA_ID,
                pizza_name: str = NEW_PIZZA_NAME) -> DataFrame:
    """Append (pizza_id, pizza_name) to the names table unless the id exists; return the table."""
    row = store.spark.createDataFrame([(pizza_id, pizza_name)], PIZZA_NAMES)
    return _extended(store, "pizza_names", names, row, PIZZA_NAMES)


def add_recipe(store: TableStore, recipes: DataFrame, toppings: DataFrame,
               pizza_id: int = NEW_PIZZA_ID) -> DataFrame:
    """Append a recipe for ``pizza_id`` listing every topping id ascending, unless one exists."""
    ids = F.array_sort(F.collect_list("topping_id"))
    listing = F.array_join(F.transform(ids, lambda i: i.cast("string")), ", ")
    row = toppings.agg(listing.alias("toppings")).select(F.lit(pizza_id).cast("bigint").alias("pizza_id"),
                                                         "toppings")
    return _extended(store, "pizza_recipes", recipes, row, PIZZA_RECIPES)
