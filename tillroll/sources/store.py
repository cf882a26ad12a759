"""Path-based Parquet tables for job outputs.

Each table is a folder under one root.  Writes replace the whole table
(``overwrite``) unless a job appends on purpose; readers always re-list the
folder, so a table read after a write sees the new files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> None:
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.schema("_any int").parquet(self.path(name))
        except AnalysisException:
            return False
        return True

    def create_empty(self, name: str, schema: StructType, partition_by: list[str] | None = None) -> None:
        """Drop-and-create: replace the table with an empty one of this schema."""
        self.write(self.spark.createDataFrame([], schema), name, partition_by=partition_by)
