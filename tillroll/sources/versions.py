"""Tables that are published as whole snapshots.

New rows are written beside the old files.  Then one row in a small log switches
readers to them.  A job that stops in between leaves the earlier version in
place, and running it again does no harm.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.store import TableStore

LOG_SCHEMA = "part long, number long, folder string"


class VersionedTable:
    """A table of one part, or of one for each value of the whole-number column ``part``.

    One job at a time may publish.  Superseded versions stay on disk, since a
    reader may still be using them; remove them when no job runs.
    """

    def __init__(self, store: TableStore, name: str, schema: StructType, part: str | None = None):
        self.store, self.schema, self.part = store, schema, part
        self.data, self.log = store.path(name), f"{name}_versions"

    def _current(self) -> tuple[dict[int, str], int]:
        """The folder that holds each part (few: parts are ranges of keys), and the latest version's number."""
        if not self.store.exists(self.log):
            return {}, 0
        entries = self.store.read(self.log, LOG_SCHEMA)
        replaced = entries.where(F.col("part").isNull()).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
        latest = entries.where(F.col("part").isNotNull() & (F.col("number") >= replaced)).groupBy("part") \
            .agg(F.max(F.struct("number", "folder")).alias("latest")).select("part", "latest.*").collect()
        return {r["part"]: r["folder"] for r in latest}, max([replaced, *(r["number"] for r in latest)])

    def publish(self, rows: DataFrame, replace: bool = False) -> None:
        """Write ``rows`` as the new content of the parts they belong to.

        With ``replace``, the parts without a row become empty.
        """
        number = self._current()[1] + 1
        folder = f"{self.data}/v{number}-{uuid.uuid4().hex}"
        spark = self.store.spark
        if self.part is None:
            rows.write.parquet(folder)
            entries = [(0, number, folder)]
        else:
            rows.write.partitionBy(self.part).parquet(folder)
            parts = spark.read.schema(f"{self.part} long").option("basePath", folder).parquet(folder).distinct().collect()
            entries = [(p, number, f"{folder}/{self.part}={p}") for p, in parts]
        if replace:
            entries.append((None, number, None))
        if entries:
            self.store.write(spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1), self.log, mode="append")

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The latest version, of ``parts`` alone if given; no rows before the first one."""
        current = self._current()[0]
        folders = [folder for part, folder in sorted(current.items()) if parts is None or part in parts]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)
