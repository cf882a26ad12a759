"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.functions.timeparts import epoch_micros, from_epoch_micros
from tillroll.sources.store import TableStore


def batch_sink(store: TableStore, tables: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that writes what each function makes of a batch into ``<table>/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        for table, transform in tables.items():
            transform(batch).write.mode("overwrite").parquet(f"{store.path(table)}/batch_id={batch_id}")
    return write


def unchanged(batch: DataFrame) -> DataFrame:
    return batch


def checkpoint_location(store: TableStore, table: str) -> str:
    """Progress of the stream that writes ``table``; sink and checkpoint share one name.

    Table names carry a layout version (``..._v1``): a change to a stream's
    stateful plan bumps it, so the new plan starts with fresh state and an
    empty sink instead of resuming from state it cannot read.
    """
    return f"{store.root}/_checkpoints/{table}"


def run_available(writer: DataStreamWriter, store: TableStore, table: str) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept for the next run."""
    query = (writer.option("checkpointLocation", checkpoint_location(store, table))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_batches(store: TableStore, table: str, schema: str) -> DataFrame:
    """All batch partitions written so far, with their ``batch_id``; no rows before the first batch."""
    schema = f"{schema}, batch_id long"
    return store.read(table, schema) if store.exists(table) else store.spark.createDataFrame([], schema)


def event_time(ts_ntz: str) -> F.Column:
    """Event-time column for watermarks: the zone-less time taken as a UTC instant."""
    return F.timestamp_micros(epoch_micros(ts_ntz))


def as_ntz(instant: F.Column) -> F.Column:
    """Inverse of :func:`event_time`."""
    return from_epoch_micros(F.unix_micros(instant))
