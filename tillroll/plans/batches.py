"""Whole-job runs: several analyses over one input, each written as its own table.

Every result table is replaced on rerun (overwrite), and the returned
summary counts the rows actually written, read back from storage.

Independent analyses are submitted from a small thread pool, so their Spark
jobs run side by side and keep executors busy while one job waits on a
shuffle or a small final stage.  Analyses that depend on an earlier one's
output go in a later step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from tillroll.sources.store import TableStore

SUMMARY_SCHEMA = "result_name string, row_count bigint"
PARALLELISM_CONF = "spark.tillroll.batchParallelism"
DEFAULT_PARALLELISM = 6
Analysis = tuple[str, Callable[[], DataFrame]]


def _write_and_count(store: TableStore, name: str, build: Callable[[], DataFrame]) -> tuple[str, int]:
    store.write(build(), name)
    return name, store.read(name).count()


def run_analyses(store: TableStore, analyses: Sequence[Analysis], parallelism: int | None = None) -> DataFrame:
    """Build, write and count independent analyses; return (result_name, row_count) in input order."""
    return run_steps(store, [analyses], parallelism)


def run_steps(store: TableStore, steps: Sequence[Sequence[Analysis]], parallelism: int | None = None) -> DataFrame:
    """Run steps in order; the analyses within one step run concurrently."""
    if parallelism is None:
        parallelism = int(store.spark.conf.get(PARALLELISM_CONF, str(DEFAULT_PARALLELISM)))
    written: list[tuple[str, int]] = []
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for step in steps:
            futures = [pool.submit(_write_and_count, store, name, build) for name, build in step]
            written.extend(f.result() for f in futures)
    return store.spark.createDataFrame(written, SUMMARY_SCHEMA)
