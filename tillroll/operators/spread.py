"""How many tasks a table needs, so that the memory of each stays the same as tables grow."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def task_count(*frames: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Partitions that hold about ``rows_per_task`` rows of all ``frames`` together.

    Adaptive execution merges partitions by their compressed size.  Ids and
    dates compress so well that such a partition can hold tens of millions of
    rows, which sorts and aggregates then keep in memory.  Repartitioning to a
    given number prevents the merge.  Counting a Parquet table only reads its
    footers.
    """
    return max(1, -(-sum(frame.count() for frame in frames) // rows_per_task))
