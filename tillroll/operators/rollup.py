"""Collapse line-grain rows to header grain before joining headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def rollup_then_join(lines: DataFrame, headers: DataFrame, key: str, carry: Sequence[str],
                     aggs: Sequence[Column], how: str = "inner") -> DataFrame:
    """Aggregate ``lines`` per (key, *carry) and join ``headers`` on ``key``.

    Aggregating first keeps header measures (a distance, a duration) from
    being repeated once per line, and shrinks the join input.
    """
    return lines.groupBy(key, *carry).agg(*aggs).join(headers, key, how)
