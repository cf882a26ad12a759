"""Reusable DataFrame -> DataFrame operators.

All of them are compositions of built-in Spark operators.  They avoid
whole-table windows and per-key windows over unbounded groups: extremes and
"first" rows are aggregates (partial aggregation collapses hot keys before
the shuffle), and ranks are computed over pre-aggregated distinct order
values.
"""

from tillroll.operators.anchors import asof_anchor, flag_since_anchor
from tillroll.operators.expand import repeat_rows
from tillroll.operators.extremes import extreme_rows, first_per_group
from tillroll.operators.fit import least_squares
from tillroll.operators.latest import latest_per_key
from tillroll.operators.lists import (adjust_multiset, decode_list, exploded_ids, list_mode,
                                      render_multiset)
from tillroll.operators.periods import date_spine, period_counts
from tillroll.operators.ranking import rank_within
from tillroll.operators.rates import success_rate
from tillroll.operators.rollup import rollup_then_join
from tillroll.operators.rules import rule_weighted_sum
from tillroll.operators.spread import task_count
from tillroll.operators.totals import totals_before
from tillroll.operators.variants import attach_by_variant

__all__ = ["asof_anchor", "flag_since_anchor", "extreme_rows", "first_per_group",
           "least_squares", "latest_per_key", "adjust_multiset", "decode_list", "exploded_ids",
           "list_mode", "render_multiset", "date_spine", "period_counts", "rank_within",
           "success_rate", "rollup_then_join", "rule_weighted_sum", "attach_by_variant",
           "repeat_rows", "task_count", "totals_before"]
