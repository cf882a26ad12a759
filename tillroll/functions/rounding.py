"""Exact rounding of ratios of integers, half away from zero.

Rounding a floating-point quotient can land on the wrong side of a tie
(1.005 is stored as 1.00499...).  Here the quotient is never formed in
floating point before rounding: for integral ``num`` and positive ``den``
the result is ``sign(num) * ((2*|num|*10^p + den) div (2*den)) / 10^p`` in
whole-number division, exact while ``2 * |num| * 10^p`` fits a BIGINT.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num, den, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as DOUBLE.

    NULL when either side is NULL or ``den`` is 0.
    """
    scale = 10 ** places
    n = _col(num).cast("bigint") * F.lit(scale)
    d = _col(den).cast("bigint")
    magnitude = F.call_function("div", F.abs(n) * F.lit(2) + d, F.when(d != F.lit(0), d * F.lit(2)))
    rounded = F.signum(n) * magnitude / F.lit(float(scale))
    return F.when(d.isNotNull() & (d != F.lit(0)) & n.isNotNull(), rounded.cast("double"))
