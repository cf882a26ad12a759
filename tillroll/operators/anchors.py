"""As-of matching of events to one anchor date per entity (e.g. a join date)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def asof_anchor(events: DataFrame, anchors: DataFrame, key: str, time: str, anchor: str,
                direction: str = "forward", inclusive: bool = False) -> DataFrame:
    """Events on the nearest ``time`` after (forward) or before (backward) each key's anchor.

    All events at that nearest time are returned, duplicates included.
    Events are first reduced to distinct (key, time) pairs, so the join with
    the anchors never sees a hot key's raw rows; the nearest time is an
    aggregate per key, and the events are joined back on (key, time), which
    spreads a hot key over its distinct times.  Output: the event columns
    plus ``anchor``.
    """
    times = events.select(key, time).distinct()
    joined = times.join(anchors.select(key, anchor), key)
    t, a = F.col(time), F.col(anchor)
    if direction == "forward":
        side = (t >= a) if inclusive else (t > a)
        pick = F.min(time)
    elif direction == "backward":
        side = (t <= a) if inclusive else (t < a)
        pick = F.max(time)
    else:
        raise ValueError(f"direction must be 'forward' or 'backward', not {direction!r}")
    nearest = joined.where(side).groupBy(key).agg(pick.alias(time), F.max(anchor).alias(anchor))
    return events.join(nearest, [key, time])


def flag_since_anchor(events: DataFrame, anchors: DataFrame, key: str, time: str, anchor: str,
                      flag: str = "member", yes: str = "Y", no: str = "N") -> DataFrame:
    """Adds ``flag``: ``yes`` when the event is on or after its key's anchor, else ``no``.

    Keys without an anchor row are always ``no``.  Adds the ``anchor`` column.
    The anchor lookup runs on distinct (key, time) pairs and is joined back
    on (key, time), so no join partition holds all rows of a hot key.
    """
    flags = flag_table(events, anchors, key, time, anchor, flag, yes, no)
    joined = events.join(flags, [key, time], "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(no)))


def flag_table(events: DataFrame, anchors: DataFrame, key: str, time: str, anchor: str,
               flag: str = "member", yes: str = "Y", no: str = "N") -> DataFrame:
    """Distinct (key, time) of ``events`` with the key's ``anchor`` and the on-or-after ``flag``."""
    times = events.select(key, time).distinct()
    flagged = times.join(anchors.select(key, anchor), key, "left")
    on_or_after = F.col(anchor).isNotNull() & (F.col(time) >= F.col(anchor))
    return flagged.withColumn(flag, F.when(on_or_after, F.lit(yes)).otherwise(F.lit(no)))
