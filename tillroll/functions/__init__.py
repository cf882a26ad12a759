"""Column helpers built only from built-in Spark SQL functions (no Python UDFs)."""

from tillroll.functions.rounding import round_ratio
from tillroll.functions.timeparts import (day_name, epoch_micros, minutes_crossed, period_start,
                                          seconds_crossed, weekday_index)
from tillroll.functions.tokens import is_integer_token, list_tokens, token_count, token_id

__all__ = ["round_ratio", "day_name", "epoch_micros", "minutes_crossed", "period_start",
           "seconds_crossed", "weekday_index", "is_integer_token", "list_tokens",
           "token_count", "token_id"]
