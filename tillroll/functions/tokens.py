"""Comma-separated id lists such as ``'3, 7'``, ``'3,7'`` or ``' 3 , 7 '``.

A list's tokens are its comma-separated pieces with surrounding spaces
removed; empty pieces are ignored.  A token names an id when it is a
base-ten integer.  A NULL list has no tokens (the helpers return NULL, which
``explode`` turns into no rows).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"


def list_tokens(list_col) -> Column:
    """array<string> of the trimmed, non-empty tokens; NULL for a NULL list."""
    col = F.col(list_col) if isinstance(list_col, str) else list_col
    pieces = F.transform(F.split(col, ","), lambda piece: F.trim(piece))
    return F.filter(pieces, lambda token: token != F.lit(""))


def is_integer_token(token: Column) -> Column:
    return token.rlike(_INTEGER)


def token_id(token: Column) -> Column:
    """The id a token names, or NULL when it is not an integer that fits a BIGINT."""
    return F.when(is_integer_token(token), token.try_cast("bigint"))


def token_count(list_col) -> Column:
    """Number of tokens in a list, 0 for NULL."""
    return F.coalesce(F.size(list_tokens(list_col)), F.lit(0))
