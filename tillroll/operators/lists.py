"""Operators over comma-separated id lists (recipes, exclusions, extras).

Lists repeat heavily across rows, so every operator here works once per
distinct list (or distinct variant) and lets the caller join the result
back, instead of exploding every fact row.  Groups built with
``collect_list`` are bounded by a list's length, never by data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.tokens import list_tokens, token_id


def id_array(list_col, distinct: bool = False) -> Column:
    """array<bigint> of a list's token ids (NULL for non-integer tokens); [] for NULL."""
    ids = F.transform(list_tokens(list_col), lambda t: token_id(t))
    if distinct:
        ids = F.array_distinct(ids)
    return F.coalesce(ids, F.array().cast("array<bigint>"))


def exploded_ids(df: DataFrame, list_col: str, id_col: str = "token_id",
                 pos_col: str | None = None) -> DataFrame:
    """One row per token of ``list_col`` (none for NULL lists), with its id and position."""
    if pos_col:
        out = df.select("*", F.posexplode(list_tokens(list_col)).alias(pos_col, "_token"))
    else:
        out = df.select("*", F.explode(list_tokens(list_col)).alias("_token"))
    return out.withColumn(id_col, token_id(F.col("_token"))).drop("_token")


def _lookup(lookup: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return lookup.select(F.col(id_col).alias("_id"), F.col(name_col).alias("_name"))


def decode_list(df: DataFrame, list_col: str, lookup: DataFrame, id_col: str, name_col: str,
                out: str, sep: str = ", ") -> DataFrame:
    """Add ``out``: the names of ``list_col``'s known ids joined by ``sep`` in token order.

    Repeated tokens repeat their name; unknown or malformed tokens drop out;
    ``out`` is NULL when the list is NULL or names nothing.  Work is done once
    per distinct list value.
    """
    distinct = df.select(list_col).where(F.col(list_col).isNotNull()).distinct()
    tokens = exploded_ids(distinct, list_col, "_id", "_pos")
    named = tokens.join(_lookup(lookup, id_col, name_col), "_id")
    ordered = F.array_sort(F.collect_list(F.struct("_pos", "_name")))
    decoded = named.groupBy(list_col).agg(
        F.array_join(F.transform(ordered, lambda s: s["_name"]), sep).alias(out))
    return df.join(decoded, list_col, "left")


def list_mode(df: DataFrame, list_col: str, lookup: DataFrame, id_col: str, name_col: str,
              out: str) -> DataFrame:
    """One row: the most frequent known name over all tokens of ``list_col``.

    Repeated tokens and repeated rows each count; ties go to the smallest
    name in binary order; NULL when no token names anything.  Rows are first
    counted per distinct list value (collapsing the NULL and common lists
    map-side), then only distinct lists are exploded.
    """
    per_list = df.where(F.col(list_col).isNotNull()).groupBy(list_col).agg(F.count(F.lit(1)).alias("_rows"))
    tokens = exploded_ids(per_list, list_col, "_id")
    per_name = (tokens.join(_lookup(lookup, id_col, name_col), "_id")
                .groupBy("_name").agg(F.sum("_rows").alias("_count")))
    return per_name.agg(F.min_by("_name", F.struct(-F.col("_count"), F.col("_name"))).alias(out))


def adjust_multiset(df: DataFrame, keys: Sequence[str], base: str | None, add: str | None,
                    remove: str | None, dedupe: bool = False, weight: str | None = None,
                    id_col: str = "token_id", qty_col: str = "qty") -> DataFrame:
    """Net count per (keys, id): +1 per ``base`` token, +1 per ``add`` token, -1 per ``remove`` token.

    With ``dedupe`` a repeated id counts once within ``add`` and within
    ``remove`` (never within ``base``).  With ``weight`` each row counts that
    many times (rows pre-aggregated by variant).  Malformed tokens are
    dropped; unknown ids are kept for the caller's lookup join to remove.
    """
    def tagged(delta: int):
        # One-argument lambda: F.transform passes the element index to a second parameter.
        return lambda i: F.struct(i.alias("_id"), F.lit(delta).alias("_delta"))

    parts = []
    for list_col, delta, distinct in ((base, 1, False), (add, 1, dedupe), (remove, -1, dedupe)):
        if list_col is None:
            continue
        parts.append(F.transform(id_array(list_col, distinct), tagged(delta)))
    items = parts[0] if len(parts) == 1 else F.concat(*parts)
    w = F.col(weight) if weight else F.lit(1)
    exploded = (df.select(*keys, w.cast("bigint").alias("_w"), F.inline(items))
                .where(F.col("_id").isNotNull()))
    return (exploded.groupBy(*keys, F.col("_id").alias(id_col))
            .agg(F.sum(F.col("_delta") * F.col("_w")).alias(qty_col)))


def render_multiset(df: DataFrame, keys: Sequence[str], name: str, count: str, out: str,
                    sep: str = ", ") -> DataFrame:
    """One string per key: names sorted in binary order, ``<n>x`` prefixed when the count exceeds 1."""
    label = F.when(F.col(count) > 1, F.concat(F.col(count).cast("string"), F.lit("x"), F.col(name))) \
        .otherwise(F.col(name))
    ordered = F.array_sort(F.collect_list(F.struct(F.col(name).alias("_n"), label.alias("_l"))))
    return df.groupBy(*keys).agg(F.array_join(F.transform(ordered, lambda s: s["_l"]), sep).alias(out))
