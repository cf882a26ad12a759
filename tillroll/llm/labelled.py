"""Labelled texts for training: a bounded sample, the same on every run."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import text_digest, written


def id_remainder(document_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(document_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column,
                    per_class: int, longest: int) -> list[tuple[str, int]]:
    """Up to ``per_class`` texts of either label, each at most ``longest`` characters.

    Rows whose ``learn_from`` is not true, and null labels, take no part, nor
    do null and empty texts.  Equal rows count once.  The sample is the rows
    with the lowest id hashes, so it doesn't depend on how the table is stored.
    It is chosen by ids and digests; only the chosen texts leave their place,
    and they are all that reaches the session that trains.
    """
    known = labels.filter(learn_from & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y"))
    place = F.xxhash64("doc_id", F.lit("sample"))
    rows = docs.filter(F.char_length("text").between(1, longest)).select("doc_id", text_digest(F.col("text")).alias("digest"))
    rows = written(rows.join(known, "doc_id").select(place.alias("place"), "digest", "y"), "labelled-rows")
    chosen = []
    for y, number in rows.groupBy("y").count().collect():
        # hashes are even, so a limit on them leaves about so many rows, and hardly ever fewer than are wanted
        share = min(1.0, (per_class + 8 * math.sqrt(per_class) + 8) / number)
        limit = min(int(share * 2**64) - 2**63, 2**63 - 1)
        low = rows.filter((F.col("y") == y) & (F.col("place") <= limit)).distinct().orderBy("place", "digest").limit(per_class).collect()
        if len(low) < per_class and share < 1:
            low = rows.filter(F.col("y") == y).distinct().orderBy("place", "digest").limit(per_class).collect()
        chosen += low
    if not chosen:
        return []
    # at most two rows of three numbers for each of per_class
    wanted = docs.sparkSession.createDataFrame(chosen, rows.schema)
    texts = docs.select(place.alias("place"), text_digest(F.col("text")).alias("digest"), "text").join(F.broadcast(wanted), ["place", "digest"])
    found = {(r["y"], r["place"], r["digest"]): r["text"] for r in texts.collect()}
    return [(text, y) for (y, _, _), text in sorted(found.items())]
