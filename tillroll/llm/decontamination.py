"""Finding benchmark passages in documents, word for word.

A window is ten consecutive words of a benchmark item (a shorter item is one
window).  Windows and documents are compared as sets of word triples at
positions.  A window can only occur where its rarest triple does, so that one
triple is its necessary prefix: it alone is joined to find candidates, which
are then held against the document's length and every other triple.  Built-in
functions only; the documents are read once and never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import text_digest, written

WINDOW = 10
SHINGLE = 3
#: Runs of characters that belong to no word: ASCII other than a-z and 0-9.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands behind the last shingle of every document, so that each keeps a row.
END = 0


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def shingles(ws: Column, size: int = SHINGLE) -> Column:
    """A hash of each word with the ``size - 1`` words after it."""
    return F.transform(ws, lambda w, i: F.xxhash64(w, *[F.get(ws, i + k) for k in range(1, size)]))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per item and distinct window: item, window (its words), length and shingle keys."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             words(F.col("text").cast("string")).alias("ws")).filter(F.size("ws") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("ws") - window + 1, F.lit(1)))
    cut = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("ws", i, window))).alias("ws"))
    size = F.size("ws")
    keys = bound(F.col("ws"), lambda ws: F.slice(shingles(ws), F.lit(1), F.greatest(F.size(ws) - SHINGLE + 1, F.lit(1))))
    return cut.select("item", F.array_join("ws", " ").alias("window"), size.alias("length"), keys.alias("keys")).distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Hold documents against a benchmark (``item_id``, ``text``).

    Returns one row per document row: ``doc_id``, ``text_digest``, ``n_words``,
    ``n_hit`` (words inside any occurrence of a window) and ``items`` (the ids
    of the items with a window in the document, as sorted strings).  A null or
    empty text has no words; null, empty and repeated items are allowed, a null
    item id counts as an empty string.
    """
    windows = written(benchmark_windows(benchmark, window), "windows")
    parts = windows.select("window", "length", F.size("keys").alias("n_keys"), F.posexplode("keys").alias("at", "key")).distinct()
    known = written(parts.select("key").distinct().union(docs.sparkSession.range(1).select(F.lit(END).cast("long"))), "shingles")
    short = sorted(r[0] for r in windows.filter(F.col("length") < SHINGLE).select("length").distinct().collect())

    read = docs.select(
        F.monotonically_increasing_id().alias("row"), docs[id_column].alias("doc_id"),
        text_digest(docs[text_column]).alias("text_digest"),
        bound(words(docs[text_column]), lambda ws: F.struct(
            F.size(ws).alias("n"),
            F.concat(*[shingles(ws, k) for k in (SHINGLE, *short)], F.array(F.lit(END).cast("long"))).alias("keys"),
        )).alias("w"))
    hits = written(
        read.select("row", "doc_id", "text_digest", F.col("w.n").alias("n_words"), F.posexplode("w.keys").alias("i", "key"))
        .join(known, "key"), "hits")
    rows = hits.filter((F.col("key") == END) & (F.col("i") % F.greatest("n_words", F.lit(1)) == 0)) \
        .select("row", "doc_id", "text_digest", "n_words").distinct()
    placed = hits.filter(F.col("n_words") > 0).select("row", "n_words", (F.col("i") % F.col("n_words")).alias("pos"), "key")
    if short:
        placed = placed.distinct()

    frequency = placed.groupBy("key").agg(F.count("*").alias("n"))
    rarest = parts.join(frequency, "key").groupBy("window", "length", "n_keys").agg(
        F.min_by(F.struct("key", "at"), F.struct("n", "at")).alias("rarest"), F.count("*").alias("present"))
    prefixes = rarest.filter(F.col("present") == F.col("n_keys")).select("window", "length", "n_keys", "rarest.*")
    start = F.col("pos") - F.col("at")
    candidates = placed.join(prefixes, "key").select("row", "n_words", start.alias("start"), "window", "length", "n_keys") \
        .filter((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words")))
    expected = candidates.join(parts.select("window", "at", "key"), "window") \
        .withColumn("pos", F.col("start") + F.col("at"))
    found = written(
        expected.join(placed.select("row", "pos", "key"), ["row", "pos", "key"])
        .groupBy("row", "start", "window", "length", "n_keys").agg(F.count("*").alias("n"))
        .filter(F.col("n") == F.col("n_keys")).select("row", "start", "window", "length"), "occurrences")

    covered = found.select("row", F.explode(F.expr("sequence(start, start + length - 1)")).alias("pos")) \
        .distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    items = found.select("row", "window").distinct().join(windows.select("window", "item"), "window") \
        .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return (rows.join(covered, "row", "left").join(items, "row", "left")
            .select("doc_id", "text_digest", F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
