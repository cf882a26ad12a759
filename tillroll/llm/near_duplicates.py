"""Near-duplicate documents by weighted MinHash over five-word shingles.

A text is the multiset of its five-word shingles.  BagMinHash draws, for every
shingle, the points of a Poisson process over its possible weights; the first
accepted point in each register is the signature, so two signatures agree in a
register with the probability of the weighted Jaccard similarity.  Registers
are joined in bands, texts that share a band are compared in full, and links
of at least 0.8 form classes.

Copies are counted once.  Within a band's bucket all texts are first compared
with the most connected one, which settles large groups of near copies.  What
then still shares a bucket with texts of other classes is searched for pairs
that can reach 0.8 at all: each text's shingles are ordered from rare to
common, and two similar texts must share one of their first few.  So any two
texts of a bucket have met, are of one class by other links, or can't be
similar, and texts that merely share a common passage are never paired.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import arrow_map, text_bytes
from tillroll.llm.tables import text_digest, written
from tillroll.llm.words import LOWER, mixed, span_hashes, word_spans

SHINGLE = 5
BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
SIMILAR = 0.8

_NEXT = np.uint64(0x9E3779B97F4A7C15)
_ROW_BITS = 20


def shingle_counts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of each distinct shingle of many texts, in that order.

    A text of fewer than five words is one shingle; one without words has none.
    """
    data = LOWER[data]
    starts, ends, word_bounds = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    sizes = np.diff(word_bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(word_bounds[1:], sizes) - np.arange(len(words))  # words from here to the text's end
    hashes = words.copy()
    for gap in range(1, SHINGLE):
        following = np.concatenate((words[gap:], np.zeros(min(gap, len(words)), np.uint64)))
        hashes = hashes * _NEXT + np.where(left > gap, following, np.uint64(0))
    first = np.arange(len(words)) == word_bounds[:-1][row]
    kept = (left >= SHINGLE) | first
    keys = (row[kept].astype(np.uint64) << np.uint64(64 - _ROW_BITS)) | (mixed(hashes[kept]) >> np.uint64(_ROW_BITS))
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(64 - _ROW_BITS)).astype(np.int64), keys & np.uint64(2**(64 - _ROW_BITS) - 1), counts


def signatures(row: np.ndarray, hashes: np.ndarray, weights: np.ndarray, rows: int) -> np.ndarray:
    """BagMinHash signatures: for each row and register the time of its first point.

    Weights are whole numbers.  They are covered by cells (0, 1], (1, 2],
    (2, 4], (4, 8] and so on, each with a Poisson process of its own whose rate
    is the cell's length; a point counts if its place in the cell lies within
    the weight.  Processes run until a text's registers are full.
    """
    times = np.full(rows * REGISTERS, np.inf)
    total = np.bincount(row, weights, rows)
    cells = 1 + np.ceil(np.log2(weights)).astype(np.int64)
    owner = np.repeat(np.arange(len(row)), cells)
    cell = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    low = np.where(cell == 0, 0, 1 << np.maximum(cell - 1, 0))
    length = np.maximum(low, 1)
    seeds = mixed(hashes[owner] + cell.astype(np.uint64) * _NEXT)
    row, weights = row[owner], weights[owner]
    for patience in (3, 12, 40):  # longer only for texts with a register still empty
        missing = np.isinf(times.reshape(rows, REGISTERS)).any(1) & (total > 0)
        limit = np.where(missing, REGISTERS * (np.log(REGISTERS) + patience) / np.maximum(total, 1), 0)
        alive = np.flatnonzero(missing[row])
        seed, time = seeds[alive], np.zeros(len(alive))
        while len(alive):
            seed = mixed(seed + _NEXT)
            time = time - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) / 2**53) / length[alive]
            going = time < limit[row[alive]]
            alive, seed, time = alive[going], seed[going], time[going]
            draw = mixed(seed ^ np.uint64(0x5851F42D4C957F2D))
            place = low[alive] + (((draw >> np.uint64(40)) * length[alive].astype(np.uint64)) >> np.uint64(24)).astype(np.int64)
            counts = place < weights[alive]
            register = (draw[counts] & np.uint64(0xFFFFFFFF)).astype(np.int64) % REGISTERS
            np.minimum.at(times, row[alive[counts]] * REGISTERS + register, time[counts])
    return times.reshape(rows, REGISTERS)


def band_keys(times: np.ndarray) -> np.ndarray:
    """One 64-bit key per row and band."""
    parts = times.view(np.uint64).reshape(len(times), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(ROWS):
        keys = mixed(keys * _NEXT + parts[:, :, k])
    return keys.view(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    """``content``, a digest of the shingle multiset (null without words), its ``total`` and ``bands`` of each text."""
    schema = T.StructType([*[f for f in docs.schema.fields if f.name != "text"],
                           T.StructField("content", T.BinaryType()), T.StructField("total", T.LongType()),
                           T.StructField("bands", T.ArrayType(T.LongType()))])

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, hashes, counts = shingle_counts(*text_bytes(batch.column("text")))
        rows = batch.num_rows
        keys = band_keys(signatures(row, hashes, counts, rows))
        cuts = np.searchsorted(row, np.arange(rows + 1)).tolist()
        both = np.stack([hashes, counts.astype(np.uint64)], 1)
        content = [hashlib.blake2b(both[a:b].tobytes(), digest_size=16).digest() if b > a else None
                   for a, b in zip(cuts[:-1], cuts[1:])]
        bands = pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * BANDS, pa.array(keys.ravel()))
        kept = [batch.column(k) for k, name in enumerate(batch.schema.names) if name != "text"]
        return pa.RecordBatch.from_arrays([*kept, pa.array(content, pa.binary()), pa.array(np.bincount(row, counts, rows).astype(np.int64)), bands], names=schema.names)

    return docs.mapInArrow(arrow_map(sign, "text"), schema)


def _multisets(docs: DataFrame) -> DataFrame:
    """The shingle hashes and their numbers, as bytes, of texts with a ``content``."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, hashes, counts = shingle_counts(*text_bytes(batch.column("text")))
        cuts = np.searchsorted(row, np.arange(batch.num_rows + 1)).tolist()
        spans = list(zip(cuts[:-1], cuts[1:]))
        return pa.RecordBatch.from_arrays(
            [batch.column("content"), pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()),
             pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary())],
            names=["content", "hashes", "counts"])

    return docs.select("content", "text").mapInArrow(arrow_map(count, "text"), "content binary, hashes binary, counts binary")


def similarity(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> float:
    """Weighted Jaccard similarity of two multisets given as bytes of sorted hashes and counts."""
    (x, n), (y, m) = [(np.frombuffer(h, np.uint64), np.frombuffer(c, np.uint32)) for h, c in (a, b)]
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    shared = np.minimum(n, m[at])[y[at] == x].sum(dtype=np.int64)
    return float(shared / (n.sum(dtype=np.int64) + m.sum(dtype=np.int64) - shared))


def _rows(column: pa.Array) -> list[memoryview]:
    """The rows of a binary column without null, uncopied."""
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int32, column.offset + len(column) + 1)[column.offset:].tolist()
    data = memoryview(data)
    return [data[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with their ``similarity``."""
    def compare(batches):
        for batch in batches:
            found = [similarity((h, n), (g, m)) for h, n, g, m in zip(*map(_rows, batch.columns[2:]))] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.float64())], names=["a", "b", "similarity"])

    for side in ("a", "b"):
        named = texts.select(F.col("content").alias(side), F.col("hashes").alias(f"{side}_hashes"), F.col("counts").alias(f"{side}_counts"))
        pairs = pairs.join(named.hint("merge"), side)
    return pairs.select("a", "b", "a_hashes", "a_counts", "b_hashes", "b_counts").mapInArrow(compare, "a binary, b binary, similarity double")


def classes_of(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): each node and the least node of its class, ``root``."""
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    found = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                    .select("node", F.least("node", "least").alias("root")), "roots")
    while True:
        near = both.join(found.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")) \
            .agg(F.min("root").alias("near"))
        stepped = found.join(near, "node").select("node", F.col("root").alias("before"), F.least("root", "near").alias("via"))
        jumped = stepped.join(found.select(F.col("node").alias("via"), F.col("root").alias("far")), "via") \
            .select("node", "before", F.least("via", "far").alias("root"))
        jumped = written(jumped, "roots")
        if jumped.filter(F.col("before") != F.col("root")).isEmpty():
            return jumped.select("node", "root")
        found = jumped.select("node", "root")


def elements(multisets: DataFrame) -> DataFrame:
    """One row per text and element: the k-th copy of a shingle in a text is an element of its own.

    Columns other than the multiset's ``hashes`` and ``counts`` are kept.
    """
    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, counts = [np.frombuffer(b"".join(_rows(batch.column(c))), t) for c, t in (("hashes", np.uint64), ("counts", np.uint32))]
        upto = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        copy = np.arange(upto[-1]) - np.repeat(upto[:-1], counts)
        found = mixed(np.repeat(hashes, counts) + copy.astype(np.uint64) * _NEXT).view(np.int64)
        shingles = np.cumsum([0, *[len(r) // 8 for r in _rows(batch.column("hashes"))]])
        listed = pa.ListArray.from_arrays(pa.array(upto[shingles].astype(np.int32)), pa.array(found))
        return pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], listed], names=schema.names)

    def mapped(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                yield spread(batch.slice(first, 100))

    kept = [c for c in multisets.columns if c not in ("hashes", "counts")]
    schema = T.StructType([*[multisets.schema[c] for c in kept], T.StructField("elements", T.ArrayType(T.LongType()))])
    return multisets.mapInArrow(mapped, schema).select(*kept, F.explode("elements").alias("element"))


def similar_candidates(texts: DataFrame, threshold: float = SIMILAR) -> DataFrame:
    """Pairs (a, b) of texts of different classes, among them all that reach ``threshold``.

    ``texts`` has ``content``, ``class``, ``total`` and the multiset.  Elements
    are ordered by the number of texts that hold them, those held in one class
    alone before all others.  Of two similar texts, the first element they
    share stands so early in both that enough elements follow for the overlap.
    """
    listed = written(elements(texts), "elements")
    shared = listed.groupBy("element").agg(F.count("*").alias("texts"), F.min("class").alias("low"), F.max("class").alias("high")) \
        .filter("low < high").select("element", "texts")
    shared = written(listed.join(shared.hint("merge"), "element"), "shared-elements")
    rank = F.row_number().over(Window.partitionBy("content").orderBy("texts", "element")) - 1
    number = F.count("*").over(Window.partitionBy("content"))
    placed = shared.withColumns({"rank": rank, "number": number}).select(
        "element", "content", "class", "total", (F.col("total") - F.col("number") + F.col("rank")).alias("place"))
    # the overlap is at least this share of a text, and of one that isn't larger than its partner
    of_any, of_smaller = threshold - 1e-9, 2 * threshold / (1 + threshold) - 1e-9
    placed = written(placed.filter(F.col("place") <= F.col("total") * (1 - of_any)), "prefixes")
    smaller = placed.filter(F.col("place") <= F.col("total") * (1 - of_smaller)).select(
        "element", *[F.col(c).alias(f"small_{c}") for c in ("content", "class", "total", "place")])
    overlap = F.least(F.col("small_total") - F.col("small_place"), F.col("total") - F.col("place"))
    may_match = (F.col("class") != F.col("small_class")) & (F.col("small_total") >= F.col("total") * of_any) \
        & (F.struct("small_total", "small_content") < F.struct("total", "content")) \
        & (overlap >= (F.col("small_total") + F.col("total")) * (of_smaller / 2))
    matched = smaller.join(placed.hint("merge"), (smaller["element"] == placed["element"]) & may_match)
    return matched.select(F.least("content", "small_content").alias("a"), F.greatest("content", "small_content").alias("b")).distinct()


def _mixed_buckets(members: DataFrame) -> DataFrame:
    """Members of buckets that hold texts of several classes."""
    kind = F.xxhash64("class")
    several = members.groupBy("band").agg(F.count("*").alias("n"), F.min(kind).alias("low"), F.max(kind).alias("high")) \
        .filter("low < high").select("band", "n")
    return members.join(several, "band")


def near_duplicates(docs: DataFrame, threshold: float = SIMILAR, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Assign every document to a class of near duplicates.

    Returns one row per document row: ``doc_id``, ``text_digest``, ``class_id``
    (the least document id of the class), ``class_size`` and ``first``, true
    for the one document of a class to keep.  Texts whose shingles are the same
    are copies.  Null, empty and wordless texts are each a class of their own.
    Rows equal in id and text are one document and share ``first``.
    """
    docs = docs.select(docs[id_column].alias("doc_id"), text_digest(docs[text_column]).alias("text_digest"),
                       docs[text_column].cast("string").alias("text"))
    signed = written(_signed(docs), "signatures")
    texts = signed.filter(F.col("content").isNotNull()).groupBy("content").agg(
        F.min(F.struct("doc_id", "text_digest", "total", "bands")).alias("r"))
    texts = written(texts.select("content", "r.*"), "distinct-texts")
    members = texts.select("content", F.explode("bands").alias("band"), F.col("content").alias("class"))
    members = written(_mixed_buckets(members), "bucket-members")
    needed = members.groupBy("content").agg(F.sum("n").alias("degree"))
    chosen = written(texts.join(needed, "content").select("content", "doc_id", "text_digest", "total", "degree"), "compared-texts")
    same = docs["doc_id"].eqNullSafe(chosen["doc_id"]) & (docs["text_digest"] == chosen["text_digest"])
    multisets = written(_multisets(docs.join(chosen.hint("merge"), same).select("content", "text")).dropDuplicates(["content"]), "multisets")

    pivots = members.join(chosen, "content").groupBy("band").agg(F.max(F.struct("degree", "content")).alias("pivot"))
    pairs = members.join(pivots, "band").select("content", "pivot.content").toDF("content", "pivot").filter("content != pivot") \
        .select(F.least("content", "pivot").alias("a"), F.greatest("content", "pivot").alias("b")).distinct()
    links = written(_compared(pairs, multisets).filter(F.col("similarity") >= threshold), "pivot-links")
    roots = classes_of(links).withColumnRenamed("node", "content")

    classed = members.drop("n", "class").join(roots, "content", "left").withColumn("class", F.coalesce("root", "content"))
    left = _mixed_buckets(classed).select("content", "class").distinct()
    left = written(left.join(chosen.select("content", "total"), "content").join(multisets.hint("merge"), "content"), "texts-left")
    more = written(_compared(similar_candidates(left, threshold), multisets).filter(F.col("similarity") >= threshold), "prefix-links")
    if not more.isEmpty():
        roots = classes_of(links.union(more)).withColumnRenamed("node", "content")
    named = signed.join(roots, "content", "left").withColumn("class", F.coalesce("root", "content"))
    named = named.select("doc_id", "text_digest", "class")
    least = named.filter(F.col("class").isNotNull()).groupBy("class").agg(
        F.min(F.struct("doc_id", "text_digest")).alias("least"), F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    alone = F.col("class").isNull()
    is_first = F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("text_digest") == F.col("least.text_digest"))
    return named.join(least, "class", "left").select(
        "doc_id", "text_digest", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), (alone | is_first).alias("first"))
