"""Secrets in documents, and which of them are live.

Candidates are found by pattern.  A value that several owners hold is an
example copied from documentation; one that a single owner holds looks live.
Ownership is counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import arrow_map, text_bytes
from tillroll.llm.tables import written
from tillroll.llm.words import LOWER

#: Kinds in the order in which equal starts are listed.  Those from ``provider`` on are reported only if live.
KINDS = ["assign", "access", "hex", "provider", "jwt"]
BASE = 3

#: Pattern of each kind, the group that holds the value, and the least length of that value.
PATTERNS = [
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    (re.compile(r"[0-9a-f]{24,}"), 0, 24),
    (re.compile(r"(?:gh[pousr]_|sk_live_|sk-|xox[abprs]-)[A-Za-z0-9_-]+"), 0, 24),
    (re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 40),
]
#: Lower-case bytes without which no pattern but ``hex`` matches.
MARKS = [b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key", b"akia", b"sk_live_", b"sk-",
         b"ghp_", b"gho_", b"ghu_", b"ghs_", b"ghr_", b"xoxa-", b"xoxb-", b"xoxp-", b"xoxr-", b"xoxs-", b"eyj"]
_HEX = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))

SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.IntegerType()),
                     T.StructField("end", T.LongType()), T.StructField("value", T.LongType())])


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, digest of the value) of every match, by start and kind."""
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                value = int.from_bytes(hashlib.blake2b(m[group].encode(), digest_size=8).digest(), "little", signed=True)
                found.append((m.start(), kind, m.end(), value))
    return sorted(found)


def _marked_rows(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows in which some pattern may match.

    A mark found across rows may hide one that begins inside it, so the row in
    which it ends counts as well.
    """
    places = []
    for joined, marks in ((LOWER[data].tobytes(), MARKS), (data.tobytes().translate(_HEX), [b"x" * 24])):
        for mark in marks:
            at = joined.find(mark)
            while at >= 0:
                places += [at, at + len(mark) - 1]
                at = joined.find(mark, at + len(mark))
    return np.unique(np.searchsorted(bounds, np.array(places, np.int64), "right") - 1)


def secrets(docs: DataFrame, example_owners: int = 3, id_column: str = "doc_id", text_column: str = "text",
            owner: Column | None = None, repository: Column | None = None) -> DataFrame:
    """One row per document row: ``doc_id``, ``spans`` and ``n_live``, ``n_examples``.

    ``spans`` holds structs of start, kind, end (in characters, the end
    exclusive), the digest of the value, the numbers of ``owners`` and
    ``repositories`` that hold it, and ``live``.  A value is an example once
    ``example_owners`` owners hold it.  ``repository`` defaults to the column
    ``source`` and ``owner`` to its part before the first slash; nulls count as
    one owner.  A null or empty text has no spans.
    """
    repository = F.col("source") if repository is None else repository
    repository = F.coalesce(repository.cast("string"), F.lit(""))
    owner = F.split_part(repository, F.lit("/"), F.lit(1)) if owner is None else F.coalesce(owner.cast("string"), F.lit(""))
    narrow = docs.select(docs[id_column].alias("doc_id"), owner.alias("owner"), repository.alias("repository"),
                         docs[text_column].cast("string").alias("text"))
    schema = T.StructType([*narrow.schema.fields[:3], T.StructField("found", T.ArrayType(SPAN))])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())]))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = text_bytes(batch.column("text"))
        found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for row in _marked_rows(data, bounds):
            text = data[bounds[row]:bounds[row + 1]].tobytes().decode()
            found[row] = [dict(zip(("start", "kind", "end", "value"), x)) for x in candidates(text)]
        return pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, kind)], names=schema.names)

    rows = written(narrow.mapInArrow(arrow_map(scan, "text"), schema).withColumn("row", F.monotonically_increasing_id()),
                   "secret-candidates")
    each = rows.select("row", "owner", "repository", F.explode("found").alias("s")).select("row", "owner", "repository", "s.*")
    held = each.select("value", "owner", "repository").distinct()
    ownership = held.groupBy("value", "owner").agg(F.count("*").alias("n")) \
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    live = F.col("owners") < example_owners
    known = each.join(ownership, "value").filter((F.col("kind") < BASE) | live)
    spans = known.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "value", "owners", "repositories", live.alias("live")))).alias("spans"))
    joined = rows.select("row", "doc_id").join(spans, "row", "left")
    none = F.array().cast(spans.schema["spans"].dataType)
    joined = joined.select("doc_id", F.coalesce("spans", none).alias("spans"))
    live_ones = F.size(F.filter("spans", lambda s: s["live"]))
    return joined.withColumns({"n_live": live_ones.cast("long"), "n_examples": (F.size("spans") - live_ones).cast("long")})
