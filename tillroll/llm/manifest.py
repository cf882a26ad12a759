"""A Merkle manifest of a dataset, with a proof for every document.

The digests of a source's documents are joined in runs of three, and those of
the runs again, up to one digest per source; the sources' digests are joined
likewise up to the root.  Every node knows its parent and the siblings that the
parent's digest needs.  Joining the nodes to themselves doubles how far up a
node sees and puts the siblings on the way end to end, so the proof of every
document is complete after a number of joins that is the logarithm of the
tree's height.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import written
from tillroll.operators import totals_before

FANOUT = 3
#: Levels that are built from one grouping of the nodes below them.
LEVELS_AT_ONCE = 4
#: The tree that joins the sources; the trees of sources are numbered from 0.
TOP = -1

PROOF = "array<struct<left:string,right:string>>"


def document_digest(*fields: Column) -> Column:
    """SHA-256 of fields, each written as its length in bytes, a colon and its text, or as ``-`` if null."""
    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a document's ``digest`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in ``proof``, from the document up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def climbed(digests: list[str], block: int, level: int, height: int) -> Iterator[tuple]:
    """The nodes that a block of neighbours leads to: ``level``, ``at``, ``left``, ``right`` and ``digest``.

    Every node below the block's top has its siblings ``left`` and ``right`` of
    it and no digest; the top has a digest alone.
    """
    last = min(level + LEVELS_AT_ONCE, height)
    while level < last:
        first = block * FANOUT**(LEVELS_AT_ONCE - level % LEVELS_AT_ONCE)
        above = []
        for start in range(0, len(digests), FANOUT):
            run = digests[start:start + FANOUT]
            for k in range(len(run)):
                yield level, first + start + k, "".join(run[:k]), "".join(run[k + 1:]), None
            above.append(hashlib.sha256("".join(run).encode()).hexdigest())
        digests, level = above, level + 1
    yield level, block, None, None, digests[0]


def trees(leaves: DataFrame) -> DataFrame:
    """Build trees from ``tree``, ``height``, ``at`` (from 0 in each tree) and ``digest``.

    Returns all nodes as ``climbed`` describes them, with their ``tree`` and
    ``height``; of the digests only those of whole trees.  A task holds blocks
    of 81 nodes, never a tree.
    """
    schema = "tree long, height int, level int, at long, left string, right string, digest string"
    below, found, level = leaves.select("tree", "height", "at", "digest"), None, 0
    while True:
        def climb(batches: Iterable[pa.RecordBatch], level: int = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(r["tree"], r["height"], *node) for r in batch.to_pylist()
                        for node in climbed([x["digest"] for x in r["nodes"]], r["block"], level, r["height"])]
                columns = zip(*rows) if rows else [[]] * 7
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 names=["tree", "height", "level", "at", "left", "right", "digest"])

        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string()]
        block = F.floor(F.col("at") / FANOUT**LEVELS_AT_ONCE).alias("block")
        blocks = below.groupBy("tree", "height", block).agg(F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("nodes"))
        built = written(blocks.mapInArrow(climb, schema), "manifest-nodes")
        level += LEVELS_AT_ONCE
        unfinished = F.col("digest").isNotNull() & (F.col("level") < F.col("height"))
        done = built.filter(~unfinished)
        found = done if found is None else found.union(done)
        below = built.filter(unfinished)
        if below.isEmpty():
            return found


def _node(tree: Column, level: Column, at: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), at.cast("long").alias("at"))


def _height(leaves: Column) -> Column:
    """How often ``leaves`` nodes must be joined in runs until one is left."""
    return F.size(F.filter(F.array(*[F.lit(FANOUT**k) for k in range(40)]), lambda reach: reach < leaves))


def _further(paths: DataFrame, jumps: DataFrame) -> DataFrame:
    """Continue ``paths`` (``up``, ``proof``) from where they end, by the path of the node there."""
    jumps = jumps.select(F.col("node").alias("_from"), F.col("up").alias("_to"), F.col("proof").alias("_more"))
    longer = F.when(F.col("_more").isNull(), F.col("proof")).otherwise(F.concat("proof", "_more"))
    return paths.join(jumps, F.col("up") == F.col("_from"), "left") \
        .withColumns({"proof": longer, "up": F.coalesce("_to", "up")}).drop("_from", "_to", "_more")


def proofs(leaves: DataFrame, digest_column: str = "leaf", source_column: str = "source", order_column: str = "doc_id") -> DataFrame:
    """Join the digests of all documents to one root and prove where each stands below it.

    All rows and columns are kept (leave texts out, since rows travel through
    every join), and ``subroot`` (the digest of the document's source),
    ``root`` and ``proof`` are added, replacing columns of those names.
    ``folded(leaf, proof)`` equals ``root`` for an unchanged document.
    Documents of a source stand in ascending order of ``order_column`` (nulls
    first), equal ones in that of their digests; sources in that of their names
    as bytes, null first.  Repeated rows are leaves of their own.  An empty
    table stays empty.
    """
    rows = written(leaves.select(F.struct("*").alias("row"), leaves[source_column].alias("source"), leaves[order_column].alias("key"),
                                 leaves[digest_column].alias("digest"), F.monotonically_increasing_id().alias("number")), "leaves")
    by_source = rows.groupBy("source").agg(F.count("*").alias("leaves"))
    numbered = totals_before(by_source, [F.col("source").asc_nulls_first()], F.lit(1), "tree")
    numbered = totals_before(numbered, [F.col("tree")], F.col("leaves"), "first")
    sources = written(numbered.withColumn("height", _height(F.col("leaves"))), "sources").withColumnRenamed("source", "_source")
    placed = totals_before(rows, [F.col("source").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest"), F.col("number")],
                           F.lit(1), "place")
    placed = written(placed.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "row", "digest", "tree", "height", (F.col("place") - F.col("first")).alias("at")), "placed-leaves")

    nodes = trees(placed)
    subroots = nodes.filter(F.col("digest").isNotNull()).select("tree", "digest")
    number, tallest = sources.agg(F.count("*"), F.max("height")).first()
    top = trees(subroots.select(F.lit(TOP).cast("long").alias("tree"), _height(F.lit(number)).alias("height"), F.col("tree").alias("at"), "digest"))
    root = top.filter(F.col("digest").isNotNull()).select("digest", "height").first()
    root, top_height = root or (None, 0)

    # the top of a source's tree is a leaf of the tree that joins the sources
    parent = F.when((F.col("tree") != TOP) & (F.col("level") + 1 == F.col("height")), _node(F.lit(TOP), F.lit(0), F.col("tree"))) \
        .otherwise(_node(F.col("tree"), F.col("level") + 1, F.floor(F.col("at") / FANOUT)))
    jumps = nodes.union(top).filter(F.col("digest").isNull()).select(
        _node(F.col("tree"), F.col("level"), F.col("at")).alias("node"), parent.alias("up"), F.array(F.struct("left", "right")).alias("proof"))
    own = F.when(F.col("height") == 0, _node(F.lit(TOP), F.lit(0), F.col("tree"))).otherwise(_node(F.col("tree"), F.lit(0), F.col("at")))
    paths = placed.select("row", "tree", own.alias("up"), F.array().cast(PROOF).alias("proof"))
    reach = 1
    while reach <= (tallest or 0) + top_height:
        paths = _further(paths, jumps)
        # all paths now end at this level or higher, so lower nodes have served
        higher = jumps.filter((F.col("node.tree") == TOP) | (F.col("node.level") >= 2 * reach - 1))
        jumps = written(_further(higher, jumps), "jumps")
        reach *= 2

    added = {"subroot": F.col("digest"), "root": F.lit(root).cast("string"), "proof": F.col("proof")}
    kept = [F.col("row")[c].alias(c) for c in leaves.columns if c not in added]
    return paths.join(subroots, "tree").select(*kept, *[c.alias(name) for name, c in added.items()])
