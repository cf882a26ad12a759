"""The corpus pipeline: documents in, packed training windows out.

Each stage takes the documents that the stage before it kept.  ``run`` writes
them as Parquet between stages, so a stage can be repeated on its own.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, line_duplicates, near_duplicates, packing, toxicity
from tillroll.llm.labelled import labelled_sample
from tillroll.llm.tables import read_documents, text_digest, written
from tillroll.session import checkpoint_dir

TOXIC = 0.7
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Give columns beyond ``COLUMNS`` neutral names while a stage works, so that they can't clash with its own."""
    @functools.wraps(work)
    def renamed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = {c if c in COLUMNS else f"extra_{k}": c for k, c in enumerate(docs.columns)}
        result = work(spark, docs.toDF(*names), folder)
        return result.toDF(*[names.get(c, c) for c in result.columns])
    return renamed


def _same_document(docs: DataFrame, named: DataFrame):
    return docs["doc_id"].eqNullSafe(named["doc_id"]) & (text_digest(docs["text"]) == named["text_digest"])


@_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects.  It learns from the labelled ones."""
    sample = labelled_sample(docs, read_documents(spark, folder, "labels"), "toxic", F.lit(True), 4000, 50_000)
    scored = toxicity.toxicity_scores(docs, toxicity.train(sample))
    return scored.filter(F.col("score") < TOXIC).select(docs.columns)


@_stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that an earlier document holds, and documents of which nothing is left."""
    cut = line_duplicates.without_repeated_lines(docs)
    kept = cut.filter((F.col("removed_words") == 0) | (F.length(F.trim("text")) > 0))
    if "n_chars" in docs.columns:
        shorter = F.when(F.col("removed_words") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", shorter.cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


@_stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates, and one row of it if rows repeat its id and text."""
    found = near_duplicates.near_duplicates(docs).groupBy("doc_id", "text_digest").agg(
        F.first("first").alias("first"), F.count("*").alias("rows"))
    others = written(found.filter("not first or rows > 1"), "duplicates")
    repeated = others.filter("first")
    single = docs.join(others.hint("merge"), _same_document(docs, others), "left_anti")
    again = docs.join(repeated.hint("merge"), _same_document(docs, repeated), "left_semi")
    return single.union(again.withColumn("text_digest", text_digest(F.col("text"))).dropDuplicates(["doc_id", "text_digest"]).drop("text_digest"))


@_stage
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.contamination(docs, read_documents(spark, folder, "benchmark"))
    leaked = written(found.filter(F.col("n_hit") > 0).select("doc_id", "text_digest"), "contaminated")
    return docs.join(leaked, _same_document(docs, leaked), "left_anti")


@_stage
def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents that are left into training windows."""
    pieces = packing.token_pieces(docs, packing.read_tokenizer())
    return packing.pack_windows(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``documents`` in ``folder`` and return the packed pieces."""
    docs = read_documents(spark, folder)
    base = f"{checkpoint_dir(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{base}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
