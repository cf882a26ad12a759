"""Corpus jobs: one function per report, each taking ``(spark, folder)``.

``folder`` holds ``documents``, ``labels`` and ``benchmark`` as
``<table>.parquet``.  Every job reads its whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (compression_quality, decontamination, licences, line_duplicates, manifest, mixing, near_duplicates,
                          packing, periodic_runs, quality_rules, secrets, token_counts, toxicity)
from tillroll.llm.labelled import id_remainder, labelled_sample
from tillroll.llm.tables import read_documents, text_digest, written
from tillroll.operators import totals_before


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training windows, with a checksum of its token ids."""
    pieces = packing.token_pieces(read_documents(spark, folder), packing.read_tokenizer())
    packed = packing.pack_windows(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat a ten-word passage of the benchmark, and the items concerned."""
    found = decontamination.contamination(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_predictions(spark: SparkSession, folder: str, per_class: int = 4000, longest: int = 50_000) -> DataFrame:
    """Toxicity of each document, learnt from at most ``per_class`` labelled texts of either kind.

    Two thirds of the ids may be learnt from; ``held_out`` marks the rest.
    """
    docs, held_out = read_documents(spark, folder), id_remainder(F.col("doc_id"), 3) == 1
    sample = labelled_sample(docs, read_documents(spark, folder, "labels"), "toxic", ~held_out, per_class, longest)
    scored = toxicity.toxicity_scores(docs.select("doc_id", "text"), toxicity.train(sample))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_predictions(spark: SparkSession, folder: str, per_class: int = 2000, longest: int = 50_000) -> DataFrame:
    """Quality of each document, learnt from at most ``per_class`` labelled texts of either kind.

    Four fifths of the ids may be learnt from; ``held_out`` marks the rest.
    """
    docs, held_out = read_documents(spark, folder), id_remainder(F.col("doc_id"), 5) == 0
    sample = labelled_sample(docs, read_documents(spark, folder, "labels"), "quality", ~held_out, per_class, longest)
    scored = compression_quality.quality_scores(docs.select("doc_id", "text"), compression_quality.train(sample))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol and repetition counts of each document, and whether the quality rules keep it."""
    judged = quality_rules.judged(read_documents(spark, folder).select("doc_id", "lang", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "character_distance", "word_distance")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that documents are, or hold as a paragraph or line."""
    return licences.licences(read_documents(spark, folder))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, with how many look live and how many are widely copied examples."""
    found = secrets.secrets(read_documents(spark, folder))
    kinds = F.array(*map(F.lit, secrets.KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number_of(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number_of(k).alias(f"n_{secrets.KINDS[k]}") for k in range(secrets.BASE)]
    base = F.filter("spans", lambda s: s["kind"] < secrets.BASE)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), "n_live", "n_examples")


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.section_tokens(read_documents(spark, folder), token_counts.read_ranks())


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, named by its least document id."""
    return near_duplicates.near_duplicates(read_documents(spark, folder)).select("doc_id", "class_id", "class_size", "first")


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that it repeats from earlier ones, and where the aligned blocks came from."""
    return line_duplicates.without_repeated_lines(read_documents(spark, folder)) \
        .select("doc_id", "text", "removed_words", "removed_lines", "copied_blocks")


def source_mix(spark: SparkSession, folder: str, rotation: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Words that each document gives to a mix as large as the corpus, its sources weighing ``rotation`` in turn."""
    docs = read_documents(spark, folder)
    sized = written(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
                                text_digest(F.col("text")).alias("text_digest")), "sizes")
    sources = totals_before(sized.select("source").distinct(), [F.col("source").asc_nulls_last()], F.lit(1), "place")
    weight = F.get(F.array(*map(F.lit, rotation)), (F.col("place") % len(rotation)).cast("int"))
    return mixing.mixed(sized, sources.select("source", weight.alias("weight")), key=("doc_id", "text_digest")) \
        .select("doc_id", "size", "source_size", "target", "taken")


def repeated_pattern_report(docs: DataFrame) -> DataFrame:
    """The longest run of each document of ``docs`` (``doc_id``, ``text``), with digests of all runs and of what remains."""
    found = periodic_runs.repeated_patterns(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.withColumn("longest", longest)
    start, length, period = -F.col("longest.before"), F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))


def manifest_report(docs: DataFrame, found_text: Column) -> DataFrame:
    """A manifest of ``docs``, and whether each document still belongs to it with ``found_text`` as its text."""
    def digest(text: Column) -> Column:
        return manifest.document_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), digest(found_text).alias("found"))
    folded_root = manifest.folded(F.col("found"), F.col("proof"))
    return manifest.proofs(leaves).withColumn("folded_root", folded_root).select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
