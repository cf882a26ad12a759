"""Every column of the corpus reports against plain Python, on whole tables, and the pipeline from end to end."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import jobs

WINDOW = 4096


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_packed_documents(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = jobs.packed_documents(spark, folder).collect()
    cuts = collections.defaultdict(list)
    for r in packed:
        cuts[r["doc_id"], r["doc_tokens"]].append((r["start"], r["length"], r["ids_crc32"]))
    expected = collections.defaultdict(list)
    for r in table(spark, folder, "documents"):
        ids = np.array(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2], "<u4")
        expected[r["doc_id"], len(ids)] += [(k, len(ids[k:k + WINDOW]), zlib.crc32(ids[k:k + WINDOW].tobytes())) for k in range(0, len(ids), WINDOW)]
    assert {k: sorted(v) for k, v in cuts.items()} == {k: sorted(v) for k, v in expected.items()}

    sequences = collections.defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    fill = []
    for placed in sequences.values():
        placed.sort()
        ends = np.cumsum([length for _, length in placed])
        assert [offset for offset, _ in placed] == [0, *ends[:-1]]
        fill.append(int(ends[-1]))
    fill.sort()
    # a window is opened only for a piece that fits into no other, so no two could be one
    assert fill[-1] <= WINDOW and (len(fill) == 1 or fill[0] + fill[1] > WINDOW)


def test_secret_scan(spark, folder):
    kinds = [("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""", re.I | re.A), 1, 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    expected = collections.Counter()
    for r in table(spark, folder, "documents"):
        spans = sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(kinds)
                       for m in pattern.finditer(r["text"] or "") if len(m[group]) >= least)
        digest = sha256(",".join(f"{kinds[k][0]}:{start}:{end}" for start, k, end in spans))
        expected[(r["doc_id"], *(sum(k == own for _, k, _ in spans) for own in range(3)), digest)] += 1
    found = jobs.secret_scan(spark, folder).collect()
    assert collections.Counter((r["doc_id"], r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for r in found) == expected
    for r in found:
        base = [s for s in r["spans"].split(",") if s.split(":")[0] in ("assign", "access", "hex")]
        assert sha256(",".join(base)) == r["base_sha256"]


def test_benchmark_contamination(spark, folder):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    windows = collections.defaultdict(set)
    for r in table(spark, folder, "benchmark"):
        own = words(r["text"])
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k:k + 10])].add("" if r["item_id"] is None else str(r["item_id"]))
    expected = collections.Counter()
    for r in table(spark, folder, "documents"):
        own, hit, items = words(r["text"]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if named := windows.get(tuple(own[k:k + size])):
                    hit.update(range(k, k + size))
                    items |= named
        expected[r["doc_id"], len(own), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)] += 1
    found = jobs.benchmark_contamination(spark, folder)
    names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert collections.Counter(tuple(r) for r in found.select(names).collect()) == expected


@pytest.mark.parametrize("job, label, folds, fold, limit", [
    (jobs.toxicity_predictions, "toxic", 3, 1, 0.7), (jobs.quality_predictions, "quality", 5, 0, 0.3)])
def test_predictions_never_learn_from_held_out_labels(spark, data_dir, tmp_path, job, label, folds, fold, limit):
    """Labels of held-out documents are inverted in a copy of the table: no score may change."""
    source = f"{data_dir}/sf0.01"
    labels, docs = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("labels", "documents"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    labels.withColumn(label, F.when(held, 1 - F.col(label)).otherwise(F.col(label))).write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = job(spark, source).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, job(spark, str(tmp_path)).collect())) and len(found) == docs.count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == fold) for r in found)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= limit) for r in found)


@pytest.mark.parametrize("job, label", [(jobs.toxicity_predictions, "toxic"), (jobs.quality_predictions, "quality")])
def test_held_out_documents_are_predicted_well(spark, data_dir, job, label):
    """On the largest tables, since the smaller ones hold out only a few toxic documents."""
    source = f"{data_dir}/sf0.1"
    truth = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", F.col(label).alias("truth")).filter("truth is not null")
    unseen = job(spark, source).filter("held_out").join(truth, "doc_id")
    rates = {r["truth"]: r["rate"] for r in unseen.groupBy("truth").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.7 and rates[0] < 0.15
