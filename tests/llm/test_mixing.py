"""Source mixing on made-up sizes: targets, thresholds and repeats against plain Python."""

from __future__ import annotations

import collections
import fractions

import pytest
from pyspark.sql import functions as F

from tillroll.llm import jobs, mixing


def targets(sizes: dict, weights: dict, most: int) -> dict:
    found, left = {}, set(sizes)
    while left:
        rest = fractions.Fraction(sum(sizes.values()) - sum(found.values()))
        share = rest / sum(weights[k] for k in left)
        over = [k for k in left if share * weights[k] > most * sizes[k]]
        if not over:
            return found | {k: share * weights[k] for k in left}
        found |= {k: fractions.Fraction(most * sizes[k]) for k in over}
        left -= set(over)
    return found


@pytest.fixture(scope="module")
def sized(spark):
    """A source with a third of the words, tiny ones, a null one, and repeated and empty rows."""
    rows = [(k, "big", 50 + k % 90) for k in range(400)] + [(1000 + k, f"s{k % 7}", 1 + k * k % 300) for k in range(300)]
    rows += [(2000, "tiny", 9), (2001, None, 700), (None, None, 5), (2002, "empty", 0), (2003, "empty", None), (2004, "s1", 0)]
    rows += [(3000, "same", 40)] * 30
    return rows, spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, size long, taken string")


def test_sources_meet_their_targets(spark, sized):
    rows, df = sized
    weights = {s: 1 + len(s or "") % 4 * 3 for _, s, _ in rows}
    got = mixing.mixed(df, spark.createDataFrame(list(weights.items()), "source string, weight long")).collect()
    assert sorted(collections.Counter((r["doc_id"], r["source"], r["size"]) for r in got).values()) \
        == sorted(collections.Counter(rows).values())
    sizes, taken = collections.Counter(), collections.Counter()
    for _, source, size in rows:
        sizes[source] += size or 0
    expected = targets(sizes, weights, 3)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(float(expected[r["source"]]))
        assert 0 <= r["taken"] <= 3 * (r["size"] or 0)
        taken[r["source"]] += r["taken"]
    for source, target in expected.items():
        assert abs(taken[source] - target) <= (30 if source == "same" else 1)  # equal rows share evenly, in whole words


def test_a_smaller_budget_takes_a_part_of_a_larger_one(spark, sized):
    _, df = sized
    taken = []
    for weight in (1, 2):
        weights = df.select("source").distinct().withColumn("weight", F.when(F.col("source") == "big", weight).otherwise(9))
        taken.append({r["doc_id"]: r["taken"] for r in mixing.mixed(df, weights).filter("source = 'big'").collect()})
    assert 0 < sum(taken[0].values()) < sum(taken[1].values())
    assert all(taken[0][k] <= taken[1][k] for k in taken[0])


def test_missing_weights_and_empty_tables(spark, sized):
    _, df = sized
    none = spark.createDataFrame([], "source string, weight long")
    assert mixing.mixed(df, none).agg(F.sum("taken")).first()[0] == 0
    assert mixing.mixed(df.limit(0), none).count() == 0


def test_words_are_what_white_space_separates(spark):
    texts = spark.createDataFrame([(None,), ("",), (" \n\t",), ("a  b\x0bc d-e",), ("x " * 100_000,)], "text string")
    assert [r[0] for r in texts.select(mixing.word_count(F.col("text"))).collect()] == [0, 0, 0, 3, 100_000]


def test_report_weighs_sources_in_turn(spark, tmp_path):
    rows = [(k, "w " * (k % 5 + 1), source) for k, source in enumerate(["b", "a", None, "c"] * 25)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["source_size"]: r["target"] for r in jobs.source_mix(spark, str(tmp_path)).collect()}
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    expected = targets(sizes, {"a": 5, "b": 2, "c": 1, None: 5}, 3)
    assert got == {sizes[s]: pytest.approx(float(expected[s])) for s in sizes}
