"""Runs of repeated word patterns against all periods tried one by one, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tillroll.llm import jobs, periodic_runs
from tillroll.llm.words import mixed


def runs_of(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, 2 * period):
                found.setdefault((start, at - start + period), period)
            at += at == start
    return sorted(((*place, period) for place, period in found.items()), key=lambda r: (r[0], r[2]))


def random_words(rng, most):
    words = [rng.choice("abcde"[:rng.choice([1, 2, 2, 3, 5])]) for _ in range(rng.randrange(most))]
    if words and rng.random() < 0.6:
        start = rng.randrange(len(words))
        period = 1 + rng.randrange((len(words) - start) // 2 + 1)
        words = [w if k < start else words[start + (k - start) % period] for k, w in enumerate(words)]
    return words


@pytest.mark.parametrize("least", [2, 4, 12])
def test_runs_equal_brute_force(least):
    rng = random.Random(least)
    for _ in range(250):
        texts = [random_words(rng, 70) for _ in range(4)]
        bounds = np.cumsum([0, *map(len, texts)])
        hashes = mixed(np.array([ord(w) for words in texts for w in words], np.uint64))
        expected = [(start + first, *rest) for words, first in zip(texts, bounds.tolist()) for start, *rest in runs_of(words, least)]
        assert [tuple(r) for r in periodic_runs.periodic_runs(hashes, bounds, least).tolist()] == expected


def test_report_of_odd_and_repeating_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "ab " * 40_000, "x y  z\n" * 9 + "end", "end " + "é × " * 8]
    texts += ["  ".join(random_words(rng, 90)) + " " * (k % 3) for k in range(60)]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = {r["doc_id"]: r for r in jobs.repeated_pattern_report(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 40_000, 1)] if k == 4 else runs_of(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        row = got[k].asDict()
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        for column, content in (("runs_sha256", "".join(f"{a},{b},{c}\n" for a, b, c in runs)),
                                ("collapsed_sha256", " ".join(w for i, w in enumerate(words) if i not in gone))):
            assert row[column] == hashlib.sha256(content.encode()).hexdigest()


def test_rows_and_columns_are_kept(spark):
    docs = spark.createDataFrame([(None, None, "a"), (1, "b " * 20, None), (1, "b " * 20, None)], "doc_id long, text string, n_words string")
    found = periodic_runs.repeated_patterns(docs)
    assert found.columns == ["doc_id", "text", "n_words", "runs"]
    assert sorted((r["text"] or "", r["n_words"], len(r["runs"])) for r in found.collect()) == [("", 0, 0), ("b", 20, 1), ("b", 20, 1)]
    assert periodic_runs.repeated_patterns(docs.limit(0)).count() == 0
