"""The word-mix rule on made-up prose with a few very common words."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm import quality_rules

COMMON = {"en": ["the", "of", "and", "to", "in", "is", "that", "for", "with"], "xx": ["da", "ne", "ti", "ko", "la", "mi", "so", "vu"]}


def sentence_text(rng, language, words, common=0.35):
    out = []
    for k in range(words):
        listed = COMMON[language]
        word = rng.choices(listed, range(20, 20 - len(listed), -1))[0] if rng.random() < common else f"{language}w{rng.randrange(4000)}"
        out.append((word.capitalize() if k % 11 == 0 else word) + (", " if k % 11 == 4 else ". " if k % 11 == 10 else " "))
    return "".join(out)


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(8)
    rows = [(k, language, sentence_text(rng, language, rng.randrange(60, 900))) for k, language in enumerate(["en", "xx"] * 60)]
    rows += [(500, "en", sentence_text(rng, "en", 700, common=0.0)), (501, "xx", sentence_text(rng, "en", 700)), (502, None, sentence_text(rng, "en", 200)),
             (503, "en", None), (504, "xx", "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns(
        {c: F.lit("own") for c in ("_kept_along", "common", "language", "n_words", "row")}).repartition(3)
    return rows, quality_rules.judged(docs)


def test_odd_word_mixes_are_rejected_by_their_words_alone(judged):
    rows, found = judged
    got = {r["doc_id"]: r for r in found.collect()}
    assert len(got) == len(rows) and all(got[k]["kept"] for k in [*range(120), 502])
    for odd in (500, 501):
        assert not got[odd]["kept"] and not got[odd]["base_failed"]
        assert got[odd]["character_distance"] < quality_rules.FURTHEST_CHARACTERS
    assert not got[503]["kept"] and not got[504]["kept"]


def test_columns_of_any_name_are_kept(judged):
    _, found = judged
    row = found.filter("doc_id = 1").first()
    assert [row[c] for c in ("_kept_along", "common", "language", "row")] == ["own"] * 4 and row["n_words"] >= 60


def test_word_distance_equals_plain_python(judged):
    rows, found = judged
    texts = {k: re.findall(r"[a-z0-9]+", (text or "").lower()) for k, _, text in rows}
    language = {k: lang for k, lang, _ in rows}
    counts = collections.defaultdict(collections.Counter)
    for k, ws in texts.items():
        counts[language[k]].update(ws)
    top = {lang: [w for w, _ in sorted(c.items(), key=lambda x: (-x[1], x[0]))[:8]] for lang, c in counts.items()}

    def shares(k):
        own = collections.Counter(texts[k])
        listed = [own[w] for w in top.get(language[k], [])]
        return [x / max(1, len(texts[k])) for x in [*listed, len(texts[k]) - sum(listed)]]

    for r in found.filter("word_distance is not null").collect():
        k = r["doc_id"]
        same = [shares(j) for j in texts if language[j] == language[k]]
        q = [sum(column) for column in zip(*same)]
        q = [x / sum(q) for x in q]
        terms = [a * math.log2(2 * a / (a + b)) for p, o in ((shares(k), q), (q, shares(k))) for a, b in zip(p, o) if a > 0]
        assert r["word_distance"] == pytest.approx(math.sqrt(max(0, sum(terms) / 2)), abs=1e-6)
