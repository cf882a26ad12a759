"""A toxicity classifier: FTRL-proximal logistic regression over hashed word features.

Features of a text are its words, their first four letters (which carry over
to inflected and compound forms), pairs of neighbouring words, and pairs with
one word between them.  Each is hashed into a fixed number of weights, and
each counts once per text.  Per-coordinate learning rates and an L1 penalty
leave few weights that aren't zero, so the model stays small when it is sent
to the executors.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.batches import arrow_map, text_bytes
from tillroll.llm.words import LOWER, mixed, span_hashes, word_spans

BITS = 20
STEM = 4
_KINDS = [np.uint64(x) for x in (0x51ED270B, 0xA3C59AC3, 0xB492B66F, 0x9AE16A3B)]


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """Weights that aren't zero, by ascending feature number."""
    features: np.ndarray
    weights: np.ndarray
    bias: float


def _stem_ends(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    first_bytes = np.flatnonzero((data & 0xC0) != 0x80)
    fifth = np.searchsorted(first_bytes, starts) + STEM
    beyond = np.concatenate((first_bytes, np.full(STEM + 1, len(data))))
    return np.minimum(ends, beyond[fifth])


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of many texts and the text that each belongs to."""
    data = LOWER[data]
    starts, ends, word_bounds = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    stems = span_hashes(data, starts, _stem_ends(data, starts, ends))
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(word_bounds))
    found, rows = [words ^ _KINDS[0], stems ^ _KINDS[1]], [row, row]
    for kind, gap in ((2, 1), (3, 2)):
        same = row[gap:] == row[:-gap]
        found.append((words[:-gap] * np.uint64(3) + words[gap:])[same] ^ _KINDS[kind])
        rows.append(row[gap:][same])
    numbers = mixed(np.concatenate(found)) >> np.uint64(64 - BITS)
    return numbers.astype(np.int64), np.concatenate(rows)


def train(sample: list[tuple[str, int]], alpha: float = 2.0, beta: float = 1.0, l1: float = 10.0,
          l2: float = 0.1, epochs: int = 5, toxic_weight: float = 4.0, seed: int = 7) -> ToxicityModel:
    """Fit on (text, 1 for toxic or 0) pairs, one text at a time in a shuffled order.

    A toxic text counts ``toxic_weight`` times, as it is the rarer kind.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    examples = []
    for text, y in sample:
        data = np.frombuffer(text.encode(), np.uint8)
        examples.append((np.append(np.unique(features(data, np.array([0, len(data)]))[0]), 1 << BITS), y))
    order = np.random.default_rng(seed)
    penalty = np.full((1 << BITS) + 1, l1)
    penalty[-1] = 0  # the bias

    def weights(k):
        shrunk = np.sign(z[k]) * np.maximum(np.abs(z[k]) - penalty[k], 0)
        return -shrunk / ((beta + np.sqrt(n[k])) / alpha + l2)

    for _ in range(epochs):
        for e in order.permutation(len(examples)):
            k, y = examples[e]
            w = weights(k)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            slope *= toxic_weight if y else 1
            rate = (np.sqrt(n[k] + slope * slope) - np.sqrt(n[k])) / alpha
            z[k] += slope - rate * w
            n[k] += slope * slope
    every = weights(np.arange((1 << BITS) + 1))
    kept = np.flatnonzero(every[:-1])
    return ToxicityModel(kept, every[kept], float(every[-1]))


def scores(data: np.ndarray, bounds: np.ndarray, model: ToxicityModel, table: np.ndarray) -> np.ndarray:
    """The probability that each text is toxic.  ``table`` holds all weights by feature number."""
    numbers, rows = features(data, bounds)
    known = np.flatnonzero(table[numbers])
    once = np.unique(rows[known] * (1 << BITS) + numbers[known])
    total = np.bincount(once >> BITS, table[once & ((1 << BITS) - 1)], len(bounds) - 1)
    return 1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30)))


def weight_table(model: ToxicityModel) -> np.ndarray:
    table = np.zeros(1 << BITS)
    table[model.features] = model.weights
    return table


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic, to every row.

    Whole texts are read.  A null or empty text has no features and gets the
    score of the bias alone.  An existing column ``score`` is replaced.
    """
    docs = docs.drop("score")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])

    def mapped(batches):
        table = weight_table(model)

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = scores(*text_bytes(batch.column(text_column)), model, table)
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=schema.names)

        yield from arrow_map(score, text_column)(batches)

    return docs.mapInArrow(mapped, schema)
