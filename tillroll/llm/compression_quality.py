"""A quality classifier made of two compressors.

One Zstandard dictionary is built from good labelled texts and one from bad
ones.  A text is cut into blocks, and every block is compressed with both and
with neither.  What the good dictionary saves over the bad one, as a share of
the compressed size, is the evidence; a logistic curve fitted on other
labelled texts turns it into a probability, given how well the text compresses
at all.
"""

from __future__ import annotations

import dataclasses
import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.batches import arrow_map, text_bytes

BLOCK = 2048
LEVEL = 3
DICTIONARY_BYTES = 64 * 1024


@dataclasses.dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _blocks(text: bytes) -> list[bytes]:
    return [text[k:k + BLOCK] for k in range(0, len(text), BLOCK)] or [b""]


@functools.lru_cache(maxsize=2)
def _compressors(good: bytes, bad: bytes) -> list:
    import zstandard

    made = [zstandard.ZstdCompressor(level=LEVEL)]
    for dictionary in (good, bad):
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=data))
    return made


def evidence(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: a constant, the size difference, the compression ratio, their products, and shortness."""
    compressors = _compressors(good, bad)
    sizes = np.array([[sum(len(c.compress(b)) for b in _blocks(t)) for c in compressors] for t in texts], float)
    length = np.array([len(t) for t in texts], float)
    plain, with_good, with_bad = sizes.reshape(-1, 3).T
    gain = 10 * (with_bad - with_good) / (with_bad + with_good)
    ratio = np.minimum(plain / np.maximum(length, 1), 1.5)
    return np.stack([np.ones_like(gain), gain, ratio, gain * gain, gain * ratio, ratio * ratio,
                     100 / (100 + length)], 1)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method; a step that doesn't help is halved."""
    def loss(w):
        z = x @ w
        return float(np.sum(np.logaddexp(0, z) - y * z) + ridge * w @ w / 2)

    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, x.T @ (y - p) - ridge * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-6:
            step = step / 2
        w = w + step
        if np.abs(step).max() <= 1e-6:
            break
    return w


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(sample: list[tuple[str, int]]) -> CompressionModel:
    """Build the dictionaries from every other text of each label, and fit the curve on the rest.

    ``sample`` holds (text, 1 for good or 0 for bad).  With too little text for
    a dictionary, the texts themselves serve as one.
    """
    import zstandard

    parts: dict[int, tuple[list[bytes], list[bytes]]] = {}
    for label in (0, 1):
        own = [text.encode() for text, y in sample if y == label]
        parts[label] = own[0::2], own[1::2] or own
    dictionaries = {}
    for label, (own, _) in parts.items():
        blocks = [b for text in own for b in _blocks(text)]
        try:
            dictionaries[label] = zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
        except zstandard.ZstdError:
            dictionaries[label] = b"".join(blocks)[:DICTIONARY_BYTES]
    held = [(text, label) for label, (_, rest) in parts.items() for text in rest]
    good, bad = dictionaries[1], dictionaries[0]
    if not held:
        return CompressionModel(good, bad, (0.0,) * 7)
    x = evidence([text for text, _ in held], good, bad)
    return CompressionModel(good, bad, tuple(fit_logistic(x, np.array([y for _, y in held], float)).tolist()))


def quality_scores(docs: DataFrame, model: CompressionModel, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is good, to every row.

    Whole texts are read.  A null or empty text is scored like any very short
    one.  An existing column ``score`` is replaced.
    """
    docs = docs.drop("score")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = text_bytes(batch.column(text_column))
        data = data.tobytes()
        x = evidence([data[a:b] for a, b in zip(bounds[:-1], bounds[1:])], model.good, model.bad)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(logistic(x @ np.array(model.weights)))],
                                          names=schema.names)

    return docs.mapInArrow(arrow_map(score, text_column), schema)
