"""Token counts of the sections of a document, each document being encoded once.

The tokens of a byte-level tokenizer lie end to end, so the sum of their
lengths gives each token's span.  Spans are then matched to sections.  A token
across a boundary counts whole, for the section that the chosen rule names.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.batches import arrow_map, text_bytes

#: How the tokenizer's vocabulary expects texts to be split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What the pattern takes for white space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs from this length on are encoded apart, as the pattern can't match them at any length.
LONG_RUN = re.compile(f"[{WHITE_SPACE}]{{10000,}}")
RULES = ("most", "first", "last")


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's bytes, to be sent to the executors.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(known.values()) + 1, np.int64)
    lengths[list(known.values())] = [len(token) for token in known]
    made = [tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=known, special_tokens={}) for p in (PATTERN, r"\s+")]
    return (*made, lengths)


def encoded(text: str, encoding, spaces) -> np.ndarray:
    """The tokens of a text, however long its runs of white space are.

    The pattern makes one piece of such a run, but leaves its last character to
    a word that follows.  So the run is encoded apart in the same way.
    """
    parts, upto = [], 0
    for run in LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[upto:run.start()]), spaces.encode_to_numpy(text[run.start():end])]
        upto = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[upto:])])


def owners(lengths: np.ndarray, section_ends: np.ndarray, rule: str = "most") -> np.ndarray:
    """The section of each token, from the tokens' lengths and the sections' ends in order.

    ``first`` and ``last`` name the section of the token's first or last byte,
    ``most`` the one that holds most of it (of two equal halves the earlier).
    """
    ends = np.cumsum(lengths)
    place = {"first": ends - lengths, "last": ends - 1, "most": (2 * ends - lengths - 1) // 2}[rule]
    return np.searchsorted(section_ends, place, "right")


def section_tokens(docs: DataFrame, ranks: bytes, rule: str = "most", id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Count tokens by line.

    Returns one row per document row and line: ``doc_id``, ``section`` (from
    0), ``start`` and ``length`` in characters (the line break included),
    ``tokens`` and ``doc_tokens``.  A null or empty text has one empty section.
    Texts of any length are encoded whole.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType),
                           *[T.StructField(c, T.LongType()) for c in ("section", "start", "length", "tokens", "doc_tokens")]])

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding, spaces, token_lengths = _encoding(ranks)
        data, bounds = text_bytes(batch.column("text"))
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        columns: list[list[np.ndarray]] = [[] for _ in range(6)]
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            breaks = np.flatnonzero(data[a:b] == 10) + 1
            ends = breaks if len(breaks) and breaks[-1] == b - a else np.append(breaks, b - a)
            tokens = encoded(data[a:b].tobytes().decode(), encoding, spaces)
            counts = np.bincount(owners(token_lengths[tokens], ends, rule), minlength=len(ends))
            edges = characters[a + np.concatenate(([0], ends))]
            each = (np.full(len(ends), row), np.arange(len(ends)), edges[:-1] - edges[0], np.diff(edges), counts,
                    np.full(len(ends), len(tokens)))
            for column, values in zip(columns, each):
                column.append(values)
        joined = [np.concatenate(column).astype(np.int64) for column in columns]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(joined[0])), *map(pa.array, joined[1:])],
                                          names=schema.names)

    narrow = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    return narrow.mapInArrow(arrow_map(count, "text"), schema)
