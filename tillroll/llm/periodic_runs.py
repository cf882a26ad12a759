"""Stretches of a text that repeat a pattern of words over and over.

For every power of two, each place of a text is named by the factor of that
many words that starts there (a dictionary of basic factors).  Places where the
same factor comes again soon form arithmetic progressions, and their distances
propose periods.  Each proposal is extended both ways as far as its period
holds, and proposals that end up as the same stretch are one run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.batches import arrow_map, text_bytes
from tillroll.llm.words import SPACED_BYTE, mixed, sequence_sums, span_hashes, sums_hashes, word_spans

#: Words of the shortest run.
LEAST_WORDS = 12

RUN = T.StructType([T.StructField(c, T.LongType(), False) for c in ("start", "length", "period")])


def proposals(at: np.ndarray, names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and periods proposed by factors of ``length`` words, and the places whose factor isn't unique.

    ``at`` ascends and ``names`` are the factors there.  Periods from
    ``length`` to below twice that are proposed.  A run with such a period has
    a place in its first period whose factor doesn't come again within half
    its length, or else a shorter period would hold throughout.  So only such
    places are matched, with all later ones of their name: where these are
    dense they are one progression that many places share, so the matches
    stay in proportion to the words.
    """
    order = np.argsort(names, kind="stable")
    at, names = at[order], names[order]
    same = names[1:] == names[:-1]
    again = np.append(same, False) | np.insert(same, 0, False)
    at, names = at[again], names[again]
    if not len(at):
        return at, at, at
    group = np.cumsum(np.insert(names[1:] != names[:-1], 0, True))
    key = group * (3 * (at.max() + length + 1)) + at  # ascends; no distance looked for here reaches the next group
    last = np.flatnonzero(2 * np.diff(key, append=key[-1] + 2 * length) > length)
    low, high = np.searchsorted(key, key[last] + length), np.searchsorted(key, key[last] + 2 * length)
    matches = high - low
    start = np.repeat(at[last], matches)
    following = np.arange(len(start)) + np.repeat(low - np.cumsum(matches) + matches, matches)
    return start, at[following] - start, np.sort(at)


def periodic_runs(words: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and period of the runs in many texts, one row each, by start and period.

    ``words`` holds a 64-bit hash of each word and ``bounds`` the words before
    each text.  A run is a stretch with its smallest period, at least
    ``least_words`` and two periods long, that no neighbouring word extends.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    begin, end = bounds[:-1][text], bounds[1:][text]
    sums = sequence_sums(words)
    of_text = mixed(text.astype(np.uint64))
    found, at, length = [np.zeros((0, 3), np.int64)], np.arange(len(words)), 1
    while len(at):
        start, period, at = proposals(at, sums_hashes(sums, at, at + length) ^ of_text[at], length)
        length *= 2
        at = at[at + length <= end[at]]
        if len(start):
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            new = (np.diff(start, prepend=-2) != 1) | (np.diff(period, prepend=-1) != 0)  # neighbours are of one run
            found.append(_extended(sums, start[new], period[new], begin, end))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least_words, 2 * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    longer_period = np.zeros(len(runs), bool)  # a multiple of the smallest period of the same stretch
    longer_period[1:] = (runs[1:, :2] == runs[:-1, :2]).all(1)
    runs = runs[~longer_period]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extended(sums: np.ndarray, start: np.ndarray, period: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The longest stretches around ``start`` whose words equal those a ``period`` later."""
    low, high = start.copy(), start.copy()
    begin, end = begin[start], end[start]
    step = 1 << int((end - begin).max()).bit_length()
    while step:
        fits = np.flatnonzero(high + step + period <= end)
        a, gap = high[fits], period[fits]
        same = sums_hashes(sums, a, a + step) == sums_hashes(sums, a + gap, a + gap + step)
        high[fits[same]] += step
        fits = np.flatnonzero(low - step >= begin)
        a, gap = low[fits], period[fits]
        same = sums_hashes(sums, a - step, a) == sums_hashes(sums, a + gap - step, a + gap)
        low[fits[same]] -= step
        step //= 2
    return np.stack((low, high + period - low, period), 1)


def without_repeats(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, word_bounds: np.ndarray,
                    runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with one period left of every run and one space between words: their bytes and bounds."""
    steps = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(starts) + 1) \
        - np.bincount(runs[:, 0] + runs[:, 1], minlength=len(starts) + 1)
    kept = np.cumsum(steps)[:-1] == 0
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(word_bounds))[kept]
    starts, ends = starts[kept], ends[kept]
    inner = np.append(text[1:] == text[:-1], False)[:len(ends)]  # words that another one follows
    out = np.append(data, np.uint8(32))
    out[ends[inner]] = 32
    edges = np.zeros(len(out) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends + inner, -1)
    chosen = np.cumsum(edges)[:-1] > 0
    return out[chosen], np.concatenate(([0], np.cumsum(chosen)))[bounds]


def repeated_patterns(docs: DataFrame, least_words: int = LEAST_WORDS, text_column: str = "text") -> DataFrame:
    """Find the runs of every text.

    Words are what ASCII white space separates.  All rows and columns are
    kept, but the text becomes what remains if only the first period of each
    run stays, with one space between words.  Added are ``n_words`` of the
    whole text and ``runs`` (an array of ``start``, ``length``, ``period`` in
    words, by start and period); columns of those names are replaced.  A null
    text stays null and has no words, an empty one neither.  A text of any
    length is searched whole, in time that grows little faster than its length.
    """
    docs = docs.drop("n_words", "runs")
    columns = docs.columns
    schema = T.StructType([*[T.StructField(f.name, T.StringType() if f.name == text_column else f.dataType) for f in docs.schema.fields],
                           T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN, False))])

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column(text_column)
        data, bounds = text_bytes(column)
        starts, ends, word_bounds = word_spans(data, bounds, SPACED_BYTE)
        runs = periodic_runs(span_hashes(data, starts, ends), word_bounds, least_words)
        kept, kept_bounds = without_repeats(data, bounds, starts, ends, word_bounds, runs)
        missing = pa.py_buffer(np.packbits(column.is_valid().to_numpy(zero_copy_only=False), bitorder="little").tobytes())
        text = pa.Array.from_buffers(pa.string(), batch.num_rows, [missing, pa.py_buffer(kept_bounds.astype(np.int32)), pa.py_buffer(kept.tobytes())])
        first = np.searchsorted(runs[:, 0], word_bounds)
        of_text = np.repeat(word_bounds[:-1], np.diff(first))
        listed = pa.StructArray.from_arrays([pa.array(runs[:, 0] - of_text), pa.array(runs[:, 1].copy()), pa.array(runs[:, 2].copy())],
                                            fields=[pa.field(f.name, pa.int64(), False) for f in RUN.fields])
        lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), listed)
        return pa.RecordBatch.from_arrays([*[text if c == text_column else batch.column(c) for c in columns],
                                           pa.array(np.diff(word_bounds)), lists], names=schema.names)

    return docs.withColumn(text_column, docs[text_column].cast("string")).mapInArrow(arrow_map(search, text_column), schema)
