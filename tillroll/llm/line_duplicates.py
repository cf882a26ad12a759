"""Passages that documents repeat from earlier ones, found line by line.

Runs of whole lines are hashed, and each run leads to the first document that
holds it.  The later document is aligned with each of these by patience diff:
runs that stand once in either text are anchors, and the longest chain of
anchors in the same order in both makes the common blocks, which are deleted.
Passages that stand several times or in another order have no place in an
alignment; they are deleted because the earlier document holds them.

Only the places of shared runs travel, never the texts to compare, and a run
leads to one document however many hold it.  So the work grows with the number
of lines, not of documents that share them.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import arrow_map, text_bytes
from tillroll.llm.tables import free_name, text_digest, written
from tillroll.llm.words import LOWER, mixed, sequence_hashes, span_hashes, word_spans

#: Words of the smallest run that is deleted.
LEAST_WORDS = 16


def lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts after line breaks and sentence ends.

    What has no words belongs to the next line, or to the last one of its text.
    Returns where each line ends in ``data``, its hash (of its words and what
    stands between them, ignoring case), its number of words, and the lines
    before each bound.
    """
    data = LOWER[data]
    starts, ends, _ = word_spans(data, bounds)
    space = (data == 32) | (data == 10)
    stop = np.isin(data, np.frombuffer(b".!?", np.uint8))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:] = data == 10
    cut[2:] |= stop[:-1] & space[1:]
    cut[0] = False
    cut[bounds] = True
    edges = np.flatnonzero(cut)
    if not len(edges) or edges[0]:
        edges = np.concatenate(([0], edges))
    words = np.searchsorted(starts, edges)
    in_text = np.searchsorted(starts, bounds)[np.searchsorted(bounds, edges[1:])]  # words up to the text's end
    kept = (np.diff(words) > 0) & (words[1:] < in_text) | np.isin(edges[1:], bounds)
    upto = edges[1:][kept]
    word_edges = np.searchsorted(starts, np.concatenate(([0], upto)))
    counts = np.diff(word_edges)
    hashes = np.zeros(len(upto), np.uint64)
    full = counts > 0
    hashes[full] = span_hashes(data, starts[word_edges[:-1][full]], ends[word_edges[1:][full] - 1])
    return upto, hashes.view(np.int64), counts, np.searchsorted(upto, bounds, "right")


def shortest_runs(hashes: np.ndarray, counts: np.ndarray, before: np.ndarray,
                  least_words: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """Text, first line, last line and hash of the runs of lines that just reach ``least_words`` words,
    and whether each stands only once in its text.

    From each line there is one run onwards and one back, within its text.
    Together they cover every line of any longer run, and no line beyond it.
    """
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    words = np.concatenate(([0], np.cumsum(counts)))
    line = np.arange(len(counts))
    onwards = np.searchsorted(words, words[:-1] + least_words) - 1
    back = np.searchsorted(words, words[1:] - least_words, "right") - 1
    fits = onwards < before[text + 1]
    new = back >= before[text]
    new[new] = onwards[back[new]] != line[new]  # else the same run was found onwards
    first, last = np.concatenate((line[fits], back[new])), np.concatenate((onwards[fits], line[new]))
    found = sequence_hashes(hashes.view(np.uint64), first, last + 1)
    text = text[first]
    _, which, times = np.unique(found ^ mixed(text.astype(np.uint64)), return_inverse=True, return_counts=True)
    return text, first - before[text], last - before[text], found.view(np.int64), times[which] == 1


def longest_rise(places: list[int]) -> list[int]:
    """Indexes of a longest part of ``places`` that never falls, found by patience sorting."""
    tops: list[int] = []  # least place that ends a rise of each length
    ends: list[int] = []  # and its index
    before = []
    for k, place in enumerate(places):
        pile = bisect.bisect_right(tops, place)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [place]
        ends[pile:pile + 1] = [k]
    rise = []
    k = ends[-1] if ends else -1
    while k >= 0:
        rise.append(k)
        k = before[k]
    return rise[::-1]


def aligned_blocks(pair: np.ndarray, first: np.ndarray, last: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Common blocks of pairs of texts, from their anchors.

    An anchor is a run that stands once in both texts: on lines ``first`` to
    ``last`` of the later one, and from line ``place`` on in the earlier one.
    Anchors come in order of ``pair``, ``first`` and ``last``.  Returns which
    of them are aligned, and of these the first and last one of each block.
    """
    same = pair[1:] == pair[:-1]
    chain = np.ones(len(pair), bool)
    edges = np.concatenate(([0], np.flatnonzero(~same) + 1, [len(pair)]))
    for group in np.unique(np.searchsorted(edges, np.flatnonzero(same & (place[1:] < place[:-1])), "right")):
        start, end = edges[group - 1], edges[group]
        chain[start:end] = False
        chain[start + np.array(longest_rise(place[start:end].tolist()))] = True
    chain = np.flatnonzero(chain)
    pair, first, last, shift = pair[chain], first[chain], last[chain], (place - first)[chain]
    new = (pair[1:] != pair[:-1]) | (shift[1:] != shift[:-1]) | (first[1:] > last[:-1] + 1)
    edge = np.concatenate(([True], new, [True]))
    return chain, chain[edge[:len(chain)]], chain[edge[1:][:len(chain)]]


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """Delete from each document the passages that an earlier one holds.

    Documents are ordered by id, nulls first, then by a digest of the text;
    rows equal in both are one document.  All rows and columns are kept, the
    text being what remains, and three columns are added (replacing columns of
    those names): ``removed_words``, ``removed_lines``, and ``copied_blocks``,
    the blocks aligned with earlier documents.  Of each block it names the
    earlier document, the first line there and here (from 0), and the number
    of lines.  Null and empty texts stay as they are.
    """
    docs = docs.drop("removed_words", "removed_lines", "copied_blocks")
    name = F.struct(docs[id_column].alias("doc_id"), text_digest(docs[text_column]).alias("text_digest"))
    keyed = docs.select(name.alias("doc"), docs[text_column].cast("string").alias("text"))
    doc_type = keyed.schema["doc"].dataType

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, hashes, counts, before = lines(*text_bytes(batch.column("text")))
        text, first, last, found, once = shortest_runs(hashes, counts, before, least_words)
        return pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(text)), pa.array(first.astype(np.int32)),
                                           pa.array(last.astype(np.int32)), pa.array(found), pa.array(once)], names=run.names)

    run = T.StructType([T.StructField("doc", doc_type), T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()),
                        T.StructField("hash", T.LongType()), T.StructField("once", T.BooleanType())])
    runs = written(keyed.mapInArrow(arrow_map(cut, "text"), run), "runs-of-lines")
    holders = runs.groupBy("hash").agg(F.min(F.struct("doc", "first", "once")).alias("holder"), F.count("*").alias("times")) \
        .filter("times > 1").select("hash", "holder")
    # written, so that the join deals out both sides anew and can split a run that very many texts hold
    holders = written(holders, "first-holders")
    repeated = runs.join(holders.hint("merge"), "hash").filter(F.col("doc") != F.col("holder.doc"))
    # of documents with equal texts only the first is ever a holder, so the digest tells holders apart
    match = F.struct("first", "last", F.col("holder.doc.doc_id").alias("earlier"), F.col("holder.doc.text_digest").alias("digest"),
                     F.when(F.col("once") & F.col("holder.once"), F.col("holder.first")).alias("place"))
    found = written(repeated.groupBy(F.col("doc").alias("later")).agg(F.collect_set(match).alias("repeated")), "repeated-runs")

    # the list grows with the corpus, so it is joined by a shuffle at every size
    later, listed = free_name(docs, "later"), free_name(docs, "repeated")
    joined = docs.withColumn(later, name).join(found.toDF(later, listed).hint("merge"), later, "left").drop(later)
    block = T.StructType([T.StructField("doc_id", doc_type["doc_id"].dataType), T.StructField("line_there", T.IntegerType()),
                          T.StructField("line", T.IntegerType()), T.StructField("lines", T.IntegerType())])
    schema = T.StructType([*docs.schema.fields, T.StructField("removed_words", T.LongType()), T.StructField("removed_lines", T.LongType()),
                           T.StructField("copied_blocks", T.ArrayType(block))])

    columns = docs.columns

    def delete(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column(text_column)
        data, bounds = text_bytes(column)
        upto, _, counts, before = lines(data, bounds)
        row = np.repeat(np.arange(batch.num_rows), batch.column(listed).value_lengths().fill_null(0))
        first, last, earlier, digest, place = batch.column(listed).flatten().flatten()
        first, last, digest, place = (x.fill_null(-1).to_numpy(zero_copy_only=False) for x in (first, last, digest, place))

        order = np.lexsort((last, first, digest, row))
        anchors = order[place[order] >= 0]
        pair = np.cumsum(np.diff(row[anchors], prepend=-1).astype(bool) | np.diff(digest[anchors], prepend=0).astype(bool))
        chain, start, end = aligned_blocks(pair, first[anchors], last[anchors], place[anchors])
        by_line = np.lexsort((first[anchors[start]], row[anchors[start]]))
        start, end = anchors[start[by_line]], anchors[end[by_line]]
        loose = np.ones(len(row), bool)
        loose[anchors[chain]] = False
        # the aligned blocks, and runs that are repeated or stand in another order
        ahead = before[np.concatenate((row[start], row[loose]))]
        gone_from, gone_to = np.concatenate((first[start], first[loose])), np.concatenate((last[end], last[loose]))
        steps = np.bincount(ahead + gone_from, minlength=len(upto) + 1) - np.bincount(ahead + gone_to + 1, minlength=len(upto) + 1)
        gone = np.cumsum(steps)[:-1] > 0

        kept = np.repeat(~gone, np.diff(upto, prepend=0))
        offsets = np.concatenate(([0], np.cumsum(kept)))[bounds].astype(np.int32)
        text = pa.Array.from_buffers(pa.string(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data[kept].tobytes())])
        if column.null_count:
            text = pc.if_else(column.is_null(), pa.scalar(None, pa.string()), text)
        sums = [np.concatenate(([0], np.cumsum(x)))[before] for x in (gone * counts, gone)]
        numbers = [pa.array(x.astype(np.int32)) for x in (place[start], first[start], last[end] - first[start] + 1)]
        blocks = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[start], np.arange(batch.num_rows + 1)).astype(np.int32)),
                                          pa.StructArray.from_arrays([earlier.take(pa.array(start)), *numbers], names=block.names))
        kept_columns = [text if c == text_column else batch.column(c) for c in columns]
        return pa.RecordBatch.from_arrays([*kept_columns, *[pa.array(np.diff(x).astype(np.int64)) for x in sums], blocks], names=schema.names)

    return joined.mapInArrow(arrow_map(delete, text_column), schema)
