"""Packing documents into training windows of a fixed number of tokens.

``token_pieces`` encodes each document once and cuts overlong ones into full
windows; ``pack_windows`` places the pieces by best-fit decreasing.  Packing
needs only lengths, so callers choose which other columns travel along: the
token ids themselves for writing training files, or a digest of them.
"""

from __future__ import annotations

import functools
import math
import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.batches import arrow_map, text_bytes
from tillroll.llm.tables import written
from tillroll.llm.words import LOWER, span_hashes

WINDOW = 4096
#: Pieces that one task packs.  Each task leaves about one window partly empty.
PIECES_PER_TASK = 8192


def read_tokenizer(path: str | None = None) -> str:
    """The definition of a word-level tokenizer, to be sent to the executors.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts with a lower-casing word-level BPE tokenizer that drops white space.

    No token of such a tokenizer crosses the edge of a word, so each distinct
    word is encoded once and found again by its hash.  Words are read off the
    bytes of many texts at once.  That covers ASCII and the Latin letters from
    U+00C0 to U+00FF; a text with any other character goes through the
    tokenizer whole, with the same result.
    """

    SLOTS = 1 << 22

    def __init__(self, definition: str, end_id: int, most_words: int = 2_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.end_id, self.most_words = end_id, most_words
        self._clear()

    def _clear(self) -> None:
        self.number: dict[int, int] = {}
        self.slot_hash = np.zeros(self.SLOTS, np.uint64)
        self.slot_number = np.full(self.SLOTS, -1, np.int32)
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text closed by ``end_id``, and the ids per text."""
        if len(self.number) > self.most_words:
            self._clear()
        plain, data = _plain_rows(data, bounds)
        starts, ends = _word_edges(data, bounds)
        numbers = self._numbers(data, starts, ends)
        each = self.lengths[numbers]
        upto = np.concatenate(([0], np.cumsum(each)))
        first = np.cumsum(self.lengths) - self.lengths
        ids = self.ids[np.repeat(first[numbers] - upto[:-1], each) + np.arange(upto[-1])]
        cuts = upto[np.searchsorted(starts, bounds)]
        counts = np.diff(cuts)
        if not plain.all():
            parts = np.split(ids, cuts[1:-1])
            for row in np.flatnonzero(~plain):
                text = bytes(data[bounds[row]:bounds[row + 1]]).decode()
                parts[row] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                counts[row] = len(parts[row])
            ids = np.concatenate(parts)
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1

    def _numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word in the table of known words, new ones being added."""
        hashes = span_hashes(data, starts, ends)
        slots = (hashes >> np.uint64(42)).astype(np.int64)
        numbers = np.where(self.slot_hash[slots] == hashes, self.slot_number[slots], -1)
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            distinct, where, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            found, new = np.empty(len(distinct), np.int64), []
            for k, value in enumerate(distinct.tolist()):
                number = self.number.get(value)
                if number is None:
                    number = self.number[value] = len(self.number)
                    new.append(missing[where[k]])
                found[k] = number
            numbers[missing] = found[back]
            self._learn([bytes(data[a:b]) for a, b in zip(starts[new], ends[new])])
            slots = slots[missing[where]]
            free = self.slot_number[slots] < 0
            self.slot_hash[slots[free]] = distinct[free]
            self.slot_number[slots[free]] = found[free]
            # two words may want one slot: the hash written last is there, so number it alike
            self.slot_number[slots[free]] = [self.number[h] for h in self.slot_hash[slots[free]].tolist()]
        return numbers

    def _learn(self, words: list[bytes]) -> None:
        tokenize = self.tokenizer.model.tokenize
        ids = [[t.id for t in tokenize(w.decode() if w.isalpha() else w.decode("latin-1").translate(_BYTE_LETTERS))]
               for w in words]
        self.lengths = np.concatenate((self.lengths, np.array([len(x) for x in ids], np.int64)))
        self.ids = np.concatenate((self.ids, np.array([i for x in ids for i in x], np.uint32)))


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> WordEncoder:
    """One encoder per Python worker: later tasks find the words that earlier ones learnt."""
    return WordEncoder(definition, end_id)


#: Byte-level BPE writes bytes that don't print as the letters from U+0100 on.
_BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate([*range(33), *range(127, 161), 173])}

_SPACE, _LETTER, _DIGIT, _SIGN = range(4)
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[48:58] = _DIGIT
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER


def _plain_rows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold nothing but ASCII and U+00C0..U+00FF letters; the data in lower case."""
    wide = np.flatnonzero(data >= 128)
    odd = wide[0::2]
    paired = len(wide) % 2 == 0 and bool((data[odd] == 0xC3).all()) and bool((wide[1::2] == odd + 1).all())
    lower = LOWER[data]
    if paired:
        second = data[wide[1::2]]
        lower[wide[1::2]] = np.where((second < 0x9F) & (second != 0x97), second + 32, second)
        strange = odd[(second == 0x97) | (second == 0xB7)]  # the signs for times and divided by
    else:
        lead = wide[data[wide] >= 0xC0]
        latin = lead[data[lead] == 0xC3]
        second = data[latin + 1]
        lower[latin + 1] = np.where((second < 0x9F) & (second != 0x97), second + 32, second)
        strange = np.concatenate((lead[data[lead] != 0xC3], latin[(second == 0x97) | (second == 0xB7)]))
    special = np.flatnonzero((data[:-1] == 60) & (data[1:] == 124))  # "<|" may open a special token
    plain = np.ones(len(bounds) - 1, bool)
    plain[np.searchsorted(bounds, np.concatenate((strange, special)), "right") - 1] = False
    if not plain.all():  # those rows are encoded from their own bytes
        for row in np.flatnonzero(~plain):
            lower[bounds[row]:bounds[row + 1]] = data[bounds[row]:bounds[row + 1]]
    return plain, lower


def _word_edges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the tokenizer's words start and end: runs of letters, single digits,
    runs of other signs, and the English endings 's 't 'm 'd 're 've 'll."""
    kind = _KIND[data]
    starts = np.ones(len(data) + 1, bool)
    starts[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    starts[bounds] = True
    quotes = np.flatnonzero((data == 39) & starts[:-1])
    if len(quotes):
        row_end = bounds[np.searchsorted(bounds, quotes, "right")]
        after = np.concatenate((data, np.zeros(2, np.uint8)))
        one, two = after[quotes + 1], after[quotes + 2]
        short = np.isin(one, np.frombuffer(b"stmd", np.uint8)) & (quotes + 1 < row_end)
        pair = one.astype(np.int64) * 256 + two
        long = np.isin(pair, [114 * 256 + 101, 118 * 256 + 101, 108 * 256 + 108]) & (quotes + 2 < row_end)
        ends = quotes + np.where(short, 2, 3)
        held = short | long
        starts[quotes[held] + 1] = False
        starts[ends[held]] = True
    edges = np.flatnonzero(starts)
    wanted = kind[edges[:-1]] != _SPACE
    return edges[:-1][wanted], edges[1:][wanted]


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 2,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode documents and cut each into pieces of at most ``window`` tokens.

    Returns per piece the document's id, ``start`` (the document's tokens
    before it), ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned
    32-bit).  All pieces but a document's last are full.  A null or empty text
    has one piece that holds ``end_id`` alone.  Null and repeated ids pass
    through, each row being a document of its own.
    """
    id_type = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = _encoder(tokenizer, end_id).encode(*text_bytes(batch.column("text")))
        pieces = -(-counts // window)
        document = np.repeat(np.arange(len(counts)), pieces)
        start = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
        length = np.minimum(window, counts[document] - start)
        bounds = np.concatenate(([0], np.cumsum(length) * 4)).astype(np.int32)
        binary = pa.Array.from_buffers(pa.binary(), len(length), [
            None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(document)), pa.array(start), pa.array(length),
             pa.array(counts[document]), binary], names=schema.names)

    narrow = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    return narrow.mapInArrow(arrow_map(encode, "text"), schema)


def best_fit(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, given longest first; returns each piece's window and its offset there.

    A segment tree over the remaining capacities 0..window counts the open
    windows below each node and so finds the tightest one that still fits.
    """
    leaves = 1 << window.bit_length()
    open_below = [0] * (2 * leaves)
    stacks: list[list[int]] = [[] for _ in range(window + 1)]
    of, at = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    windows = 0
    for k, length in enumerate(lengths.tolist()):
        node = leaves + length
        if not open_below[node]:
            while node > 1 and (node & 1 or not open_below[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if open_below[2 * node] else 2 * node + 1
        if node > 1:
            room = node - leaves
            chosen = stacks[room].pop()
            while node:
                open_below[node] -= 1
                node >>= 1
        else:
            room, chosen, windows = window, windows, windows + 1
        of[k], at[k] = chosen, window - room
        if room > length:
            stacks[room - length].append(chosen)
            node = leaves + room - length
            while node:
                open_below[node] += 1
                node >>= 1
    return of, at


def pack_windows(pieces: DataFrame, window: int = WINDOW, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``window``.

    Pieces are dealt out evenly over as many tasks as their number asks for,
    and each task packs its share.  Every row is kept, repeated ones too, and
    an empty table stays empty.  Existing columns of those two names are
    replaced.
    """
    pieces = written(pieces.drop("sequence_id", "offset"), "pieces")
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def pack(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        order = np.argsort(-table.column("length").to_numpy(), kind="stable")
        of, at = best_fit(table.column("length").to_numpy()[order], window)
        table = table.take(pa.array(order))
        task = TaskContext.get().partitionId()
        table = table.append_column("sequence_id", pa.array(of + (task << 32)))
        yield from table.append_column("offset", pa.array(at)).to_batches()

    return pieces.repartition(tasks).mapInArrow(pack, schema)
