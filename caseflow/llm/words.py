"""Words, word hashes and shared helpers of the text operators.

The functions work on whole Arrow text columns with numpy: a column is one long
byte array, words are runs of word bytes in it, and every word gets a 64-bit
hash. Nothing loops over single words in Python. Large batches are handled in
pieces of about ``PIECE_BYTES``, so memory follows the longest single text.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caseflow.session import scratch_path

PIECE_BYTES = 1 << 18

#: Limits of one batch of texts on its way to Python.
BATCH_ROWS, BATCH_BYTES = 500, 8 << 20

#: Longer words are hashed one at a time rather than eight bytes at a time.
LONG_WORD = 4096

SPACE_BYTES = (9, 10, 11, 12, 13, 32)


def byte_set(*members: int) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Everything but white space belongs to a word.
SPACED_WORD = ~byte_set(*SPACE_BYTES)
#: Digits, letters and all non-ASCII characters belong to a word (for lower-cased text).
PLAIN_WORD = byte_set(*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100))
#: A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class Words(NamedTuple):
    """Words of several texts: byte ranges, the text each belongs to, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray


def text_pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, bounds) for consecutive groups of texts; text i spans bounds[i]:bounds[i + 1]. Nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + PIECE_BYTES, side="right")) - 1)
        yield data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


def find_words(data: np.ndarray, bounds: np.ndarray, members: np.ndarray) -> Words:
    """Maximal runs of ``members`` bytes, never crossing from one text into the next."""
    inside = members[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    first = np.searchsorted(start, bounds)
    return Words(start, np.flatnonzero(closes) + 1, np.repeat(np.arange(len(bounds) - 1), np.diff(first)), first)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> _HALF)) * _STIR
    values = (values ^ (values >> _HALF)) * _STIR
    return values ^ (values >> _HALF)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time for all ranges at once."""
    length = end - start
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    hashes = mix(length.astype(np.uint64) + _STEP)
    open_ranges = np.flatnonzero((length > 0) & (length <= LONG_WORD))
    done = 0
    while len(open_ranges):
        left = length[open_ranges] - done
        piece = eights[start[open_ranges] + done] & _LOW_BYTES[np.minimum(left, 8)]
        hashes[open_ranges] = mix(hashes[open_ranges] ^ piece) + _STEP
        open_ranges = open_ranges[left > 8]
        done += 8
    for i in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-dependent hash of every run of ``size`` consecutive word hashes (empty when there are fewer)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:count].copy()
    for shift in range(1, size):
        total *= _STEP
        total += hashes[shift:shift + count]
    return mix(total)


def within_text(words: Words, size: int) -> np.ndarray:
    """For each window of ``size`` words, whether it lies in a single text."""
    count = len(words.text) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=bool)
    return words.text[:count] == words.text[size - 1:]


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def in_small_batches(documents: DataFrame) -> DataFrame:
    """``documents`` unchanged, with the session set to hand texts to Python in small batches.

    Spark's own batches of 10,000 rows suit numbers; as many whole texts would fill
    the memory beside the heap.
    """
    conf = documents.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return documents


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back: later steps don't recompute it."""
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex[:6]}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
