"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles.

A bit of a text's 64-bit fingerprint is set if more than half of the hashes of its
``SHINGLE``-word sequences have it set. Texts are linked when their fingerprints
differ in ``RADIUS`` bits or fewer.

Equal fingerprints are handled as one. The others lie in tiles of equal population
counts, one count per quarter of the bits. Two fingerprints differ in at least as
many bits as their counts differ in total, so tiles further apart than the radius
are never paired, and no link is lost. A pair of tiles is compared whole, by numpy's
exclusive-or and bit counts, and hands on only as many links as tie the same
fingerprints together. Tiles hold at most ``TILE`` fingerprints, so a crowded count
makes more pairs of tiles, never a larger one.

Defined cases: words are runs without white space, A-Z count as a-z; a text with
fewer than ``SHINGLE`` words is one sequence; NULL and texts without words have the
fingerprint zero and are linked like any other; repeated rows are copies; a row
without an id is grouped, but gives its group no id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from caseflow.llm import words as w
from caseflow.llm.near_duplicates import connect
from caseflow.sources.tables import read_table

SHINGLE = 4
HASH_SEED = 42
RADIUS = 4
QUARTERS = 4
TILE = 2048
STRIP = 128

#: A tile's counts are the digits of its key; the base leaves room for a step beyond either end of 0 to 16.
_DIGITS = [32 ** i for i in range(QUARTERS)]


def shingle_hashes(text: str) -> np.ndarray:
    """XXH64 of every run of ``SHINGLE`` words joined by spaces, repeats included."""
    words = text.encode().lower().split()  # on bytes, both know ASCII only
    joined = b" ".join(words)
    if len(words) <= SHINGLE:
        return np.array([xxh64_intdigest(joined, HASH_SEED)] if words else [], dtype=np.uint64)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    return np.array([xxh64_intdigest(joined[start:end - 1], HASH_SEED) for start, end in zip(starts, starts[SHINGLE:], strict=False)], dtype=np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes, as a signed number."""
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


@F.arrow_udf(LongType())
def fingerprint_texts(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(shingle_hashes(text or "")) for text in texts.to_pylist()], pa.int64())


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted rows (counts, id) with equal counts into rows of up to ``TILE`` fingerprints."""
    open_key, held = None, np.zeros(0, dtype=np.int64)
    for batch in batches:
        keys, ids = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        tiles: list[tuple[int, bytes]] = []
        cuts = np.flatnonzero(np.diff(keys)) + 1
        for key, part in zip(keys[np.concatenate([[0], cuts])].tolist() if len(keys) else [], np.split(ids, cuts), strict=False):
            if key != open_key and len(held):
                tiles.append((open_key, held.tobytes()))
                held = held[:0]
            open_key, held = key, np.concatenate([held, part])
            while len(held) >= TILE:
                tiles.append((key, held[:TILE].tobytes()))
                held = held[TILE:]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in tiles], pa.int64()), pa.array([x for _, x in tiles], pa.binary())], ["counts", "ids"])
    if len(held):
        yield pa.RecordBatch.from_arrays([pa.array([open_key], pa.int64()), pa.array([held.tobytes()], pa.binary())], ["counts", "ids"])


def _shorten(left: np.ndarray, right: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each of ``count`` members to the first one it is connected with: they connect the same members."""
    first = np.arange(count)
    while True:
        lower, least = first.copy(), np.minimum(first[left], first[right])
        np.minimum.at(lower, left, least)
        np.minimum.at(lower, right, least)
        lower = lower[lower]
        if (lower == first).all():
            members = np.flatnonzero(first != np.arange(count))
            return first[members], members
        first = lower


def link_tiles(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles which lie within the radius, directly or through others."""
    left = right = np.zeros(0, dtype=np.int64)
    for at in range(0, len(x), STRIP):
        different = x[at:at + STRIP, None] ^ y[None, :]
        rows, columns = np.nonzero(np.bitwise_count(different.view(np.uint64)) <= RADIUS)  # of signed numbers it counts the magnitude's bits
        if len(rows):
            left, right = np.concatenate([left, rows + at]), np.concatenate([right, columns + len(x)])
            if len(left) > len(x) + len(y):
                left, right = _shorten(left, right, len(x) + len(y))
    both = np.concatenate([x, y])
    return both[left], both[right]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [link_tiles(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64))
                 for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist(), strict=True)]
        a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
        apart = a != b
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)[apart]), pa.array(np.maximum(a, b)[apart])], ["a", "b"])


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (``id``) within the radius, directly or through others."""
    width = 64 // QUARTERS
    counts = sum(F.bit_count(F.shiftrightunsigned("id", width * i).bitwiseAND(F.lit((1 << width) - 1))) * F.lit(digit).cast("bigint")
                 for i, digit in enumerate(_DIGITS))
    dealt = prints.select(counts.alias("counts"), "id").repartitionByRange("counts", "id").sortWithinPartitions("counts", "id")
    tiles = w.stored(dealt.mapInArrow(_tiles, "counts bigint, ids binary").withColumn("tile", F.monotonically_increasing_id()), "tiles")
    steps = [sum(d * digit for d, digit in zip(step, _DIGITS, strict=True))
             for step in product(range(-RADIUS, RADIUS + 1), repeat=QUARTERS) if sum(map(abs, step)) <= RADIUS]
    # Of two tiles, the one with the smaller key looks for the other.
    near = F.explode(F.transform(F.array(*[F.lit(step).cast("bigint") for step in steps if step >= 0]), lambda step: F.col("counts") + step))
    x = tiles.select(F.col("counts").alias("own"), near.alias("counts"), F.col("tile").alias("from"), F.col("ids").alias("x"))
    pairs = x.join(tiles.withColumnRenamed("ids", "y"), "counts").where((F.col("own") != F.col("counts")) | (F.col("from") <= F.col("tile")))
    return pairs.select("x", "y").mapInArrow(_compare, "a bigint, b bigint")


def group_documents(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows without their text but with ``fingerprint`` (64 bits as a signed number) and ``component_id``.

    ``component_id`` is the smallest id of the texts linked to this one, directly or through others.
    """
    documents = w.in_small_batches(documents)
    rest = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in {"text", "fingerprint", "component_id"}]
    marked = w.stored(documents.select(*rest, fingerprint_texts("text").alias("fingerprint")), "fingerprints")
    prints = w.stored(marked.groupBy(F.col("fingerprint").alias("id")).agg(F.min(F.col(f"`{id_column}`")).alias("own_id")), "distinct-fingerprints")
    known = connect(w.stored(link_fingerprints(prints.select("id")), "fingerprint-links"))
    grouped = w.stored(prints.join(known, "id", "left").select("id", "own_id", F.coalesce("component", "id").alias("component")), "fingerprint-groups")
    smallest = grouped.groupBy("component").agg(F.min("own_id").alias("component_id"))
    labels = w.stored(grouped.join(smallest, "component").select(F.col("id").alias("fingerprint"), "component_id"), "fingerprint-labels")
    return marked.join(labels, "fingerprint", "left").select(*rest, "fingerprint", "component_id")


def document_fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    grouped = group_documents(read_table(spark, root, "documents").select("doc_id", "text"))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
