"""Finding benchmark passages in training documents by winnowing.

A benchmark item is known by its windows of ``WINDOW`` consecutive words. Of the
``GRAM``-word sequences inside a window only the one with the smallest hash, its
fingerprint, is used to look for it: neighbouring windows mostly share their
fingerprint, and two equal windows always have the same one, so no shared
passage of at least ``WINDOW`` words can be missed. Items with fewer words are
one window, which is its own fingerprint.

A document's fingerprints are first tested against a bit map of the benchmark's
fingerprints. Its size is fixed (``2 ** MAP_BITS`` bits), whatever the size of
the benchmark; it lets through every true hit and, while the benchmark is small
beside it, little else. What passes is joined with the benchmark, and each hit
is extended to the whole window before it counts.

Defined cases: texts are compared in lower case (A-Z), words are runs of digits,
letters and non-ASCII characters; NULL or empty texts have no words and no hits;
equal texts get equal results; an empty benchmark gives no hits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import words as w
from caseflow.sources.tables import read_table

WINDOW = 10
GRAM = 5
MAP_BITS = 26

WINDOW_TYPE = "array<struct<start:int,size:int,print:bigint,window:bigint>>"


def _windows(hashes: np.ndarray, found: w.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of every window of ``size`` words that lies in one text."""
    whole = np.flatnonzero(w.within_text(found, size))
    window = w.hash_windows(hashes, size)
    if size < WINDOW:
        return whole, window[whole], window[whole]
    grams = w.hash_windows(hashes, GRAM)
    smallest = grams[:len(window)].copy()
    for shift in range(1, size - GRAM + 1):
        np.minimum(smallest, grams[shift:shift + len(window)], out=smallest)
    return whole, smallest[whole], window[whole]


def _scan(texts: pa.Array, sizes: Sequence[int], bit_map: np.ndarray | None) -> pa.Array:
    """Per text the number of words and its windows: those the bit map lets through, or of items (no map) all."""
    n_words, counts, rows = [], [], []
    for data, bounds in w.text_pieces(texts):
        data = w.LOWER[data]
        found = w.find_words(data, bounds, w.PLAIN_WORD)
        hashes = w.hash_ranges(data, found.start, found.end)
        lengths = np.diff(found.first)
        kept = []
        for size in sizes:
            start, prints, window = _windows(hashes, found, size)
            if bit_map is None:
                wanted = (lengths[found.text[start]] == size) | (size == WINDOW)
            else:
                bit = prints >> np.uint64(64 - MAP_BITS)
                wanted = (bit_map[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            start = start[wanted]
            kept.append(np.stack([found.text[start], start - found.first[found.text[start]], np.full(len(start), size),
                                  prints[wanted].view(np.int64), window[wanted].view(np.int64)]))
        table = np.concatenate(kept, axis=1)
        table = table[:, np.argsort(table[0], kind="stable")]
        n_words.append(lengths)
        counts.append(np.bincount(table[0], minlength=len(lengths)))
        rows.append(table[1:])
    start, size, prints, window = np.concatenate(rows, axis=1) if rows else np.zeros((4, 0), np.int64)
    windows = pa.StructArray.from_arrays(
        [pa.array(start, pa.int32()), pa.array(size, pa.int32()), pa.array(prints, pa.int64()), pa.array(window, pa.int64())],
        ["start", "size", "print", "window"])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
         pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), windows)], ["n_words", "windows"])


def scan_texts(text: Column, sizes: Sequence[int], bit_map: np.ndarray | None = None) -> Column:
    @F.arrow_udf(f"struct<n_words:bigint,windows:{WINDOW_TYPE}>")
    def scan(texts: pa.Array) -> pa.Array:
        return _scan(texts, sizes, bit_map)
    return scan(text)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of all items: size, print, window, and the ids of the items that hold them."""
    items = benchmark.select("item_id", F.explode(scan_texts(F.col("text"), range(1, WINDOW + 1))["windows"]).alias("w"))
    return items.groupBy("w.size", "w.print", "w.window").agg(F.collect_set("item_id").alias("items"))


def fingerprint_map(windows: DataFrame) -> np.ndarray:
    """A bit per leading ``MAP_BITS`` bits of a fingerprint, set where the benchmark has one."""
    position = F.shiftrightunsigned("print", 64 - MAP_BITS) + 1
    pieces = (windows.select(position.alias("p"))
              .groupBy(F.bitmap_bucket_number("p").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")))
    bits = np.zeros(1 << (MAP_BITS - 3), dtype=np.uint8)
    for row in pieces.toLocalIterator():
        piece = np.frombuffer(row["bits"], dtype=np.uint8)
        bits[(row["bucket"] - 1) * len(piece):][:len(piece)] = piece
    return bits


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scan ``documents`` for passages of ``benchmark``.

    Returns the rows without their text but with ``n_words`` and ``text_key``, and,
    per ``text_key`` with a hit, ``n_hit`` (words inside a benchmark window) and
    ``items`` (ids of the items with such windows).
    """
    documents = w.in_small_batches(documents)
    windows = w.stored(benchmark_windows(benchmark), "benchmark-windows")
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect()) or [WINDOW]
    key, scan = w.free_name(documents, "text_key"), w.free_name(documents, "scan")
    rest = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("text", "n_words")]
    scanned = w.stored(
        documents.select(*rest, F.md5("text").alias(key), scan_texts(F.col("text"), sizes, fingerprint_map(windows)).alias(scan))
        .select(*rest, key, f"{scan}.*"), "document-windows")
    candidates = (scanned.where(F.size("windows") > 0).select(F.col(key).alias("text_key"), "windows")
                  .dropDuplicates(["text_key"]).select("text_key", F.inline("windows")))
    covered = F.reduce(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end")))),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("reach")),
        lambda seen, x: F.struct((seen["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], seen["reach"]))).alias("n"),
                                 F.greatest(seen["reach"], x["end"]).alias("reach")),
        lambda seen: seen["n"])
    hits = (candidates.join(windows, ["size", "print", "window"]).groupBy("text_key")
            .agg(covered.alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    return scanned.select(*rest, F.col(key).alias("text_key"), "n_words"), w.stored(hits, "benchmark-hits")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text holds no benchmark passage."""
    _, hits = find_overlaps(documents.select("text"), benchmark)
    return documents.join(hits, F.md5(documents["text"]) == hits["text_key"], "left_anti")


def benchmark_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words inside benchmark passages, and which items these come from (as a digest of their ids)."""
    scanned, hits = find_overlaps(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<bigint>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return scanned.join(hits, "text_key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items.cast("array<string>")), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
