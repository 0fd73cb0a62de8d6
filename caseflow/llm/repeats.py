"""Removing long passages that occur more than once, to the byte.

A byte is removed when a string of ``LENGTH`` bytes over it also starts anywhere
else, in the same text or another. As in prefix doubling over suffixes, strings at
all positions are ranked by short beginnings first, positions with a unique string
are dropped, and the rest are ranked again by longer strings until ``LENGTH`` is
reached. Two things keep this from taking a row per byte and round:

* Positions start out in groups. Each string of ``LENGTH`` bytes is filed under its
  anchor, the ``GRAM`` bytes in it with the smallest hash. Equal strings have the same
  anchor at the same place, and about one byte in 190 is an anchor.
* A group has a core, the bytes that all of its strings share, and a reach, the
  bytes that any of them covers. When the core is unique, so is every string; when
  the reach occurs twice, so does every string. Only groups between, which lie at the
  edges of repeated passages, are split into smaller ones, at last into single strings.

Ranks are 64-bit fingerprints of the strings, so they need no global sort. Groups
found to repeat stand for all their copies by one row, so frequent passages stay
cheap.

Defined cases: texts are UTF-8 bytes; NULL is empty; texts under ``LENGTH`` bytes keep
everything; equal texts of at least that length lose everything, each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from caseflow.llm import words as w
from caseflow.sources.tables import read_table

LENGTH = 400
GRAM = 32
#: Sizes of the groups that open ones are split into, by round.
SPLITS = (24, 1)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POSITION = np.uint64(0xFFFFFFFF)

GROUP = StructType([StructField(name, IntegerType()) for name in ("anchor", "first", "last", "begin")]
                   + [StructField(name, LongType()) for name in ("core", "reach")])
SCANNED = StructType([StructField("n_bytes", LongType()), StructField("digest", StringType()), StructField("groups", ArrayType(GROUP))])
CUT = StructType([StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept_sha256", StringType())])


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(count, dtype=np.uint64)
    done = 1
    while done < count:
        powers[done:2 * done] = powers[:min(done, count - done)] * np.uint64(pow(base, done, 1 << 64))
        done *= 2
    return powers


def _power_table(base: int, count: int) -> np.ndarray:
    return _powers(base, 1 << max(18, (count - 1).bit_length()))


class Strings:
    """Fingerprints of any substrings of ``data``, from sums over its beginnings."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[:len(data)], out=self.sums[1:])
        self.back = _power_table(_INVERSE, len(data) + 1)

    def fingerprint(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return w.mix((self.sums[end] - self.sums[start]) * self.back[start] + w.mix((end - start).astype(np.uint64))).view(np.int64)


def _parts(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The texts as they are, or a very long one in overlapping parts with their offset: each string lies in one part."""
    if len(data) <= 16 * w.PIECE_BYTES:
        yield data, bounds, 0
        return
    for offset in range(0, len(data) - LENGTH + 1, 8 * w.PIECE_BYTES):
        part = data[offset:offset + 8 * w.PIECE_BYTES + LENGTH - 1]
        yield part, np.array([0, len(part)]), offset


def _anchored(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring strings with one anchor: text, anchor, first and last start, core, reach."""
    strings = len(data) - LENGTH + 1
    long_texts = np.flatnonzero(np.diff(bounds) >= LENGTH)
    if not len(long_texts):
        return (np.zeros(0, np.int64),) * 6
    eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    grams = len(data) - GRAM + 1
    hashes = np.zeros(grams, dtype=np.uint64)
    for shift in range(0, GRAM, 8):
        hashes = (hashes + eights[shift:shift + grams]) * np.uint64(_BASE)
        hashes ^= hashes >> np.uint64(29)
    order = (w.mix(hashes) & ~_POSITION) | np.arange(grams, dtype=np.uint64)
    window, size = LENGTH - GRAM + 1, 1
    least = order
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:strings], least[window - size:window - size + strings])
    change = np.zeros(strings + 1, dtype=np.int32)
    change[bounds[long_texts]] += 1
    np.add.at(change, bounds[long_texts + 1] - LENGTH + 1, -1)
    start = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    anchor = (least[start] & _POSITION).astype(np.int64)
    text = np.searchsorted(bounds, start, side="right") - 1
    opens = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    closes = np.concatenate([opens[1:], [len(start)]]) - 1
    anchor, first, last = anchor[opens], start[opens], start[closes]
    found = Strings(data)
    return text[opens], anchor, first, last, found.fingerprint(anchor, anchor + GRAM), found.fingerprint(first, last + LENGTH)


def _group_array(columns: list[np.ndarray], bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(column, pa.int32() if i < 4 else pa.int64()) for i, column in enumerate(columns)], GROUP.names))


@F.arrow_udf(SCANNED)
def scan_texts(texts: pa.Array) -> pa.Array:
    """Size and SHA-256 of each text, and the groups of its strings."""
    rows, found = 0, []
    for data, bounds in w.text_pieces(texts):
        for part, part_bounds, offset in _parts(data, bounds):
            text, anchor, first, last, core, reach = _anchored(part, part_bounds)
            begin = part_bounds[text] - offset
            found.append((text + rows, anchor - begin, first - begin, last - begin, first - begin, core, reach))
        rows += len(bounds) - 1
    row, *columns = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 7
    sizes = [(len(raw), hashlib.sha256(raw).hexdigest()) for raw in ((text.as_py() or "").encode() for text in texts)]
    return pa.StructArray.from_arrays(
        [pa.array([size for size, _ in sizes], pa.int64()), pa.array([digest for _, digest in sizes], pa.string()),
         _group_array(columns, np.searchsorted(row, np.arange(len(sizes) + 1)))], SCANNED.names)


def split_groups(text: Column, groups: Column, size: int) -> Column:
    """Split each text's groups so that ``size`` places of the anchor at most fall into one."""
    @F.arrow_udf(ArrayType(GROUP))
    def split(texts: pa.Array, groups: pa.Array) -> pa.Array:
        found, counts = [], []
        for text, given in zip(texts, groups, strict=True):
            data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
            anchor, first, last = (given.values.field(name).to_numpy().astype(np.int64) for name in ("anchor", "first", "last"))
            nearest, farthest = (anchor - last) // size, (anchor - first) // size
            n = farthest - nearest + 1
            anchor, first, last = (np.repeat(x, n) for x in (anchor, first, last))
            block = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(nearest, n)
            low, high = anchor - block * size - size + 1, anchor - block * size
            strings = Strings(data)
            core = strings.fingerprint(high, low + LENGTH)
            whole = (low >= 0) & (high + LENGTH <= len(data))
            # A reach beyond the text can't occur in it: such a group is never settled as a whole.
            reach = np.where(whole, strings.fingerprint(np.where(whole, low, 0), np.where(whole, high + LENGTH, 0)), 0)
            found.append((anchor, np.maximum(first, low), np.minimum(last, high), low, core, reach))
            counts.append(len(anchor))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 6
        return _group_array(columns, np.concatenate([[0], np.cumsum(counts)]))
    return split(text, groups)


@F.arrow_udf(CUT)
def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text without the spans, which are sorted and apart: sizes and SHA-256."""
    rows = []
    for text, given in zip(texts, spans, strict=True):
        data, at, kept, removed = text.as_py().encode(), 0, hashlib.sha256(), 0
        for span in given.as_py():
            kept.update(data[at:span["start"]])
            removed += span["end"] - span["start"]
            at = span["end"]
        kept.update(data[at:])
        rows.append((removed, len(given), kept.hexdigest()))
    return pa.StructArray.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))], CUT.names)


def settle(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide groups by their strings' ranks: those that repeat as a whole, and what has to be split.

    ``groups``: text_id, anchor, first, last, begin (of the reach), core, reach, and ``known`` for groups
    already found to repeat, which are there for others to be compared with. Of
    these, what has to be split keeps one for each reach.
    """
    occurs = F.sum(F.when(F.col("known"), 2).otherwise(1))
    # Both sides of each join are plain tables, so that a frequent string's rows can be split over tasks.
    groups = w.stored(groups, "ranked-strings")
    repeated = w.stored(groups.groupBy("core").agg(occurs.alias("n")).where("n > 1").select("core"), "repeated-strings")
    shared = w.stored(groups.join(repeated, "core", "left_semi"), "shared-strings")
    # Groups of two anchors can reach over the very same bytes: only another place is another occurrence.
    place = F.struct("text_id", "begin")
    reaches = w.stored(shared.where("reach <> 0").groupBy("reach")
                       .agg(F.min(place).alias("one"), (F.bool_or("known") | (F.min(place) != F.max(place))).alias("twice")), "repeated-reaches")
    marked = w.stored(shared.join(reaches, "reach", "left").withColumns({
        "done": F.col("known") | F.coalesce("twice", F.lit(False)),
        "one": F.coalesce(F.col("one") == place, F.lit(True))}), "marked-strings")
    left = marked.where("not done")
    beside = marked.where("done and one").join(left.select("core").distinct(), "core", "left_semi")
    columns = ["text_id", "anchor", "first", "last"]
    return (marked.where("done and not known").select("text_id", "first", "last"),
            left.select(*columns, F.lit(False).alias("known")).unionAll(beside.select(*columns, F.lit(True).alias("known"))))


def find_repeats(documents: DataFrame, id_column: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Scan ``documents`` for repeated passages.

    Returns the rows without their text but with ``text_key``, ``n_bytes``, ``digest``
    and ``copied`` (the text occurs again as a whole), and the texts with repeated
    passages that aren't copied: text_key, text, and ``spans``, sorted and apart.
    """
    documents = w.in_small_batches(documents)
    key, scan = w.free_name(documents, "text_key"), w.free_name(documents, "scan")
    rest = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("text", *SCANNED.names, "copied")]
    text_key, own_id = F.unhex(F.md5("text")), F.coalesce(F.col(f"`{id_column}`"), F.lit(0))
    scanned = w.stored(documents.select(*rest, text_key.alias(key), scan_texts("text").alias(scan)).select(*rest, key, f"{scan}.*"), "scanned-texts")
    # One row stands for all copies of a text, named by its key and smallest id.
    sizes = scanned.where(F.col("n_bytes") >= LENGTH).groupBy(F.col(key).alias("text_key")).agg(F.min(own_id).alias("own_id"), F.count("*").alias("n"))
    texts = w.stored(sizes.select(F.struct("text_key", "own_id").alias("text_id"), (F.col("n") > 1).alias("copied")), "distinct-texts")
    groups = (scanned.where(F.size("groups") > 0).select(F.struct(F.col(key).alias("text_key"), own_id.alias("own_id")).alias("text_id"), "groups")
              .join(texts, "text_id").dropDuplicates(["text_id"])
              .select("text_id", F.col("copied").alias("known"), F.inline("groups")))

    def with_text(rows: DataFrame) -> DataFrame:
        sources = documents.select(F.struct(text_key.alias("text_key"), own_id.alias("own_id")).alias("text_id"), "text")
        return sources.join(rows, "text_id").dropDuplicates(["text_id"])
    found = []
    for size in SPLITS:
        repeated, left = settle(groups)
        found.append(repeated)
        by_text = w.stored(left.groupBy("text_id", "known").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("groups")), "open-strings")
        parts = with_text(by_text.groupBy("text_id").agg(F.collect_list(F.struct("known", "groups")).alias("by_known"))).select(
            "text_id", "text", F.explode("by_known").alias("x"))
        groups = parts.select("text_id", F.col("x.known").alias("known"), F.inline(split_groups(F.col("text"), F.col("x.groups"), size)))
    found.append(settle(groups)[0])
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionAll(more)

    def merge(seen: Column, x: Column) -> Column:
        joins = (F.size(seen) > 0) & (x["start"] <= F.element_at(seen, -1)["end"])
        grown = F.struct(F.element_at(seen, -1)["start"].alias("start"), F.greatest(F.element_at(seen, -1)["end"], x["end"]).alias("end"))
        return F.when(joins, F.concat(F.slice(seen, F.lit(1), F.size(seen) - 1), F.array(grown))).otherwise(F.concat(seen, F.array(x)))
    merged = F.reduce(F.array_sort(F.collect_list(F.struct(F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end")))),
                      F.array().cast("array<struct<start:int,end:int>>"), merge)
    cuts = w.stored(spans.groupBy("text_id").agg(merged.alias("spans")), "repeated-spans")
    copied = texts.select("text_id.text_key", "copied")
    rows = (scanned.drop("groups").withColumnRenamed(key, "text_key").join(copied.where("copied"), "text_key", "left")
            .withColumn("copied", F.coalesce("copied", F.lit(False))))
    return rows, with_text(cuts).select("text_id.text_key", "text", "spans")


def cut_documents(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows without their text but with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of what is left."""
    rows, cuts = find_repeats(documents, id_column)
    left = w.stored(cuts.select("text_key", cut_spans("text", "spans").alias("cut")).select("text_key", "cut.*"), "cut-texts")
    none = F.lit(0).cast("bigint")
    results = ("text_key", "digest", "copied", *CUT.names)
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns if c not in CUT.names]).join(left, "text_key", "left").select(
        *[F.col(f"`{c}`") for c in rows.columns if c not in results],
        F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", none)).alias("n_removed"),
        F.when(F.col("copied"), F.lit(1).cast("bigint")).otherwise(F.coalesce("n_spans", none)).alias("n_spans"),
        F.when(F.col("copied"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"))


def document_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes in repeated passages, the number of such passages, a digest of what is left, and whether there are any."""
    return cut_documents(read_table(spark, root, "documents").select("doc_id", "text")).withColumn("repeated", F.col("n_removed") > 0)
