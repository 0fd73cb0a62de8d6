"""Tokens of two tokenizers aligned over the same texts.

A byte-level BPE vocabulary and a SentencePiece model both encode a text; wherever a
token of each ends at the same byte, the text can be cut, and the tokens between two
cuts form a group that covers the same bytes on both sides.

Groups are found by pointer jumping over all tokens of a batch at once. Every token
points to the farthest-reaching token that overlaps it. Replacing each pointer by the
pointer's own pointer doubles its reach, until all tokens of a group point to the
same last one, which labels the group.

Two tokens whose ends coincide are linked. How often a pair of vocabulary entries is
linked in the whole corpus shows which entry of one vocabulary stands for which of
the other.

Defined cases: SentencePiece puts a space before a text, so the other vocabulary gets
one as well; text that spells a special token stays ordinary text; NULL and empty
texts, and texts whose bytes one of the two doesn't give back (such as one with the
white-space marker itself), have no tokens; repeated rows count each time.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from caseflow.llm import words as w
from caseflow.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
BATCH_BYTES = 1 << 19

#: How byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pairs that are looked up without a shuffle: the most frequent ones, about 6 MB.
FREQUENT = 1 << 18


class Alignment(NamedTuple):
    """Tokens of several texts. ``a``, ``b``: ids; ``group_a``, ``group_b``: the group of each token, in text order;
    ``last_a``, ``last_b``: the last token of each group; ``in_a``, ``in_b``, ``groups``: where each text starts in them."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray
    in_a: np.ndarray
    in_b: np.ndarray
    groups: np.ndarray


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1 for itself, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def label_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For all tokens, those of ``a`` first, the number of the last token of their group. Both sides end at the same byte."""
    covers_a = np.searchsorted(ends_b, ends_a)  # the token of b that holds the last byte of a token of a
    covers_b = np.searchsorted(ends_a, ends_b)
    own = len(ends_a) + np.arange(len(ends_b))
    together = ends_a[covers_b] == ends_b
    target = np.concatenate([len(ends_a) + covers_a, np.where(together, own, covers_b)])
    while True:
        further = target[target]
        if (further == target).all():
            return target
        target = further


class Aligner:
    """Both tokenizers, built from the contents of their files."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes):
        letters, vocabulary = byte_letters(), json.loads(byte_vocabulary)
        special = {token["content"] for token in vocabulary["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
        self.a = Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        pieces = range(self.b.get_piece_size())
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.length_a, self.length_b = (np.array(list(map(len, entries))) for entries in (self.bytes_a, self.bytes_b))
        #: Each id followed by a comma, by what ends its side of a group, and so on for the other vocabulary.
        self.names = np.array([f"{i}{mark}" for entries, end in ((self.bytes_a, "|"), (self.bytes_b, ";")) for mark in (",", end) for i in range(len(entries))], dtype=object)

    def align(self, texts: list[str]) -> Alignment:
        sides: tuple[list[list[int]], list[list[int]]] = ([], [])
        for text, pieces in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            whole = f" {text}".encode()
            tokens = self.a.encode_ordinary(f" {text}") if text else []
            same = text and b"".join(map(self.bytes_b.__getitem__, pieces)) == whole and b"".join(map(self.bytes_a.__getitem__, tokens)) == whole
            sides[0].append(tokens if same else [])
            sides[1].append(pieces if same else [])
        a, b = (np.fromiter(chain.from_iterable(side), dtype=np.int64) for side in sides)
        in_a, in_b = (np.concatenate([[0], np.cumsum([len(ids) for ids in side], dtype=np.int64)]) for side in sides)
        label = label_groups(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        last_b = np.flatnonzero(label[len(a):] == len(a) + np.arange(len(b)))
        group = np.searchsorted(last_b, label - len(a))
        last_a = np.searchsorted(group[:len(a)], np.arange(len(last_b)), side="right") - 1
        return Alignment(a, b, group[:len(a)], group[len(a):], last_a, last_b, in_a, in_b, np.searchsorted(last_b, in_b))


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def read_vocabularies(folder: str | None = None) -> tuple[bytes, bytes]:
    """The two files in ``folder``, by default the one that TOKENIZER_DIR names."""
    def read(name: str) -> bytes:
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()
    return read(BYTE_FILE), read(PIECE_FILE)


def _some_texts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts, about ``BATCH_BYTES`` at a time."""
    held, size = [], 0
    for text in texts.to_pylist():
        held.append(text or "")
        size += len(held[-1])
        if size >= BATCH_BYTES:
            yield held
            held, size = [], 0
    yield held


TOKENS = ArrayType(IntegerType())
GROUPS = ArrayType(StructType([StructField("a", TOKENS), StructField("b", TOKENS)]))


def align_texts(text: Column, vocabularies: tuple[bytes, bytes]) -> Column:
    """The groups of each text in order, each with its ids of both vocabularies."""
    @F.arrow_udf(GROUPS)
    def align(texts: pa.Array) -> pa.Array:
        parts = []
        for some in _some_texts(texts):
            found = _aligner(*vocabularies).align(some)
            ids = [w.list_array(tokens.astype(np.int32), np.concatenate([[0], last + 1])) for tokens, last in ((found.a, found.last_a), (found.b, found.last_b))]
            parts.append(pa.ListArray.from_arrays(pa.array(found.groups, pa.int32()), pa.StructArray.from_arrays(ids, ["a", "b"])))
        return pa.concat_arrays(parts)
    return align(text)


MEASURES = StructType([*[StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups")], StructField("groups_sha256", StringType()),
                       StructField("pairs", ArrayType(LongType())), StructField("times", ArrayType(IntegerType()))])


def _digests(aligner: Aligner, found: Alignment) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; an empty text for no groups."""
    ends_a, ends_b = np.isin(np.arange(len(found.a)), found.last_a), np.isin(np.arange(len(found.b)), found.last_b)
    size_a, size_b = len(aligner.bytes_a), len(aligner.bytes_b)
    # A group's tokens of a come first, then those of b: each token moves on by the other side's tokens before it.
    before = np.concatenate([[0], found.last_b + 1])
    order = np.empty(len(found.a) + len(found.b), dtype=np.int64)
    order[np.arange(len(found.a)) + before[found.group_a]] = found.a + ends_a * size_a
    order[np.arange(len(found.b)) + found.last_a[found.group_b] + 1] = found.b + 2 * size_a + ends_b * size_b
    names, bounds = aligner.names[order].tolist(), (found.in_a + found.in_b).tolist()
    return [hashlib.sha256("".join(names[start:end])[:-1].encode()).hexdigest() if end > start else "" for start, end in zip(bounds, bounds[1:], strict=False)]


def measure_texts(text: Column, vocabularies: tuple[bytes, bytes]) -> Column:
    """Tokens and groups of each text, a digest of the groups, and its linked pairs of ids with how often they occur in it.

    A pair is one number: the first id times the size of the second vocabulary, plus the second id.
    """
    @F.arrow_udf(MEASURES)
    def measure(texts: pa.Array) -> pa.Array:
        parts, aligner = [], _aligner(*vocabularies)
        for some in _some_texts(texts):
            found, size = aligner.align(some), len(aligner.bytes_b)
            number = np.repeat(np.arange(len(some)), np.diff(found.groups))
            every = number * (len(aligner.bytes_a) * size) + found.a[found.last_a] * size + found.b[found.last_b]
            pairs, times = np.unique(every, return_counts=True)
            bounds = np.searchsorted(pairs, np.arange(len(some) + 1) * (len(aligner.bytes_a) * size))
            pairs %= len(aligner.bytes_a) * size
            counts = [pa.array(np.diff(starts), pa.int64()) for starts in (found.in_a, found.in_b, found.groups)]
            parts.append(pa.StructArray.from_arrays([*counts, pa.array(_digests(aligner, found), pa.string()), w.list_array(pairs, bounds),
                                                     w.list_array(times.astype(np.int32), bounds)], MEASURES.names))
        return pa.concat_arrays(parts)
    return measure(text)


def count_pairs(measured: DataFrame, size_b: int) -> DataFrame:
    """How often each pair is linked in the whole corpus (``total``), and whether no other pair of its second id is more often."""
    totals = (measured.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("total"))
              .withColumn("b", F.col("pair") % size_b))
    totals = w.stored(totals, "linked-pairs")
    return totals.join(totals.groupBy("b").agg(F.max("total").alias("most")), "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))


def compare_vocabularies(documents: DataFrame, vocabularies: tuple[bytes, bytes]) -> DataFrame:
    """Replace the text by how its tokens align: ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and figures of its links.

    ``n_best`` counts the links whose pair is the most frequent of its second id in the
    corpus, ties included; ``count_sum`` adds up how often each link's pair occurs there.
    Input columns with these names give way.
    """
    documents = w.in_small_batches(documents)
    results = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rest = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in {"text", *results}]
    row, found = w.free_name(documents, "row"), w.free_name(documents, "found")
    measured = w.stored(documents.select(*rest, F.monotonically_increasing_id().alias(row), measure_texts(F.col("text"), vocabularies).alias(found)), "aligned-texts")
    pairs = w.stored(count_pairs(measured.select(f"{found}.*"), len(_aligner(*vocabularies).bytes_b)), "pair-counts")
    links = measured.select(F.col(row).alias("row"), F.inline(F.arrays_zip(f"{found}.pairs", f"{found}.times"))).withColumnRenamed("pairs", "pair")
    # The most frequent pairs make up nearly all links: only the links of the others are shuffled.
    frequent = F.broadcast(w.stored(pairs.orderBy(F.desc("total"), "pair").limit(FREQUENT), "frequent-pairs"))
    rare = links.join(frequent, "pair", "left_anti").join(pairs, "pair")

    def add_up(joined: DataFrame) -> DataFrame:
        return joined.groupBy("row").agg(F.sum(F.col("total") * F.col("times")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"))
    sums = add_up(links.join(frequent, "pair")).unionAll(add_up(rare)).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    of_row = sums.select(F.col("row").alias(row), F.struct("count_sum", "n_best").alias("sums"))
    value = {"n_links": F.col(f"{found}.n_groups"), "n_best": F.coalesce("sums.n_best", F.lit(0)), "count_sum": F.coalesce("sums.count_sum", F.lit(0))}
    return measured.join(of_row, row, "left").select(*rest, *[value.get(name, F.col(f"{found}.{name}")).alias(name) for name in results])


def document_alignment_job(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    return compare_vocabularies(read_table(spark, root, "documents").select("doc_id", "text"), read_vocabularies())
