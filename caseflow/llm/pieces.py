"""SentencePiece models run by the ``tokenizers`` library.

The model file is parsed and rebuilt as a tokenizer with the same normaliser,
white-space marker, scores and byte fallback. Texts of a batch are then encoded
by several threads at once. Every text is also decoded again, and its ids can be
compared with those of the ``sentencepiece`` library itself.

Both kinds of model work: unigram models keep their scores, BPE models get their
merges back from the scores of the merged pieces. A BPE model without pieces that
go on past a word's end is run word by word, which gives the same ids and lets the
tokenizer remember frequent words.

Defined cases: a NULL or empty text has no ids and decodes to an empty text; text
that spells a control piece such as ``</s>`` stays ordinary text; characters
outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from caseflow.llm import words as w
from caseflow.sources.tables import read_table

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
BATCH_BYTES = 1 << 19


def _merges(pieces: dict[str, float], ids: dict[str, int]) -> list[tuple[str, str]]:
    """Every way to put a piece together from two others, best piece first."""
    found = [(-score, ids[piece[:cut]], ids[piece[cut:]], piece[:cut], piece[cut:])
             for piece, score in pieces.items() for cut in range(1, len(piece)) if piece[:cut] in pieces and piece[cut:] in pieces]
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(model: bytes) -> Tokenizer:
    """A tokenizer with the same ids as the given serialised SentencePiece model."""
    proto = ModelProto.FromString(model)
    trainer, rules, kinds = proto.trainer_spec, proto.normalizer_spec, ModelProto.SentencePiece
    ids = {p.piece: i for i, p in enumerate(proto.pieces)}
    ordinary = {p.piece: p.score for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
    split = None
    if trainer.model_type == trainer.UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in proto.pieces], trainer.unk_id, trainer.byte_fallback)
    elif trainer.model_type == trainer.BPE:
        core = models.BPE(ids, _merges(ordinary, ids), unk_token=proto.pieces[trainer.unk_id].piece, fuse_unk=True, byte_fallback=trainer.byte_fallback)
        if not any(MARKER in piece.lstrip(MARKER) for piece in ordinary):
            split = pre_tokenizers.Split(Regex(f"{MARKER}*[^{MARKER}]+|{MARKER}+"), "isolated")
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    steps: list[normalizers.Normalizer] = []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    steps.append(normalizers.Replace(" ", MARKER))
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence(steps)
    if split:
        tokenizer.pre_tokenizer = split
    cut = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *cut])
    return tokenizer


class Encoder:
    """Encodes texts unit by unit, and remembers the ids of each distinct unit.

    A unit is a word with the white space before it where the model allows that,
    else the whole text. Each new unit is also decoded again, and encoded by the
    ``sentencepiece`` library; ``lossy`` and ``unlike`` hold the units that come
    back changed and those on which the two libraries disagree. Units stay
    independent in both directions, so what holds for all of them holds for the text.
    """

    #: When more units than this are known, those not used since the last time are forgotten.
    MAX_KNOWN = 100_000

    def __init__(self, model: bytes):
        self.tokenizer = build_tokenizer(model)
        self.original = SentencePieceProcessor(model_proto=model)
        rules = ModelProto.FromString(model).normalizer_spec
        by_word = (self.tokenizer.pre_tokenizer is not None and rules.add_dummy_prefix
                   and not rules.precompiled_charsmap and not rules.remove_extra_whitespaces)
        self.split = re.compile(f"[ {MARKER}]*[^ {MARKER}]+|[ {MARKER}]+").findall if by_word else None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.lossy: set[str] = set()
        self.unlike: set[str] = set()

    def _learn(self, units: list[str]) -> None:
        texts = [unit[1:] for unit in units] if self.split else units
        ours = [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        theirs = self.original.encode(texts, num_threads=1)
        back = self.decode(ours)
        for unit, text, ids, expected, decoded in zip(units, texts, ours, theirs, back, strict=True):
            if not text and unit:  # a single space: both libraries drop an empty text before they add the marker
                ids = expected = [self.tokenizer.token_to_id(MARKER)]
            self.known[unit] = np.array(ids, dtype=np.int32).tobytes()
            if decoded != text:
                self.lossy.add(unit)
            if ids != expected:
                self.unlike.add(unit)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool], list[bool]]:
        """Per text its ids, whether they decode to it, and whether the ``sentencepiece`` library gives the same."""
        units = [self.split(f" {text}") if self.split and text else [text] * bool(text) for text in texts]
        if len(self.known) > self.MAX_KNOWN:
            forgotten = self.older.keys() - self.known.keys()
            self.lossy -= forgotten
            self.unlike -= forgotten
            self.older, self.known = self.known, {}
        new = set().union(*units) - self.known.keys()
        kept = new & self.older.keys()
        self.known.update((unit, self.older[unit]) for unit in kept)
        if new := list(new - kept):
            self._learn(new)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, found)), dtype=np.int32) for found in units]
        return ids, *([not failed or failed.isdisjoint(found) for found in units] for failed in (self.lossy, self.unlike))

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=1)
def _encoder(model: bytes, threads: int) -> Encoder:
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    return Encoder(model)


def read_model(path: str | None = None) -> bytes:
    """The model at ``path``; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


ENCODED = StructType([StructField("ids", ArrayType(IntegerType())), StructField("n_tokens", LongType()),
                      StructField("round_trip", BooleanType()), StructField("same_as_original", BooleanType())])


def encode_texts(text: Column, model: bytes, threads: int = 2) -> Column:
    """Ids of each text, their number, whether they decode to the text, and whether the original library agrees."""
    @F.arrow_udf(ENCODED)
    def encode(texts: pa.Array) -> pa.Array:
        encoder, parts, at = _encoder(model, threads), [], 0
        while at < len(texts):
            rows = max(1, min(len(texts) - at, BATCH_BYTES * (len(texts) - at) // max(1, texts.slice(at).nbytes)))
            ids, whole, same = encoder.encode([x or "" for x in texts.slice(at, rows).to_pylist()])
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
            parts.append(pa.StructArray.from_arrays(
                [w.list_array(np.concatenate(ids), bounds), pa.array(np.diff(bounds), pa.int64()), pa.array(whole), pa.array(same)],
                ENCODED.names))
            at += rows
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("ids", pa.list_(pa.int32())), ("n_tokens", pa.int64()), ("round_trip", pa.bool_()), ("same_as_original", pa.bool_())]))
    return encode(text)


def decode_ids(ids: Column, model: bytes, threads: int = 2) -> Column:
    """The text of each list of ids; NULL where the list is NULL."""
    @F.arrow_udf(StringType())
    def decode(lists: pa.Array) -> pa.Array:
        values = lists.to_pylist()
        texts = _encoder(model, threads).decode([x or [] for x in values])
        return pa.array([None if x is None else text for x, text in zip(values, texts, strict=True)], pa.string())
    return decode(ids)


def encode_documents(documents: DataFrame, model: bytes, threads: int = 2) -> DataFrame:
    """``documents`` with the text replaced by its ids and checks; input columns with their names give way."""
    documents = w.in_small_batches(documents)
    results = {"text", *ENCODED.names}
    rest = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in results]
    encoded = w.free_name(documents, "encoded")
    return documents.select(*rest, encode_texts(F.col("text"), model, threads).alias(encoded)).select(*rest, f"{encoded}.*")


def document_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, checked against a decode and against the original library."""
    return encode_documents(read_table(spark, root, "documents").select("doc_id", "text"), read_model())
