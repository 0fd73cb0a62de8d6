"""Clusters of vectors, fingerprint groups and aligned vocabularies, compared with plain versions over small tables."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from caseflow.llm import alignment, centroids, fingerprints
from caseflow.llm.near_duplicates import connect
from caseflow.sources.tables import read_table
from tests.llm.rows import TEXTS, in_order, made_documents, texts_of

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_clusters(rows, size, clusters=8, rounds=10):
    kept = [(i, [math.floor(float(x) * 1024) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda row: (hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]))
    centers = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), i) for i, c in enumerate(centers))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centers = [[sum(xs) // len(members[i]) for xs in zip(*members[i], strict=True)] if members[i] else c for i, c in enumerate(centers)]
    return [(i, *nearest(v)[::-1]) for i, v in kept], centers


def test_clusters_of_embeddings(spark, odd_root):
    vectors = read_table(spark, odd_root, "embeddings")
    expected, centers = plain_clusters([(row["vec_id"], row["embedding"]) for row in vectors.collect()], 64)
    found = centroids.cluster_vectors(vectors, "embedding", "vec_id", 64)
    assert in_order(found.vectors.select("vec_id", "cluster", "distance").collect()) == in_order(expected)
    assert found.centroids.tolist() == centers
    inertia = Counter()
    for _, cluster, distance in expected:
        inertia[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    result = centroids.embedding_clusters_job(spark, odd_root).collect()
    assert in_order(result) == in_order([(i, c, d, inertia[c], sum(inertia.values()), digests[c]) for i, c, d in expected])


def test_unusable_and_equal_vectors(spark):
    rows = [(1, [0.5, 0.5], "x"), (1, [0.5, 0.5], "x"), (2, [0.5, 0.5], None), (3, None, "x"), (4, [None, 1.0], "x"), (5, [math.nan, 1.0], "x"),
            (6, [math.inf, 1.0], "x"), (7, [1.0], "x"), (8, [], "x"), (9, [1e30, 0.0], "x"), (None, [-3.0001, 2.0], "x"), (10, [4.0, 4.0], "x")]
    made = spark.createDataFrame(rows, "id bigint, v array<double>, cluster string")
    found = centroids.cluster_vectors(made, "v", "id", 2, clusters=3)
    assert found.vectors.columns == ["id", "cluster", "distance"]
    assert sorted((row["id"] for row in found.vectors.collect()), key=repr) == [1, 1, 10, 2, None]
    # The equal vectors start as centroids 0, 1, ... by their digests; all of them go to the smallest number.
    assert len({row["cluster"] for row in found.vectors.where("id in (1, 2)").collect()}) == 1
    assert centroids.cluster_vectors(made.limit(0), "v", "id", 2).vectors.count() == 0


def test_search_finds_the_nearest_of_many_centroids():
    rng = np.random.default_rng(1)
    vectors, centers = rng.integers(-6, 7, (3000, 3)), rng.integers(-6, 7, (60, 3))
    distances = ((vectors[:, None] - centers[None]) ** 2).sum(axis=2)
    best, distance = centroids.find_nearest(vectors, centers)
    assert (best == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def plain_components(prints, radius=4):
    """Smallest member of each fingerprint's group."""
    prints, least = sorted(set(prints)), {}
    for start in prints:
        if start not in least:
            least[start], reached = start, [start]
            while reached:
                x = reached.pop()
                near = [y for y in prints if y not in least and ((x ^ y) & (1 << 64) - 1).bit_count() <= radius]
                least.update(dict.fromkeys(near, start))
                reached += near
    return least


@pytest.mark.parametrize("source", ["made", "odd"])
def test_fingerprint_groups(spark, odd_root, source):
    documents = made_documents(spark) if source == "made" else read_table(spark, odd_root, "documents")
    rows = []
    for doc_id, text in texts_of(documents):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        rows.append((doc_id, bits - (1 << 64) * (bits >> 63)))
    groups, smallest = plain_components([bits for _, bits in rows]), {}
    for doc_id, bits in rows:
        smallest[groups[bits]] = min((x for x in (doc_id, smallest.get(groups[bits])) if x is not None), default=None)
    found = fingerprints.group_documents(documents).select("doc_id", "fingerprint", "component_id").collect()
    assert in_order(found) == in_order([(doc_id, bits, smallest[groups[bits]]) for doc_id, bits in rows])


def test_crowded_fingerprints_keep_all_links(spark):
    """Thousands of fingerprints around a few centres fill several tiles of equal counts; chains of near ones stay whole."""
    rng = np.random.default_rng(2)
    centres = rng.integers(-(1 << 62), 1 << 62, 40).tolist() + [0, -1]
    prints = set(centres)
    for centre in centres[:3]:
        for _ in range(1500):
            flips = rng.choice(64, rng.integers(1, 6), replace=False)
            prints.add(int(np.int64(centre) ^ np.bitwise_xor.reduce(np.left_shift(np.int64(1), flips))))
    chain = 5
    for bit in range(0, 60, 4):
        chain ^= 15 << bit
        prints.add(chain)
    expected = plain_components(prints)
    known = connect(fingerprints.link_fingerprints(spark.createDataFrame([(x,) for x in prints], "id bigint")))
    assert {tuple(row) for row in known.collect()} == {(x, least) for x, least in expected.items() if x != least}


def test_fingerprints_of_no_rows(spark):
    assert fingerprints.group_documents(made_documents(spark).limit(0)).count() == 0


def plain_alignment(texts):
    """Per text its groups as (ids of a, ids of b), by comparing the byte offsets at which tokens end."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    letters, result = alignment.byte_letters(), []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False)
        ids, b = a.ids, second.encode(text) if text else []
        in_a = [bytes(letters[c] for c in token) for token in a.tokens]
        in_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]
        groups = []
        if text and b"".join(in_a) == b"".join(in_b) == f" {text}".encode():
            ends = [np.cumsum(list(map(len, side))).tolist() for side in (in_a, in_b)]
            done = [0, 0]
            for cut in sorted(set(ends[0]) & set(ends[1])):
                upto = [side.index(cut, start) + 1 for side, start in zip(ends, done, strict=True)]
                groups.append((ids[done[0]:upto[0]], b[done[1]:upto[1]]))
                done = upto
        result.append(groups)
    return result


@pytest.mark.parametrize("source", ["made", "odd"])
def test_aligned_vocabularies(spark, odd_root, source):
    # Made-up texts with control strings, the white-space marker, odd spaces and characters outside both vocabularies.
    odd_texts = ["<|endoftext|> </s><s>", "a▁b", "▁", " ", "  two  \n\t spaces ", "\x00\x1c\x85　x", "\U0001F468‍\U0001F469 क्ष", "don't 12345's"]
    documents = made_documents(spark, TEXTS + odd_texts) if source == "made" else read_table(spark, odd_root, "documents")
    rows = texts_of(documents)
    groups = plain_alignment([text for _, text in rows])
    links = Counter((a[-1], b[-1]) for text in groups for a, b in text)
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    expected = []
    for (doc_id, _), text in zip(rows, groups, strict=True):
        own = [(a[-1], b[-1]) for a, b in text]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in text)
        expected.append((doc_id, sum(len(a) for a, _ in text), sum(len(b) for _, b in text), len(text), len(text), sum(links[x] == most[x[1]] for x in own),
                         sum(links[x] for x in own), hashlib.sha256(written.encode()).hexdigest() if text else ""))
    vocabularies = alignment.read_vocabularies()
    found = alignment.compare_vocabularies(documents, vocabularies)
    assert in_order(found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()) == in_order(expected)
    aligned = documents.select(alignment.align_texts(F.col("text"), vocabularies).alias("groups")).collect()
    assert in_order([(str([(g["a"], g["b"]) for g in row["groups"]]),) for row in aligned]) == in_order([(str(text),) for text in groups])


def test_rare_pairs_count_as_well(spark, monkeypatch):
    """Pairs beyond the most frequent ones are looked up another way, with the same result."""
    documents = made_documents(spark)
    everything = alignment.compare_vocabularies(documents, alignment.read_vocabularies()).collect()
    monkeypatch.setattr(alignment, "FREQUENT", 3)
    assert in_order(alignment.compare_vocabularies(documents, alignment.read_vocabularies()).collect()) == in_order(everything)
    assert alignment.compare_vocabularies(documents.limit(0), alignment.read_vocabularies()).count() == 0
