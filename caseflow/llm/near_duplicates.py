"""Near-duplicate texts by a chosen-path set similarity join.

A text is the set of its ``SHINGLE``-word sequences; texts are linked when the sets'
Jaccard similarity reaches ``SIMILARITY``. To find candidates, texts walk down
random trees. A node of a tree chooses one or two places of the minwise signature,
and a text moves on to the child named by its own minwise value there. Two texts
meet at a child as often as their sets are similar; a node chooses
``1 / SIMILARITY`` places on average, so that pairs at the threshold keep a steady
chance to stay together. Nodes of up to ``LAST_NODE`` texts compare all of them;
larger ones compare each text with a few of their members, and all their texts walk
on as long as many of them aren't connected. ``TREES`` independent trees repeat this
until hardly any pair is missed.

Candidates are confirmed on the full sets, in three steps. First every text is
checked against its likeliest partner, which ties most groups of copies together.
Then only candidates between texts that aren't yet connected are left, and at last
those from what remains of the other nodes, level by level. Where many texts of a node
aren't connected, their full sets are compared in blocks of bounded size, and a block
reports what it connected rather than its pairs. A text walks on only as
long as ``SIMILARITY`` of its shingles occur in open texts of other components: without
them it can't have a link that is still missing. This is tested again whenever links
have joined components.

Equal sets are handled as one. A group of any size is never held in one task, and
nothing of it is dropped: its texts stay partners for those that aren't in it.

Defined cases: words are runs without white space, A-Z compare as a-z; a text with
fewer than ``SHINGLE`` words is one sequence; NULL and texts without words have an
empty set and no links; repeated rows are copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from caseflow.llm import words as w
from caseflow.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.75
TREES = 12
PLACES = 128
FIRST_DEPTH = 2
SMALL_NODE = 12
LAST_NODE = 4096
PICKS = 16

#: Texts, and shingles in them, that a block of a node holds on average.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1 << 19
#: Nodes of more blocks than this hold very long texts: their signatures are compared first.
MOST_BLOCKS = LAST_NODE // BLOCK_TEXTS
#: Distinct shingles counted at a time.
COUNTED = 4096
#: Links that a task connects at a time.
TASK_LINKS = 1 << 17

#: Of PLACES one-bit signatures, a pair at the threshold differs in 16 on average (deviation 3.7).
MOST_DIFFERENT_BITS = 36

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, size=(2, PLACES), dtype=np.uint64) | np.uint64(1)

SIGNED = StructType([StructField("n_shingles", LongType()), StructField("set_key", BinaryType()),
                     StructField("places", ArrayType(IntegerType())), StructField("bits", ArrayType(LongType()))])


MEMBERS = StructType([StructField("set_key", BinaryType()), StructField("members", ArrayType(LongType()))])


def set_digest(members: np.ndarray) -> bytes:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest()


def shingle_sets(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Sorted distinct hashes of each text's word sequences, for a few texts at a time."""
    for data, bounds in w.text_pieces(texts):
        data = w.LOWER[data]
        words = w.find_words(data, bounds, w.SPACED_WORD)
        hashes = w.hash_ranges(data, words.start, words.end)
        windows = w.hash_windows(hashes, SHINGLE)
        yield [np.unique(windows[first:end - SHINGLE + 1]) if end - first >= SHINGLE
               else w.hash_windows(hashes[first:end], end - first) if end > first else hashes[:0]
               for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)]


def _sign(sets: list[np.ndarray]) -> pa.StructArray:
    places = np.zeros((len(sets), PLACES), dtype=np.uint64)
    for row, members in enumerate(sets):
        for at in range(0, len(members), 1024):
            part = (members[None, at:at + 1024] * _SEEDS[0][:, None] + _SEEDS[1][:, None]).min(axis=1)
            places[row] = part if not at else np.minimum(places[row], part)
    places = w.mix(places) >> np.uint64(32)
    bits = np.packbits((places & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
    return pa.StructArray.from_arrays(
        [pa.array([len(x) for x in sets], pa.int64()), pa.array(map(set_digest, sets), pa.binary()),
         w.list_array(places.astype(np.uint32).view(np.int32).reshape(-1), np.arange(len(sets) + 1) * PLACES),
         w.list_array(bits.reshape(-1), np.arange(len(sets) + 1) * (PLACES // 64))], SIGNED.names)


def _members(sets: list[np.ndarray]) -> pa.StructArray:
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
    members = w.list_array(np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64), bounds)
    return pa.StructArray.from_arrays([pa.array(map(set_digest, sets), pa.binary()), members], MEMBERS.names)


@F.arrow_udf(SIGNED)
def sign_texts(texts: pa.Array) -> pa.Array:
    """Size and digest of each text's set, its minwise values, and one bit of each of them."""
    return pa.concat_arrays([*map(_sign, shingle_sets(texts)), _sign([])])


@F.arrow_udf(MEMBERS)
def text_set(texts: pa.Array) -> pa.Array:
    """Digest and members of each text's set."""
    return pa.concat_arrays([*map(_members, shingle_sets(texts)), _members([])])


def descend(nodes: DataFrame) -> DataFrame:
    """From rows (node, places, ...) to one row per chosen place: the child's name replaces ``node``."""
    def child(turn: int) -> Column:
        place = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(PLACES)).cast("int")
        return F.xxhash64("node", F.lit(turn), F.get("places", place))
    # the second place is chosen by 1 / SIMILARITY - 1 of the nodes
    second = F.pmod(F.xxhash64("node", F.lit(-1)), F.lit(1000)) < 1000 * (1 / SIMILARITY - 1)
    children = F.when(second, F.array(child(0), child(1))).otherwise(F.array(child(0)))
    return nodes.select(F.explode(children).alias("node"), *[c for c in nodes.columns if c != "node"])


def _different(a: str, b: str) -> Column:
    """Number of differing one-bit signatures."""
    return sum(F.bit_count(F.get(f"{a}.bits", F.lit(i)).bitwiseXOR(F.get(f"{b}.bits", F.lit(i)))) for i in range(PLACES // 64))


def _alike(a: str, b: str) -> Column:
    """Whether sizes and one-bit signatures allow the wanted similarity."""
    return (_different(a, b) <= MOST_DIFFERENT_BITS) & (F.least(f"{a}.n", f"{b}.n") >= SIMILARITY * F.greatest(f"{a}.n", f"{b}.n"))


def shared_nodes(nodes: DataFrame, sets: DataFrame, components: DataFrame | None) -> DataFrame:
    """Rows (node, id) of nodes with several members, with what comparing them takes.

    ``group`` is the member's component as far as known, ``main`` the node's most
    frequent one, ``outside`` the number of members that aren't in it, and ``total``
    the number of shingles in the node.
    """
    several = nodes.groupBy("node").count().where("count > 1").select("node")
    rows = nodes.join(several, "node", "left_semi").join(sets.select("id", F.struct("n", "bits").alias("sign")), "id")
    if components is not None:
        rows = rows.join(components, "id", "left")
    rows = w.stored(rows.select("node", "id", "sign", (F.coalesce("component", "id") if components is not None else F.col("id")).alias("group")), "tree-nodes")
    groups = rows.groupBy("node", "group").agg(F.count("*").alias("n"), F.sum("sign.n").alias("total"),
                                             F.min(F.struct(F.xxhash64("node", "id"), "id", "sign")).alias("pick"))
    frequent = (groups.groupBy("node").agg(F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("size"), F.sum("total").alias("total"), F.min("pick").alias("pick"))
                .select("node", F.col("main.group").alias("main"), (F.col("size") - F.col("main.n")).alias("outside"), "size", "total", "pick").where("outside > 0"))
    return w.stored(rows.join(frequent, "node"), "shared-nodes")


def compare_members(shared: DataFrame) -> DataFrame:
    """Likely pairs of different components: a < b and ``different``.

    Where few members are outside the main component, each of them meets all
    members; in other nodes every member meets the same one.
    """
    few = shared.where(F.col("outside") <= SMALL_NODE).select("node", "id", "sign", "group", "main")
    a, b = few.where(F.col("group") != F.col("main")).alias("a"), few.alias("b")
    once = (F.col("b.group") == F.col("b.main")) | (F.col("a.id") < F.col("b.id"))
    met = (a.join(b, (F.col("a.node") == F.col("b.node")) & (F.col("a.group") != F.col("b.group")) & once & _alike("a.sign", "b.sign"))
           .select(F.col("a.id").alias("x"), F.col("b.id").alias("y"), _different("a.sign", "b.sign").alias("different")))
    tied = (shared.where((F.col("outside") > SMALL_NODE) & (F.col("id") != F.col("pick.id")) & _alike("sign", "pick.sign"))
            .select(F.col("id").alias("x"), F.col("pick.id").alias("y"), _different("sign", "pick.sign").alias("different")))
    return met.unionAll(tied).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "different").distinct()


def walk_on(nodes: DataFrame, sets: DataFrame, components: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs from one level of nodes, rows (node, id, group, blocks) to compare in blocks, and the nodes (node, id) of the next level.

    Where few members are outside the main component, these meet all members. Other
    nodes of up to ``LAST_NODE`` members are compared in blocks. In larger ones the
    members outside meet ``PICKS`` members, which ties most groups together, and then
    every member walks on: those of the main component are partners for the others
    further down.
    """
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_TEXTS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    known = shared_nodes(nodes, sets, components).withColumn("blocks", blocks)
    fits = (F.col("size") <= LAST_NODE) & (F.col("blocks") <= MOST_BLOCKS)
    full = (F.col("outside") <= SMALL_NODE) | ((F.col("size") <= BLOCK_TEXTS) & ~fits)
    larger = known.where(~full & ~fits)
    picked = (larger.groupBy("node", F.pmod(F.xxhash64("node", "id"), F.lit(PICKS)).alias("part"))
              .agg(F.min(F.struct(F.xxhash64("id", "node").alias("turn"), "id", "sign", "group")).alias("p")).select("node", "p.id", "p.sign", "p.group"))
    a = known.where((F.col("group") != F.col("main")) & (full | ~fits)).alias("a")
    b = known.where(full).select("node", "id", "sign", "group").unionAll(picked).alias("b")
    met = (a.join(b, (F.col("a.node") == F.col("b.node")) & (F.col("a.group") != F.col("b.group")) & _alike("a.sign", "b.sign"))
           .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")))
    left = larger.select("node", "id").join(sets.select("id", "places"), "id")
    return met.distinct(), known.where(~full & fits).select("node", "id", "group", "blocks"), w.stored(descend(left).select("node", "id"), "open-nodes")


def common_counts(members: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of shingles that each text of ``left`` has in common with each of ``right``."""
    counts = np.diff(members.offsets.to_numpy())
    shingles, column, texts = np.unique(members.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(members)), counts)
    # Only shingles of several texts count; they are numbered anew and taken in order.
    number = np.cumsum(texts > 1) - 1
    several = texts[column] > 1
    row, column = row[several], number[column[several]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, int(number[-1]) + 1 if len(shingles) else 0, COUNTED):
        at = slice(*np.searchsorted(column, [first, first + COUNTED]))
        has = np.zeros((len(members), COUNTED), dtype=np.float32)
        has[row[at], column[at] - first] = 1
        common += has[left] @ has[right].T
    return common


def _connect_block(rows: pa.Table) -> pa.Table:
    """Links (a, b) that tie together what is linked between two blocks, or within one."""
    rows = rows.combine_chunks()
    ids, group, second = (rows[c].to_numpy() for c in ("id", "group", "second"))
    members = pa.concat_arrays(rows["members"].chunks)
    left, right = (np.flatnonzero(~second), np.flatnonzero(second)) if second.any() else (np.arange(len(ids)),) * 2
    common, n = common_counts(members, left, right), np.diff(members.offsets.to_numpy())
    linked = (common >= SIMILARITY * (n[left][:, None] + n[right] - common)) & (group[left][:, None] != group[right])
    a, b = np.nonzero(linked)
    pairs = pa.RecordBatch.from_arrays([pa.array(ids[left[a]]), pa.array(ids[right[b]])], ["a", "b"])
    return pa.Table.from_batches(_local_stars(iter([pairs])))


def compare_blocks(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) within nodes, from the full sets. ``rows``: node, id, group, blocks; ``members``: id, members.

    A node's texts are dealt to its blocks, and each two blocks meet in a group of
    their own, so that no task holds more than two of them at a time.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).alias("second"), "id", "group"))
    return met.join(members.select("id", "members"), "id").groupBy("node", "i", "j").applyInArrow(_connect_block, "a bigint, b bigint")


def with_possible_partners(members: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of ``members`` (id, n, members) that may have a link into another component.

    Such a text has at least ``SIMILARITY`` of its shingles in common with its partner,
    so at least as many occur in texts of other components.
    """
    rows = w.stored(members.join(components, "id", "left").select("id", F.coalesce("component", "id").alias("component"), F.explode("members").alias("shingle")),
                    "open-shingles")
    shared = rows.groupBy("shingle").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one < other")
    found = rows.join(shared, "shingle", "left_semi").groupBy("id").agg(F.count("*").alias("found"))
    return members.join(found, "id").where(F.col("found") >= SIMILARITY * F.col("n")).drop("found")


def _stars(parent: dict[int, int]) -> pa.RecordBatch:
    """Every id with the smallest one it is connected with, which all links in ``parent`` lead down to."""
    for x in sorted(parent):
        parent[x] = parent[parent[x]]
    ids = [x for x, top in parent.items() if x != top]
    return pa.RecordBatch.from_arrays([pa.array([parent[x] for x in ids], pa.int64()), pa.array(ids, pa.int64())], ["a", "b"])


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point every id of a stretch of links to the smallest id it is connected with there."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x
    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        if len(parent) >= 2 * TASK_LINKS:
            yield _stars(parent)
            parent.clear()
    yield _stars(parent)


def connect(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: (id, component).

    Links are first shortened within tasks of about ``TASK_LINKS``; if one task does,
    that is all. Otherwise every id takes over the smallest id that it or its neighbours
    know of, until each points straight to it; the rounds grow with the logarithm of a
    group's diameter.
    """
    edges = links.select("a", "b")
    while True:
        tasks = edges.count() // TASK_LINKS + 1
        edges = w.stored(edges.coalesce(tasks).mapInArrow(_local_stars, "a bigint, b bigint"), "links")
        # Done when every id has one parent and no parent has a parent of its own.
        roles = edges.select("b", F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(edges.select("a", F.lit(0), F.lit(1)).distinct())
        if tasks == 1 or roles.groupBy("b").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).where("up > 1 or up > 0 and down > 0").isEmpty():
            return edges.select(F.col("b").alias("id"), F.col("a").alias("component"))
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b")
        own = least.where("least < a").select(F.col("least").alias("a"), F.col("a").alias("b"))
        starred = w.stored(larger.unionAll(own).where("a < b").distinct(), "stars")
        parents = starred.groupBy("b").agg(F.min("a").alias("parent"))
        edges = w.stored(
            starred.join(parents, "b").select(F.col("parent").alias("a"), F.when(F.col("a") == F.col("parent"), F.col("b")).otherwise(F.col("a")).alias("b"))
            .where("a < b").distinct(), "links")


def confirm(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs whose full sets reach the similarity. ``members``: id, n, members."""
    a = members.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("members").alias("in_a"))
    b = members.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("members").alias("in_b"))
    common = F.size(F.array_intersect("in_a", "in_b"))
    return (pairs.join(a, "a").join(b, "b").where(common >= SIMILARITY * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"))


def still_apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose members aren't connected yet."""
    a, b = (components.select(F.col("id").alias(x), F.col("component").alias(f"in_{x}")) for x in "ab")
    return (pairs.join(a, "a", "left").join(b, "b", "left")
            .where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).select("a", "b"))


def group_documents(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows without their text but with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id of the texts linked to this one, directly or
    through others, and ``kept`` marks the rows with that id. A row without an id
    counts as a copy like any other, but is never the one to keep beside rows with ids.
    """
    documents = w.in_small_batches(documents)
    sign = w.free_name(documents, "sign")
    results = {"text", "n_shingles", "set_key", "component_id", "kept"}
    rest = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in results]
    own_id = F.col(f"`{id_column}`")
    signed = w.stored(documents.select(*rest, sign_texts("text").alias(sign)), "signatures")
    # One row per distinct set, numbered; the number is fixed once the table is written.
    sets = w.stored(signed.where(F.col(f"{sign}.n_shingles") > 0)
                    .groupBy(F.col(f"{sign}.set_key").alias("set_key"))
                    .agg(F.min(own_id).alias("own_id"), F.first(F.struct(f"{sign}.n_shingles", f"{sign}.bits", f"{sign}.places")).alias("s"))
                    .select(F.monotonically_increasing_id().alias("id"), "set_key", "own_id", F.col("s.n_shingles").alias("n"), "s.bits", "s.places"),
                    "distinct-sets")
    nodes = sets.select("id", "places", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(TREES).cast("bigint"))).alias("node"))
    for _ in range(FIRST_DEPTH):
        nodes = descend(nodes)
    shared = shared_nodes(nodes.select("node", "id"), sets, None)
    pairs = w.stored(compare_members(shared), "candidate-pairs")
    wanted = w.stored(sets.join(shared.select("id").distinct(), "id", "left_semi")
                      .select("id", "set_key", F.coalesce("own_id", F.lit(0)).alias("own_id")), "candidates")
    texts = documents.select(F.coalesce(own_id, F.lit(0)).alias("own_id"), "text").join(wanted.select("own_id").distinct(), "own_id", "left_semi")
    members = w.stored(texts.select(text_set("text").alias("x")).select("x.*").join(wanted, "set_key").dropDuplicates(["id"])
                       .select("id", F.size("members").cast("bigint").alias("n"), "members"), "candidate-sets")
    likely = w.stored(pairs.groupBy("b").agg(F.min_by("a", F.struct("different", "a")).alias("a")).select("a", "b"), "likely-pairs")
    links = w.stored(confirm(likely, members), "first-links")
    known = connect(links)
    found, nodes, tried = pairs.select("a", "b"), shared.where(F.col("outside") > SMALL_NODE).select("node", "id"), likely
    open_members, open_sets, blocks, joined = members, sets, None, True
    while True:
        apart = w.stored(still_apart(found, known).join(tried, ["a", "b"], "left_anti"), "open-pairs")
        tried = tried.unionAll(apart)
        links = confirm(apart, open_members)
        if blocks is not None:
            links = links.unionAll(compare_blocks(blocks, open_members))
        links = w.stored(links, "confirmed-links")
        if not links.isEmpty():
            known, joined = connect(known.select(F.col("component").alias("a"), F.col("id").alias("b")).unionAll(links)), True
        if nodes.isEmpty():
            break
        if joined:
            open_members = w.stored(with_possible_partners(open_members.join(nodes.select("id").distinct(), "id", "left_semi"), known), "open-members")
            open_sets = w.stored(open_sets.join(open_members.select("id"), "id", "left_semi"), "open-sets")
            nodes, joined = nodes.join(open_sets.select("id"), "id", "left_semi"), False
        # What is connected by now needn't walk on, so nodes of copies end early.
        found, blocks, nodes = walk_on(nodes, open_sets, known)
    numbered = w.stored(sets.select("id", "set_key", "own_id").join(known, "id", "left")
                        .select("set_key", "own_id", F.coalesce("component", "id").alias("component")), "components")
    smallest = numbered.groupBy("component").agg(F.min("own_id").alias("component_id"))
    labels = w.stored(numbered.join(smallest, "component").select("set_key", "component", "component_id"), "labels")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(own_id)
    return (signed.select(*rest, f"{sign}.n_shingles", F.col(f"{sign}.set_key").alias("set_key")).join(labels, "set_key", "left")
            .select(*rest, "n_shingles", component.alias("component_id"), component.eqNullSafe(own_id).alias("kept"), "component"))


def keep_one_per_group(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, that with the smallest id.

    Texts without words stay, but of rows with equal id and text only one does.
    """
    own_id = F.col(f"`{id_column}`")
    name = F.md5(F.concat_ws(" ", F.coalesce(own_id.cast("string"), F.lit("-")), F.coalesce(F.md5("text"), F.lit("-"))))
    key = w.free_name(documents, "row_key")
    grouped = group_documents(documents.select(own_id.alias("doc_id"), "text", name.alias("row_key")))
    several = grouped.where("component is not null").groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("one"))
    stays = several.select("one.row_key").unionAll(grouped.where("component is null").select("row_key").distinct())
    return (documents.withColumn(key, name).join(w.stored(stays.select(F.col("row_key").alias(key)), "kept-rows"), key, "left_semi")
            .dropDuplicates([key]).drop(key))


def document_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one to keep."""
    return group_documents(read_table(spark, root, "documents").select("doc_id", "text")).drop("component")
