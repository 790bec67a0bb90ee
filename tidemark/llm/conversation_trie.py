"""Prefix trie of conversations from vertical bitmaps: which openings they share, and what sharing saves.

Conversations are taken in shards of consecutive ids.  A shard indexes, for every position and
turn, the set of its conversations with that turn there as a bitset.  Going down from the root,
the intersection of a node's bitset with the index at the next position gives its children, its
number of members and the conversations that end there.  A node is named by a hash of its turns,
so the shards' tries merge by that name, whatever the size of a group of equal conversations.
What a node's whole subtree holds is then summed in rounds that double the distance covered.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import written

#: A shard is complete at so many conversations or turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 18
#: Parts into which the children of one node are split where they look up their parent.
SALTS = 16
ROOT = bytes(16)

_NODES = ("node binary, jumps array<binary>, depth long, conv_id long, n_convs long, n_chars long, leaf boolean, ends string")


def gathered(turns: DataFrame) -> DataFrame:
    """One row per conversation from one row per turn (``conv_id``, ``turn``, ``role``, ``text``).

    Its ``turns`` are (role, text) in the order of ``turn``, null first and ties by role and
    text; null roles and texts become empty.  Repeated rows stay, and rows without ``conv_id`` belong to no conversation.
    """
    said = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = turns.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    in_order = F.sort_array(F.collect_list(said))
    return rows.agg(F.transform(in_order, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _bits(members: int) -> Iterator[int]:
    while members:
        lowest = members & -members
        yield lowest.bit_length() - 1
        members ^= lowest


def shard_nodes(ids: list[int], turns: list[list[dict]]) -> Iterator[tuple]:
    """Nodes of the trie of some conversations with ascending ids, in the columns of ``_NODES``."""
    index: dict[int, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
    ended: dict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        for at, turn in enumerate(own):
            index[at][turn["digest"]] |= 1 << i
        ended[len(own)] |= 1 << i
    path: list[bytes] = []
    waiting = [((1 << len(ids)) - 1, 0, ROOT, 0)]
    while waiting:
        members, depth, node, n_chars = waiting.pop()
        path[depth:] = [node]
        ends = members & ended.get(depth, 0)
        going_on = members ^ ends
        # Ancestors 1, 2, 4, ... levels up.
        jumps = [path[depth - (1 << k)] for k in range(depth.bit_length())]
        yield (node, jumps, depth, ids[next(_bits(members))], members.bit_count(), n_chars, not going_on,
               ",".join(str(ids[i]) for i in _bits(ends)))
        while going_on:
            turn = turns[next(_bits(going_on))][depth]
            child = going_on & index[depth][turn["digest"]]
            going_on ^= child
            name = hashlib.blake2b(node + turn["digest"], digest_size=16).digest()
            waiting.append((child, depth + 1, name, turn["n_chars"]))


def _batches(rows: Iterator[tuple], most: int = 4096) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("node", pa.binary()), ("jumps", pa.list_(pa.binary())), ("depth", pa.int64()), ("conv_id", pa.int64()),
                        ("n_convs", pa.int64()), ("n_chars", pa.int64()), ("leaf", pa.bool_()), ("ends", pa.string())])
    held: list[tuple] = []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == most:
            yield packed()
            held = []
    if held:
        yield packed()


def _shard_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard of a partition whose conversations come by ascending id."""
    def nodes() -> Iterator[tuple]:
        ids, turns, held = [], [], 0
        for batch in batches:
            for i, own in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
                ids.append(i)
                turns.append(own.as_py())
                held += len(own)
                if len(ids) == SHARD_CONVERSATIONS or held >= SHARD_TURNS:
                    yield from shard_nodes(ids, turns)
                    ids, turns, held = [], [], 0
        if ids:
            yield from shard_nodes(ids, turns)

    return _batches(nodes())


def _merged_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from the rows of all shards, which come by node and ascending ids.

    The ids that end at a node pass through the hash shard by shard and are never held together.
    """
    def nodes() -> Iterator[tuple]:
        current, digest, any_ends = None, None, False
        for batch in batches:
            for node, jumps, depth, first, n_convs, n_chars, leaf, ends in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current[0] != node:
                    if current:
                        yield (*current, digest.hexdigest())
                    current, digest, any_ends = [node, jumps, depth, first, 0, n_chars, True], hashlib.sha256(), False
                current[4] += n_convs
                current[6] &= leaf
                if ends:
                    digest.update(("," if any_ends else "").encode() + ends.encode())
                    any_ends = True
        if current:
            yield (*current, digest.hexdigest())

    return _batches(nodes())


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of each node summed over its subtree.

    After round k a node holds the sum over all nodes less than 2^k levels below; those
    exactly 2^k below then add theirs.  So the rounds grow with the logarithm of the depth.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = nodes.select("node", "jumps", "leaves", "saved")
    for k in range(int(deepest).bit_length()):
        own = F.struct("node", "jumps", "leaves", "saved")
        lifted = F.struct(F.get("jumps", F.lit(k)).alias("node"), F.lit(None).cast("array<binary>").alias("jumps"), "leaves", "saved")
        sums = (sums.select(F.inline(F.array(own, lifted))).where(F.col("node").isNotNull())
                .groupBy("node").agg(*(f(c).alias(c) for f, c in ((F.max, "jumps"), (F.sum, "leaves"), (F.sum, "saved")))))
    return sums.drop("jumps")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of ``conversations``: ``conv_id`` and ``turns``, an array of (role, text).

    One row per different sequence of first turns, the empty one included, with its smallest
    conversation (``conv_id``) and its parent's, ``depth``, ``n_convs`` that begin so,
    ``n_children``, ``n_leaves`` below, ``saved_chars`` (characters that need not be processed
    again when conversations share their beginnings) and ``ends_sha256``, a digest of the
    conversations that end there.  A conversation without turns ends at the root; no
    conversations give no rows; equal ids count separately.  Null turns, roles and texts count as empty.
    """
    def kept(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        name = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
        return F.struct(F.unhex(F.substring(name, 1, 32)).alias("digest"), F.length(text).alias("n_chars"))

    turns = F.transform(F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")), kept)
    # Ranges are found by a first look at all ids; what that reads again is then digests and no texts.
    rows = written(conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns")), "conversation-digests")
    shards = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(_shard_tries, _NODES)
    merged = shards.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_merged_tries, _NODES)
    nodes = written(merged.withColumn("parent", F.get("jumps", F.lit(0))), "conversation-nodes")

    # Below a node with one conversation everything is known; only shared nodes need sums.
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    shared = nodes.where("n_convs > 1").join(children, "node", "left").select(
        "node", "jumps", "depth", "conv_id", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        (F.coalesce("single", F.lit(0)) + F.col("leaf").cast("long")).alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"))
    shared = written(shared, "shared-conversation-nodes")
    sums = shared.select("node", "n_children").join(_subtree_sums(shared), "node")
    # One node may have a third of all nodes as children, so they ask for it in several parts.
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"),
                            F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    found = nodes.withColumn("salt", F.pmod(F.hash("node"), F.lit(SALTS))).join(sums, "node", "left").join(parents, ["parent", "salt"], "left")
    return found.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("of_parent", "conv_id")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", (~F.col("leaf")).cast("long")).alias("n_children"), F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).alias("saved_chars"), F.col("ends").alias("ends_sha256"))
