"""Prefix trie of conversations: which turns conversations have in common, and what caching them saves.

A turn's id has a fixed width, so a conversation is a byte key and its first turns are a prefix of that
key.  Equal conversations are counted first.  The different ones are sorted over all tasks, and each task puts its
stretch of them into adaptive radix trees of bounded size.  These branch on single bytes and compress
paths; only depths that end with a whole turn become nodes of the trie.

A node whose conversations lie in several trees comes out of each of them, and the parts are added up.  Since
the conversations below a node are neighbours in the order, sums over its subtree are differences of running sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.ordering import in_order, with_running_sums
from tenderlens.llm.radix_tree import Node, insert, walk
from tenderlens.llm.tables import settle

TURN_BYTES = 16
KEYS_PER_TREE = 10_000
# Conversation ids are hashed in stretches of so many possible ids.
IDS_PER_STRETCH = 1 << 16

_PART = "node binary, parent binary, depth long, words long, n long, conv_id long, low long, high long, ends boolean"


def _aligned(key: bytes) -> range:
    return range(0, len(key), TURN_BYTES)


def trie_nodes(conversations: list[tuple[bytes, list[int], int, int, int]]) -> list[tuple]:
    """Trie nodes, as in ``_PART``, of ``(key, words of each turn, n, conv_id, row)``; keys differ.

    A node's id is the MD5 of its part of the key.
    """
    root, words = Node(), {b"": 0}
    for key, turn_words, n, conv_id, row in conversations:
        insert(root, key, (n, conv_id, row, row))
        words.update(zip((key[i:i + TURN_BYTES] for i in _aligned(key)), turn_words))
    tree = walk(root)
    members = [[node.value] if node.value else [] for node, _, _ in tree]
    for i in range(len(tree) - 1, -1, -1):
        n, ids, low, high = zip(*members[i])
        members[i] = (sum(n), min(ids), min(low), max(high))
        if i:
            members[tree[i][1]].append(members[i])
    out, reached = [], []
    for (node, above, path), (n, conv_id, low, high) in zip(tree, members):
        digest, parent, at = reached[above] if above >= 0 else (hashlib.md5(), None, -TURN_BYTES)
        digest = digest.copy()
        while at + TURN_BYTES <= len(path):
            turn = path[max(at, 0):at + TURN_BYTES]
            at += TURN_BYTES
            digest.update(turn)
            own = digest.digest()
            out.append((own, parent, at // TURN_BYTES, words[turn], n, conv_id, low, high, at == len(path) and node.value is not None))
            parent = own
        reached.append((digest, parent, at))
    return out


def _parts(keys_per_tree: int) -> Callable:
    schema = pa.schema([(name, {"binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}[kind])
                        for name, kind in (field.split() for field in _PART.split(", "))])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, keys_per_tree):
                part = batch.slice(i, keys_per_tree)
                nodes = trie_nodes(list(zip(*(part.column(c).to_pylist() for c in ("key", "words", "n", "conv_id", "row")))))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*nodes), schema)], schema=schema)
    return parts


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, whose stretches come one after another."""
    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    last, digest = None, hashlib.sha256()
    for batch in batches:
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node == last:
                digest.update(b",")
            else:
                if last is not None:
                    yield result()
                last, digest = node, hashlib.sha256()
            digest.update(ids.encode())
    if last is not None:
        yield result()


def _ending_ids(conversations: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of the conversations that end at each node, in the order of their ids."""
    stretches = (conversations.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_STRETCH).alias("stretch"))
                 .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (stretches.repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids")
            .mapInArrow(_id_digests, "node binary, ends_sha256 string"))


def conversation_trie(conversations: DataFrame, keys_per_tree: int = KEYS_PER_TREE) -> DataFrame:
    """One row per node of the trie of ``conversations (conv_id, turns array<struct<role, text>>)``.

    A node is a sequence of first turns that one or more conversations share; its members start with it.
    Returns ``conv_id`` (the smallest member), ``depth`` (turns), ``parent_conv_id`` (NULL for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens``
    (words that its subtree's members need not process again where a shared turn is kept) and
    ``ends_sha256`` (of the ids of the members that end here, in ascending order and joined by commas).

    Roles and texts that are NULL count as empty.  A conversation without turns ends at the root.  Rows that repeat an
    id are conversations of their own; rows with a NULL id are left out.  Other columns are ignored; an empty table has no nodes.
    One conversation's turn ids, 16 bytes each, must fit a task's memory.
    """
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turns = F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>"))
    ids = F.transform(turns, lambda t: F.md5(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    key = F.unhex(F.array_join(ids, ""))
    known = settle(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), key.alias("key"),
        F.transform(turns, lambda t: F.regexp_count(text(t), F.lit(r"[^\x20\x09-\x0D]+"))).alias("words")).withColumn("node", F.unhex(F.md5("key"))))
    counted = known.groupBy("node").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    different = known.join(counted, ["node", "conv_id"]).dropDuplicates(["node"]).select("key", "words", "n", "conv_id")
    nodes = settle(in_order(different, "key").mapInArrow(_parts(keys_per_tree), _PART).groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.max("words").alias("words"), F.sum("n").alias("n_convs"),
        F.min("conv_id").alias("conv_id"), F.min("low").alias("low"), F.max("high").alias("high"), F.max("ends").alias("ends")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    # Parents come before their children, and the last node of a subtree is where its last conversation ends.
    summed = settle(with_running_sums(
        nodes.join(children, "node", "left").fillna(0, "n_children")
        .withColumns({"saved": (F.col("n_convs") - 1) * F.col("words"), "leaf": (F.col("n_children") == 0).cast("long")}),
        {"saved_so_far": "saved", "leaves_so_far": "leaf"}, "low", "depth"))
    last = summed.where("ends").select(F.col("low").alias("high"), F.col("saved_so_far").alias("saved_there"), F.col("leaves_so_far").alias("leaves_there"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (summed.join(last, "high").join(parents, "parent", "left").join(_ending_ids(known), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves_there") - F.col("leaves_so_far") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_there") - F.col("saved_so_far") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
