import hashlib
import random
import re
from collections import defaultdict

from tenderlens.llm import conversation_trie as C
from tenderlens.llm.radix_tree import Full, Indexed, Node, insert, walk

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append((conv_id, len(turns) == d))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, found in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(found) - 1) * words
            leaves[node[:d]] += not children.get(node)
    return sorted((min(c for c, _ in m), len(n), min(c for c, _ in members[n[:-1]]) if n else -1, len(m), children.get(n, 0), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(c for c, ends in m if ends))).encode()).hexdigest()) for n, m in members.items())


def test_nodes_equal_a_plain_trie_over_several_trees(spark):
    rng = random.Random(5)
    # Made-up turns: few different ones, so that many conversations share a beginning.
    turns = [("user", "hello there"), ("user", "hello"), ("assistant", "a b c"), (None, None), ("", "x"), ("user:", "x")]
    rows = [(i * 40_000, [rng.choice(turns) for _ in range(rng.randrange(6))], 0) for i in range(120)]
    rows += [(i * 40_000 + 1, [turns[0]] * 3, 0) for i in range(60)] + [(7, [turns[2]] * 40, 0), (8, None, 0)]
    got = C.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), 3).fillna(-1, "parent_conv_id").collect()
    assert sorted(map(tuple, got)) == plain_trie([r[:2] for r in rows])


def test_no_conversations(spark):
    assert C.conversation_trie(spark.createDataFrame([(None, [("user", "x")], 0)], SCHEMA)).count() == 0


def test_radix_tree_holds_all_keys_in_every_layout():
    rng = random.Random(6)
    keys = {bytes([rng.randrange(256) for _ in range(rng.randrange(3))]) + b"tail" * rng.randrange(3) for _ in range(3000)}
    root = Node()
    for i, key in enumerate(rng.sample(sorted(keys), len(keys))):
        insert(root, key, i + 1)
        insert(root, key, key)
    found = walk(root)
    assert [path for node, _, path in found if node.value is not None] == sorted(keys)
    assert all(node.value in (None, path) for node, _, path in found)
    assert {type(node.children) for node, _, _ in found} >= {Full}
    some = Node()
    for byte in range(40):
        insert(some, bytes([200 - byte]), byte)
    assert isinstance(some.children, Indexed) and [p for n, _, p in walk(some) if n.value is not None] == [bytes([b]) for b in range(161, 201)]
