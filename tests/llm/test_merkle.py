import hashlib
from collections import defaultdict

import pytest

from tenderlens.llm import merkle
from tenderlens.llm.merkle import RUN, fold, manifest, siblings


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root and each node's siblings, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            start = i // RUN * RUN
            path.append((i - start, "".join(nodes[start:i] + nodes[i + 1:start + RUN])))
        at = [i // RUN for i in at]
        nodes = [sha("".join(nodes[i:i + RUN])) for i in range(0, len(nodes), RUN)]
    return nodes[0], paths


@pytest.mark.parametrize("size", [1, 2, 15, 16, 17, 255, 256, 257, 300])
def test_witnesses_grow_into_whole_paths(size):
    leaves = [sha(str(i)) for i in range(size)]
    tree = merkle.OpenTree()
    witnesses = [tree.append(d) for d in leaves]
    root, paths = plain_tree(leaves)
    assert tree.close() == root
    assert [list(siblings(*w)) for w in witnesses] == paths
    assert all(fold(leaf, path) == root for leaf, path in zip(leaves, paths))


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_plain_trees(spark, levels):
    sizes = {None: 3, "a": 1, "b": 300, "é": 17, "": 16}
    sources = list(sizes) + [f"s{i}" for i in range(20)]
    rows = [(i * 7 % 1000, s, sha(f"{s}{i}"), sha("changed") if i == 2 else sha(f"{s}{i}")) for s in sources for i in range(sizes.get(s, 1))]
    groups = defaultdict(list)
    for doc_id, source, leaf, claimed in rows:
        groups[source].append((doc_id, leaf, claimed))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf, _ in sorted(groups[s])]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    want = []
    for source, top in zip(order, tops):
        for (doc_id, leaf, claimed), path in zip(sorted(groups[source]), trees[source][1]):
            whole = path + top
            folded = fold(claimed, whole)
            want.append((doc_id, leaf, trees[source][0], root, sha("".join(s for _, s in whole)), folded, folded == root))
    frame = spark.createDataFrame(rows, "doc_id long, source string, leaf string, claimed string").repartition(4)
    assert sorted(map(tuple, manifest(frame, levels).collect())) == sorted(want)
    assert sum(not w[-1] for w in want) == sum(n > 2 for n in sizes.values())


def test_null_ids_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, source string, leaf string, claimed string, place long"
    rows = spark.createDataFrame([(None, "a", sha("x"), sha("x"), 1), (1, "a", sha("y"), sha("y"), 2), (1, "a", sha("y"), sha("y"), 3)], schema)
    assert [r["verified"] for r in manifest(rows).collect()] == [True] * 3
    assert manifest(rows.limit(0)).count() == 0


def test_digests_tell_null_from_text(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([("é", 12), ("-", 1), (None, 1)], "a string, b int")
    got = [r[0] for r in rows.select(merkle.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [sha("2:é2:12"), sha("1:-1:1"), sha("-1:1")]
