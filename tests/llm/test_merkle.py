"""Merkle proofs against a plain tree in Python, on rows made up for the test."""

import hashlib
import random

from pyspark.sql import functions as F

from postlens.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Top digest, and for each node its (before, after) siblings level by level."""
    if len(nodes) < 2:
        return nodes[0], [[]]
    runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
    top, paths = tree([digest("".join(run)) for run in runs])
    return top, [[("".join(run[:i]), "".join(run[i + 1:]))] + paths[r] for r, run in enumerate(runs)
                 for i in range(len(run))]


def made_up_rows():
    rng = random.Random(4)
    sizes = {None: 1, "": 2, "hot": 600, "é": 16, "z": 17, "a": 257} | {f"s{i}": 1 for i in range(30)}
    rows = [(source, "Text é" * rng.randrange(3) if rng.random() < 0.9 else None)
            for source, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    return [(i * 7 % 1009, *row) for i, row in enumerate(rows)]


def test_proofs_match_a_plain_tree(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "place long, group string, path string").repartition(7)
    leaves = table.withColumn("digest", merkle.row_digest([F.col(c) for c in table.columns]))
    got = merkle.proofs(leaves.withColumnsRenamed({"group": "of", "path": "node", "place": "id"}), "of", "id")
    assert got.columns == ["id", "of", "node", "digest", "subroot", "root", "path"]
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = [tree([row_digest(row) for row in groups[g]]) for g in order]
    root, upper = tree([top for top, _ in subtrees])
    expected = {row[0]: (row_digest(row), top, root, path + above)
                for g, (top, paths), above in zip(order, subtrees, upper) for row, path in zip(groups[g], paths)}
    found = got.withColumn("again", merkle.folded(F.col("digest"), F.col("path"))).withColumn(
        "siblings", merkle.path_digest(F.col("path"))).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.digest, row.subroot, row.root, [tuple(step) for step in row.path]) == expected[row.id]
        assert row.again == root
        assert row.siblings == digest("".join(before + after for before, after in row.path))


def test_changed_row_is_found(spark):
    leaves = spark.createDataFrame([(i, "s", f"{i}") for i in range(40)], "id long, source string, text string")
    leaves = leaves.withColumn("digest", merkle.row_digest([F.col("text")]))
    bad = F.when(F.col("id") == 17, merkle.row_digest([F.lit("x")])).otherwise(F.col("digest"))
    folded = merkle.proofs(leaves, "source", "id").withColumn("now", merkle.folded(bad, F.col("path")))
    assert [r.id for r in folded.where("now <> root").collect()] == [17]


def test_odd_tables(spark):
    schema = "id long, source string, digest string"
    assert merkle.proofs(spark.createDataFrame([], schema), "source", "id").count() == 0
    alone = merkle.proofs(spark.createDataFrame([(None, None, "ab")], schema), "source", "id").first()
    assert (alone.root, alone.subroot, alone.path) == ("ab", "ab", [])
    twice = merkle.proofs(spark.createDataFrame([(1, "s", "ab"), (1, "s", "ab"), (1, "s", "aa")], schema), "source", "id")
    assert {r.root for r in twice.collect()} == {digest("aaabab")}
