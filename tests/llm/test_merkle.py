"""The hash tree against a plain one built level by level; all rows are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from runwarden.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf all hashes beside its way there."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            begin = place - place % 3
            beside[leaf] += nodes[begin:place] + nodes[place + 1 : begin + 3]
            at[leaf] = place // 3
        nodes = [digest(*nodes[begin : begin + 3]) for begin in range(0, len(nodes), 3)]
    return nodes[0], beside


@pytest.mark.parametrize("chunk_levels", [1, 2, 7])
def test_tree_and_proofs(spark, chunk_levels):
    sizes = {None: 1, "": 2, "b": 3, "a": 4, "é": 10, "z": 82}
    rows = [(100 * place + n, source, "text\n" * n, n) for place, (source, size) in enumerate(sizes.items()) for n in range(size)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, root int")
    leaves = df.withColumn("leaf", merkle.leaf_digest("doc_id", "source", "text"))
    got = {row.doc_id: row for row in merkle.with_proofs(leaves, "source", ["doc_id"], chunk_levels=chunk_levels).select(
        "*", merkle.proof_digest("proof").alias("digest"), merkle.folded_root("leaf", "proof").alias("folded"),
        merkle.folded_root(F.sha2("leaf", 256), "proof").alias("damaged")).collect()}

    def shown(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = {source: plain_tree([digest(shown(doc_id), shown(name), shown(text)) for doc_id, name, text, _ in rows if name == source])
             for source in sizes}
    ordered = sorted(trees, key=lambda source: (source is not None, (source or "").encode()))
    root, above = plain_tree([trees[source][0] for source in ordered])
    assert len(got) == len(rows)
    for source, upper in zip(ordered, above):
        own = [row for row in rows if row[1] == source]
        for (doc_id, *_), beside in zip(own, trees[source][1]):
            row = got[doc_id]
            assert (row.subroot, row.root, row.folded) == (trees[source][0], root, root)
            assert row.digest == digest(*beside, *upper) and row.damaged != root


def test_repeated_and_null_rows(spark):
    rows = [(None, None, None)] * 3 + [(1, "a", "x")] * 5 + [(1, "a", "y"), (None, "a", "x")]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, _row string").withColumn(
        "leaf", merkle.leaf_digest("doc_id", "source", "_row"))
    got = merkle.with_proofs(leaves, "source", ["doc_id"], chunk_levels=1).withColumn("folded", merkle.folded_root("leaf", "proof"))
    assert sorted(map(repr, got.select("doc_id", "source", "_row").collect())) == sorted(
        map(repr, leaves.select("doc_id", "source", "_row").collect()))
    assert got.filter("folded = root").count() == len(rows) and got.select("root").distinct().count() == 1
    assert merkle.with_proofs(leaves.limit(0), "source", ["doc_id"]).count() == 0
