"""A hash tree over a dataset, with a proof for every row.

Rows are leaves of one tree per group, whose roots are the leaves of a tree over all
groups. A tree is cut into aligned chunks small enough for one task. The chunks then
trade the hashes of their subtrees in rounds, as in a butterfly network: chunks at the
same place in up to three neighbouring subtrees meet, and each works out the common
parent for itself. So after the last round every chunk knows the root and all hashes
beside its way there, and nothing has to be sent back down.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwarden.llm.arrow import with_computed
from runwarden.llm.storage import store

FANOUT = 3
_STEPS = "array<struct<left: string, right: string>>"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of values that no other values share: each with its length in bytes, null as ``-``."""
    values = [(F.col(column) if isinstance(column, str) else column).cast("string") for column in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]), 256)


def proof_digest(proof: Column | str) -> Column:
    """One digest of all hashes in a proof, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof; a changed leaf gives another root."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def _parent(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _levels(leaves: list[str], height: int | None) -> list[list[str]]:
    """Nodes by level, up to a part's ``height`` or, for a whole tree, to its root."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        below = levels[-1]
        levels.append([_parent(below[at : at + FANOUT]) for at in range(0, len(below), FANOUT)])
    return levels


def _leaf_steps(leaves: list[str], height: int | None) -> list[list[tuple[str, str]]]:
    """For each leaf the hashes beside its way to the top of the chunk."""
    levels = _levels(leaves, height)[:-1]
    steps = []
    for own in range(len(leaves)):
        steps.append([])
        for nodes in levels:
            begin = own - own % FANOUT
            steps[-1].append(("".join(nodes[begin:own]), "".join(nodes[own + 1 : begin + FANOUT])))
            own //= FANOUT
    return steps


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``_number``, from 0 in each tree, and the tree's number of ``_leaves``.

    Rows are range partitioned, so a tree can be of any size, and numbered from the
    sizes of the parts before.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["_tree", "_order", "_leaf", "_tie"]
    # Written once, as a range partition's bounds are sampled and must not change between uses.
    placed = store(leaves.withColumn("_tie", F.rand(11)).repartitionByRange(parts, *keys).sortWithinPartitions(*keys).select(
        "_tree", "_leaf", "_row", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")), "leaves")
    tree = Window.partitionBy("_tree")
    counts = placed.groupBy("_tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows")).select(
        "_tree", "_part", "_first", F.sum("_rows").over(tree).alias("_leaves"),
        F.coalesce(F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return placed.join(counts, ["_tree", "_part"]).select(
        "_tree", "_leaf", "_row", "_leaves", (F.col("_before") + F.col("_at") - F.col("_first")).alias("_number"))


def _exchanged(chunks: DataFrame) -> DataFrame:
    """Rounds of exchange between chunks (_tree, _chunk, _chunks, _hash); adds the way up as ``_path``.

    After a round ``_hash`` is the root of a subtree three times as wide. The last subtree of a
    tree can lack chunks; those it has then stand in for them, so that every chunk meets
    a partner from each neighbour. No more than three rows ever meet.
    """
    nodes = chunks.withColumn("_path", F.array().cast(_STEPS))
    most, span = chunks.agg(F.max("_chunks")).first()[0] or 0, 1
    while span < most:
        block, seat = F.floor(F.col("_chunk") / span), F.col("_chunk") % span
        open_ = F.col("_chunks") > span
        present = F.least(F.lit(span).cast("long"), F.col("_chunks") - block * span)
        seats = F.when(open_, F.sequence(seat, F.lit(span - 1).cast("long"), present)).otherwise(F.array(seat))
        sent = nodes.select("*", block.alias("_block"), F.explode(seats).alias("_seat"))
        meeting = Window.partitionBy("_tree", F.floor(F.col("_block") / FANOUT), "_seat")
        met = sent.withColumn("_met", F.sort_array(F.collect_list(F.struct("_block", "_hash")).over(meeting)))

        def hashes(chosen: Column | str) -> Column:
            return F.concat_ws("", F.transform(chosen, lambda node: node["_hash"]))

        step = F.struct(hashes(F.filter("_met", lambda node: node["_block"] < F.col("_block"))).alias("left"),
                        hashes(F.filter("_met", lambda node: node["_block"] > F.col("_block"))).alias("right"))
        nodes = met.filter(F.col("_seat") == seat).select(
            "_tree", "_chunk", "_chunks",
            F.when(open_, F.sha2(hashes("_met"), 256)).otherwise(F.col("_hash")).alias("_hash"),
            F.when(open_, F.concat("_path", F.array(step))).otherwise(F.col("_path")).alias("_path"))
        span *= FANOUT
    return store(nodes.select("_tree", "_chunk", "_hash", "_path"), "chunk-proofs")


def _proven(leaves: DataFrame, chunk_levels: int) -> DataFrame:
    """(_tree, _row, _hash, _path) for ``leaves`` (_tree, _order, _leaf, _row): each tree's root and the way there."""
    size = FANOUT**chunk_levels
    numbered = _numbered(leaves).withColumn("_chunk", F.floor(F.col("_number") / size))
    members = F.sort_array(F.collect_list(F.struct("_number", "_leaf", "_row")))
    chunks = numbered.groupBy("_tree", "_chunk").agg(F.max("_leaves").alias("_leaves"), members.alias("_members")).select(
        "_tree", "_chunk", F.ceil(F.col("_leaves") / size).alias("_chunks"),
        F.col("_members._leaf").alias("_digests"), F.col("_members._row").alias("_rows"))
    chunks = store(chunks, "chunks")

    def parts(batch: pa.RecordBatch) -> list[tuple[list[str], int | None]]:
        return [(digests, None if count == 1 else chunk_levels) for digests, count in zip(
            batch["_digests"].to_pylist(), batch["_chunks"].to_pylist())]

    def top(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([_levels(*part)[-1][0] for part in parts(batch)], pa.string())]

    def below(batch: pa.RecordBatch) -> list[pa.Array]:
        steps = [[[{"left": left, "right": right} for left, right in own] for own in _leaf_steps(*part)] for part in parts(batch)]
        return [pa.array(steps, pa.list_(pa.list_(_STEP)))]

    above = _exchanged(with_computed(chunks.select("_tree", "_chunk", "_chunks", "_digests"), "_hash string", top).drop("_digests"))
    stepped = with_computed(chunks.join(above, ["_tree", "_chunk"]), f"_steps array<{_STEPS}>", below, at_once=8)
    each = stepped.select("_tree", "_hash", "_path", F.explode(F.arrays_zip("_rows", "_steps")).alias("_each"))
    return each.select("_tree", "_each._rows", "_hash", F.concat("_each._steps", "_path").alias("_path")).withColumnRenamed("_rows", "_row")


def with_proofs(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf", chunk_levels: int = 7) -> DataFrame:
    """``rows`` with ``subroot`` (of its group's tree), ``root`` (of all) and ``proof``.

    ``leaf`` names the column with each row's digest. Leaves stand in the order of the
    columns ``order`` and groups in that of their names as UTF-8, nulls first in both; rows that tie
    stand in the order of their digests. Up to three neighbours share a parent, the
    digest of theirs in a row, and one left over has a parent of its own. ``proof`` has a
    step per level with the digests to the left and right. An empty table gives an empty
    result. Other columns are kept, if Spark can order their types, and those named like the results are replaced.
    One task handles ``chunk_levels`` levels of a tree at a time, so 3**7 rows unless told otherwise.
    """
    results = {"subroot", "root", "proof"}
    kept = [name for name in rows.columns if name.lower() not in results]
    name = F.struct(F.col(group).isNotNull().alias("known"), F.coalesce(F.col(group).cast("string"), F.lit("")).alias("name"))
    own = _proven(rows.select(name.alias("_tree"), F.struct(*order).alias("_order"), F.col(leaf).alias("_leaf"),
                              F.struct(*kept).alias("_row")), chunk_levels)
    own = store(own.select("_tree", "_row", F.col("_hash").alias("_subroot"), "_path"), "group-proofs")
    groups = own.groupBy("_tree").agg(F.first("_subroot").alias("_leaf"))
    above = _proven(groups.select(F.lit(0).alias("_tree"), F.col("_tree").alias("_order"), "_leaf", F.struct("_tree").alias("_row")), chunk_levels)
    above = above.select("_row._tree", F.col("_hash").alias("_root"), F.col("_path").alias("_above"))
    return own.join(above, "_tree").select(
        *[F.col("_row")[column].alias(column) for column in kept], F.col("_subroot").alias("subroot"),
        F.col("_root").alias("root"), F.concat("_path", "_above").alias("proof"))
