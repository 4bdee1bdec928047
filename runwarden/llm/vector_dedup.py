"""Link embeddings that point almost the same way, through an inverted multi-index.

Each half of a vector has its own codebook, and the product of the two is a grid of
cells. A vector is stored in its own cell and visits others in the order of how near the
borders are that a neighbour would have to cross, until the share of neighbours still
unseen is below the target. Vectors that meet in a cell are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwarden.llm.components import connected_components
from runwarden.llm.storage import store
from runwarden.sources.tables import read_table

#: Vectors that the codebooks are fitted on, at most.
SAMPLE = 20_000
#: Vectors compared with as many others in one task, at most on average.
_PORTION = 1500
_VISITS = "label string, cell int, id long, copies long, stored boolean, vector binary"


def _usable(vector: str) -> Column:
    """Not null, not all zero, and every component a finite number."""
    return (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centres of k-means from evenly spread starting points."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = _squared(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        for at in range(points.shape[1]):
            sums[:, at] = np.bincount(nearest, points[:, at], len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


def border_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the border of each centre's region with its own."""
    squared = _squared(points, centres)
    own = squared.argmin(axis=1)
    between = np.sqrt(np.maximum(_squared(centres, centres), 1e-12))[own]
    apart = np.maximum(squared - squared.min(axis=1, keepdims=True), 0) / (2 * between)
    apart[np.arange(len(points)), own] = 0
    return apart**2


def visited_cells(first: np.ndarray, second: np.ndarray, limit: float) -> list[int]:
    """Cells of one vector, own cell first, while the two borders together are within ``limit``."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    cells = []
    for row in rows.tolist():
        if first[row] > limit:
            break
        reach = np.searchsorted(second[columns], limit - first[row], side="right")
        cells += (row * len(second) + columns[:reach]).tolist()
    return cells


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Links within one portion of a cell: how many each vector has, and a smaller id it reaches."""
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    stored = table["stored"].to_numpy()
    vectors = _units(np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(len(ids), -1))
    mine, theirs = table["mine"].to_numpy(), table["theirs"].to_numpy()
    part = table["portion"].to_numpy()
    left = np.flatnonzero(part == mine)
    right = np.flatnonzero(part == theirs)
    near = vectors[left] @ vectors[right].T >= least
    near &= stored[left][:, None] | stored[right]  # two visitors meet in a cell of their own
    near &= left[:, None] != right
    a, b = np.nonzero(near)
    a, b = left[a], right[b]
    if len(a) and mine[0] != theirs[0]:
        a, b = np.r_[a, b], np.r_[b, a]
    links = np.bincount(a, copies[b], len(ids)).astype(np.int64)
    reach = ids.copy()
    while True:
        lower = reach.copy()
        np.minimum.at(lower, a, reach[b])
        if (lower == reach).all():
            break
        reach = lower
    found = links > 0
    return pa.table([ids[found], links[found], reach[found]], ["id", "links", "reach"])


def _linked(usable: DataFrame, width: int, cosine: float, recall: float) -> DataFrame:
    """n_links and component_id of each label and embedding of length ``width``."""
    grouped = store(
        usable.filter(F.size("embedding") == width).groupBy("label", "embedding").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    total = grouped.count()
    sample = [row[0] for row in grouped.orderBy(F.xxhash64("id"), "id").select("embedding").limit(SAMPLE).collect()]
    points = _units(np.array(sample, float)) if sample else np.ones((1, 2))
    half = points.shape[1] // 2
    size = max(2, round((total / 50) ** 0.5))
    codebooks = (fit_codebook(points[:, :half], size), fit_codebook(points[:, half:], size))
    # A neighbour's offset points anywhere, so along one direction it is nearly normal.
    spread = ((2 - 2 * cosine) / points.shape[1]) ** 0.5
    limit = (NormalDist().inv_cdf(recall) * spread) ** 2

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                vectors = np.array(batch["embedding"].to_pylist(), float)
                units = _units(vectors)
                borders = [border_distances(part, book) for part, book in zip((units[:, :half], units[:, half:]), codebooks)]
                found = []
                for row, (first, second) in enumerate(zip(*borders)):
                    cells = visited_cells(first, second, limit)
                    found += [(row, cell, cell == cells[0]) for cell in cells if cell >= cells[0]]
                at = pa.array([row for row, _, _ in found], pa.int64())
                packed = pa.array([vector.tobytes() for vector in vectors], pa.binary())
                yield pa.RecordBatch.from_arrays([
                    batch["label"].cast(pa.string()).take(at), pa.array([cell for _, cell, _ in found], pa.int32()),
                    batch["id"].take(at), batch["copies"].take(at), pa.array([own for _, _, own in found], pa.bool_()),
                    packed.take(at)], ["label", "cell", "id", "copies", "stored", "vector"])

    # Pairs of neighbours visit each other's cells, so the smaller cell's vector does it alone.
    visits = grouped.select("label", "embedding", "id", "copies").mapInArrow(visit, _VISITS)
    crowds = visits.groupBy("label", "cell").agg(F.ceil(F.count("*") / _PORTION).cast("int").alias("portions"))
    dealt = visits.join(crowds, ["label", "cell"]).withColumn("portion", F.pmod(F.xxhash64("id"), "portions").cast("int"))
    meeting = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("portions") - 1))).select(
        "label", "cell", F.least("portion", "other").alias("mine"), F.greatest("portion", "other").alias("theirs"),
        "portion", "id", "copies", "stored", "vector")
    found = store(meeting.groupBy("label", "cell", "mine", "theirs").applyInArrow(
        lambda table: _compare(table, cosine), "id long, links long, reach long"), "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    return grouped.join(counts, "id", "left").join(components, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))


def near_vectors(rows: DataFrame, cosine: float = 0.98, recall: float = 0.9999) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vec_id, embedding and label.

    Vectors of equal label and length link when their cosine, in double precision, is at least
    ``cosine``; ``recall`` is the share of such pairs that the search aims to meet. Equal
    vectors are searched for once. Null labels, ids or vectors, zero vectors and vectors
    holding null or non-finite numbers link with nothing. ``kept`` marks the smallest vec_id of each component.
    """
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).filter(_usable("embedding"))
    widths = sorted(row[0] for row in usable.select(F.size("embedding")).distinct().collect())
    groups = reduce(DataFrame.union, [_linked(usable, width, cosine, recall) for width in widths or [0]])
    own = rows.select("vec_id", "label", "embedding")
    joined = own.filter(F.col("vec_id").isNotNull()).join(groups, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    unnamed = own.filter(F.col("vec_id").isNull()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.union(unnamed).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is 0.98 or more."""
    return near_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
