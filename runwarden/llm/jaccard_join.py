"""Link documents that share almost all of their word shingles, missing none.

Few enough shingles may differ between two linked documents that, once the shingles are
dealt into one more part than that, some part is the same in both. As more than one is, the parts
that say least can be left out, so boilerplate proposes no pairs. Documents sharing a part
are candidates. Each is first compared with one that leads many of its parts, which
settles groups of near copies; where candidates still lie in different components, signature
trees are joined. Their nodes hold the combined token bitmap and the size range of the
sets below, and a pair of nodes is followed only while its sets could overlap enough.

Text is read where it lies and never shuffled. Documents with equal sets are linked at once and
only the first of them goes on. Sets are written only for documents that share a part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runwarden.functions.prefilter import possible_matches
from runwarden.llm.arrow import text_blocks, with_computed
from runwarden.llm.components import connected_components
from runwarden.llm.hashing import mix, runs_of, slices, split_words, text_buffer
from runwarden.llm.storage import store
from runwarden.session import ensure_session_settings
from runwarden.sources.tables import read_table

_BLOCK_BYTES = 4_000_000
_HASHED_BYTES = 500_000
_BITS = 4096
_FANOUT = 8
_TREE_SETS = 1000
#: Shingles are counted in so many slots, which are summed in slices.
_SLOT_BITS = 20
_SLICES = 16
_SHINGLES_PER_PLACE = 2_000_000


def shingle_sets(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles as sorted hashes, end to end, and where each set begins.

    Hashing takes many times the memory of the text, so it goes through the table in small pieces.
    """
    sets, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for begin, end in text_blocks(table["text"], _HASHED_BYTES):
        shingles, first = _hashed_sets(table["text"].slice(begin, end - begin), length)
        sets.append(shingles)
        sizes.append(np.diff(first))
    return np.concatenate(sets), np.cumsum(np.concatenate(sizes))


def _hashed_sets(texts: pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffer(texts)
    words = split_words(data, offsets, lower=True)
    sizes = np.diff(words.first)
    runs = runs_of(words.hashes, length)
    document = words.document
    start = np.arange(len(runs))
    whole = start + length <= words.first[1:][document[: len(runs)]]
    short = np.flatnonzero((sizes > 0) & (sizes < length))  # all their words are one shingle
    shingles = np.r_[runs[whole], slices(words.hashes, words.first[short], words.first[short + 1])]
    owner = np.r_[document[: len(runs)][whole], short]
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _class_bounds(largest: int) -> np.ndarray:
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2))
    return np.array(bounds)


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for begin, end in text_blocks(batch["text"], _BLOCK_BYTES):
            yield pa.Table.from_batches([batch.slice(begin, end - begin)])


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def described(rows: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles and a ``digest`` of the set of each document.

    Further rows have a ``slice`` of the ``counts`` of all documents' shingles by slot.
    """
    schema = T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType), *T.StructType.fromDDL(
        "n_shingles long, digest long, slice int, counts binary").fields])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _SLOT_BITS, np.uint32)
        kind = None
        for table in _tables(batches):
            shingles, first = shingle_sets(table, length)
            counts += np.bincount(_slots(shingles), minlength=len(counts)).astype(np.uint32)
            sums = np.r_[np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(0x9e3779b9)))]
            sizes, ids = np.diff(first), table["doc_id"].combine_chunks()
            digests = mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64)).view(np.int64)
            kind = ids.type
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes), pa.array(digests), pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())], schema.names)
        if kind is not None:
            none = [pa.nulls(_SLICES, kind), *[pa.nulls(_SLICES, pa.int64())] * 2]
            yield pa.RecordBatch.from_arrays([*none, pa.array(range(_SLICES), pa.int32()), pa.array(
                [own.tobytes() for own in np.split(counts, _SLICES)], pa.binary())], schema.names)

    return rows.select("doc_id", "text").mapInArrow(describe, schema)


def common_slots(counted: DataFrame) -> np.ndarray:
    """Which slots hold a shingle that many documents share, from the counts of the whole corpus.

    They only say which parts to leave out first, so any answer gives the same links.
    """
    def add(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << _SLOT_BITS) // _SLICES, np.int64)
        for own in table["counts"]:
            total += np.frombuffer(own.as_buffer(), np.uint32)
        return pa.table([table["slice"][:1], pa.array([total.tobytes()], pa.binary())], ["slice", "counts"])

    summed = counted.filter("slice is not null").select("slice", "counts").groupBy("slice").applyInArrow(add, "slice int, counts binary")
    slices = sorted(summed.collect())
    counts = np.concatenate([np.frombuffer(row["counts"], np.int64) for row in slices]) if slices else np.zeros(1 << _SLOT_BITS)
    return counts > 2 * counts.mean() + 8


def part_keys(shingles: np.ndarray, first: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, set) for the telling parts of each set; linked sets have a key in common.

    Sets are dealt by the size class of the larger of two linked ones, so a set is dealt for
    every class that a larger one linked with it can be in. With ``spare`` more parts than have to
    be there, linked sets share more than ``spare``. All sets rank parts alike, so the most
    telling one they share isn't among the last ``spare`` of either, which aren't sent.
    """
    sizes = np.diff(first)
    bounds = _class_bounds(int(sizes.max(initial=0)) * 100 // percent + 1)
    own = np.searchsorted(bounds, sizes, side="right") - 1
    rare = ~common[_slots(shingles)]
    keys, owners = [], []
    for up in range(len(bounds)):
        level = own + up
        used = sizes > 0
        if up:
            used &= sizes * 100 >= percent * bounds[np.minimum(level, len(bounds) - 1)]
            if not used.any():
                break
        largest = bounds[np.minimum(level + 1, len(bounds) - 1)] - 1
        different = 2 * largest * (100 - percent) // (100 + percent)
        spare = 1 + different // 2
        parts = np.where(used, different + 1 + spare, 0)
        begin = np.r_[0, np.cumsum(parts)]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        kept = used[owner]
        owner, values = owner[kept], shingles[kept]
        slot = begin[owner] + (mix(values ^ np.uint64(0x5bd1e995)) % parts[owner].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(begin[-1], np.uint64)
        np.add.at(sums, slot, mix(values))
        telling = [np.minimum(np.bincount(slot, weights, begin[-1]), 255).astype(np.uint64) for weights in (rare[kept], None)]
        strength = (telling[0] << np.uint64(56)) | (telling[1] << np.uint64(48)) | (sums >> np.uint64(16))
        holder = np.repeat(np.arange(len(sizes)), parts)
        order = np.lexsort((strength, holder))
        sent = order[np.arange(len(order)) - begin[holder] >= spare[holder]]
        holder = holder[sent]
        number = (sent - begin[holder]).astype(np.uint64)
        keys.append(mix(sums[sent] + mix(number * np.uint64(1009) + level[holder].astype(np.uint64))))
        owners.append(holder)
    return np.concatenate(keys), np.concatenate(owners)


def _led(parts: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, leader, shared parts): the leader of a part is its smallest document; then the distinct parts and their leaders."""
    order = np.lexsort((owners, parts))
    parts, owners = parts[order], owners[order]
    begins = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]][: len(parts)])
    leaders = np.repeat(owners[begins], np.diff(np.r_[begins, len(parts)]))
    others = owners != leaders
    pairs = np.stack([owners[others], leaders[others]])
    pairs = pairs[:, np.lexsort(pairs)]
    new = np.flatnonzero(np.r_[True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)][: pairs.shape[1]])
    return pairs[0, new], pairs[1, new], np.diff(np.r_[new, pairs.shape[1]]), parts[begins], owners[begins]


def _spread(ids: np.ndarray) -> bytes:
    """Ids byte by byte, all first bytes first: the upper ones are mostly equal and compress well."""
    return np.ascontiguousarray(ids, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _gathered(spread: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.ascontiguousarray(np.frombuffer(own.as_buffer(), np.uint8).reshape(8, -1).T).view("<i8").ravel()
                           for own in spread])


def candidates(rows: DataFrame, length: int, percent: int, common: np.ndarray, places: int) -> DataFrame:
    """doc_id, leader and ``times``: how many parts a document shares with their smallest document.

    Documents that share a part are connected by these rows. Parts are compared within a block of text
    first, so one that fills the corpus costs a record a block. A place sees only 32 bits of a part; the few
    documents that share no more than those are told apart when sets are compared.
    """
    shared = rows.sparkSession.sparkContext.broadcast(common)
    names = ["_place", "_parts", "_owners", "_leaders"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tables(batches):
            keys, owners = part_keys(*shingle_sets(table, length), percent, shared.value)
            if not len(keys):
                continue
            ids = table["doc_id"].to_numpy().astype(np.int64)
            owners, leaders, times, keys, first = _led(keys, ids[owners])
            place = ((keys >> np.uint64(32)) % np.uint64(places)).astype(np.int64)
            order = np.argsort(place * len(ids) + np.searchsorted(np.sort(ids), first), kind="stable")
            place, keys, first = place[order], keys[order].astype("<u4"), first[order]
            starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            cuts = list(zip(starts, np.r_[starts[1:], len(place)]))
            # What the block has settled itself passes through a place of its own.
            yield pa.RecordBatch.from_arrays([
                pa.array([*place[starts], -1 - int(keys[0]) % places], pa.int64()),
                pa.array([*(keys[a:b].tobytes() for a, b in cuts), times.astype("<u4").tobytes()], pa.binary()),
                pa.array([*(_spread(first[a:b]) for a, b in cuts), _spread(owners)], pa.binary()),
                pa.array([*[None] * len(cuts), _spread(leaders)], pa.binary())], names)

    def judge(table: pa.Table) -> pa.Table:
        parts = np.frombuffer(b"".join(table["_parts"].to_pylist()), "<u4")
        owners = _gathered(table["_owners"])
        if table["_place"][0].as_py() < 0:
            found = owners, _gathered(table["_leaders"]), parts
        else:
            found = _led(parts, owners)[:3]
        return pa.table([pa.array(own.astype(np.int64)) for own in found], ["doc_id", "leader", "times"])

    mail = rows.select("doc_id", "text").mapInArrow(send, "_place long, _parts binary, _owners binary, _leaders binary")
    found = mail.groupBy("_place").applyInArrow(judge, "doc_id long, leader long, times long")
    return found.groupBy("doc_id", "leader").agg(F.sum("times").alias("times"))


def with_sets(rows: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles and the packed set of each row."""
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL("n_shingles long, shingles binary").fields])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tables(batches):
            shingles, first = shingle_sets(table, length)
            sets = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks(), pa.array(np.diff(first)), pa.array(sets, pa.binary())], schema.names)

    return rows.select("doc_id", "text").mapInArrow(pack, schema)


def are_linked(first: np.ndarray, second: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(first, second, assume_unique=True))
    return 100 * common >= percent * (len(first) + len(second) - common)


def tree_join(sets: list[np.ndarray], components: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets of different components, enough to connect all that belong together."""
    sizes = np.array([len(own) for own in sets])
    order = np.lexsort((sizes, [own.min(initial=2**64 - 1) for own in sets]))  # like sets side by side
    bits = np.zeros((len(sets), _BITS), bool)
    for row, index in enumerate(order.tolist()):
        bits[row, (sets[index] % np.uint64(_BITS)).astype(np.int64)] = True
    maps = np.packbits(bits, axis=1).view(np.uint64)
    sizes = sizes[order]
    levels = [(maps, sizes, sizes, sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64))]
    while len(levels[-1][0]) > 1:
        maps, least, most, hidden = levels[-1]
        at = np.arange(0, len(maps), _FANOUT)
        levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(least, at),
                       np.maximum.reduceat(most, at), np.maximum.reduceat(hidden, at)))
    left, right = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        maps, least, most, hidden = levels[depth]
        followed = []
        for begin in range(0, len(left), 50_000):
            a, b = left[begin : begin + 50_000], right[begin : begin + 50_000]
            common = np.bitwise_count(maps[a] & maps[b]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
            overlap = np.minimum(common, np.minimum(most[a], most[b]))
            followed.append((100 + percent) * overlap >= percent * (least[a] + least[b]))
        keep = np.concatenate(followed) if followed else np.zeros(0, bool)
        left, right = left[keep], right[keep]
        if depth:
            below = len(levels[depth - 1][0])
            child = np.arange(_FANOUT)
            left = np.repeat(left * _FANOUT, _FANOUT**2) + np.tile(np.repeat(child, _FANOUT), len(left))
            right = np.repeat(right * _FANOUT, _FANOUT**2) + np.tile(np.tile(child, _FANOUT), len(right))
            inside = (left <= right) & (right < below)
            left, right = left[inside], right[inside]
    parent = {value: value for value in components.tolist()}

    def root(value: int) -> int:
        while parent[value] != value:
            parent[value] = value = parent[parent[value]]
        return value

    links = []
    for a, b in zip(order[left].tolist(), order[right].tolist()):
        one, other = root(int(components[a])), root(int(components[b]))
        if one != other and are_linked(sets[a], sets[b], percent):
            parent[one] = other
            links.append((a, b))
    return links


def _joined_trees(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each ``cluster`` of ``members`` that spans several components.

    Large components are split into parts of their own, so a part is never compared with
    another of the same component; small ones share parts.
    """
    sizes = members.groupBy("cluster", "component").agg(F.count("*").alias("own"))
    totals = sizes.groupBy("cluster").agg(F.sum("own").alias("all"), F.count("*").alias("components"))
    placed = members.join(sizes.join(totals.filter("components > 1"), "cluster"), ["cluster", "component"])
    pure = F.col("own") >= _TREE_SETS
    placed = placed.select(
        "doc_id", "cluster", "component", "n_shingles",
        F.when(pure, F.col("component")).alias("pure"),
        F.when(pure, F.pmod(F.xxhash64("doc_id"), F.floor(F.col("own") / _TREE_SETS) + 1)).otherwise(
            F.pmod(F.xxhash64("component"), F.floor(F.col("all") / _TREE_SETS) + 1)).alias("salt"))
    placed = store(placed.withColumn("part", F.xxhash64("pure", "salt")), "tree-parts")
    parts = placed.groupBy("cluster", "part").agg(
        F.first("pure").alias("pure"), F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    other = parts.select("cluster", *[F.col(name).alias(f"other_{name}") for name in ("part", "pure", "least", "most")])
    pairs = parts.join(other, "cluster").filter(
        (F.col("part") <= F.col("other_part")) & ~F.coalesce(F.col("pure") == F.col("other_pure"), F.lit(False))
        & (F.col("most") * 100 >= F.col("other_least") * percent) & (F.col("other_most") * 100 >= F.col("least") * percent))
    pairs = pairs.select("cluster", F.struct("part", "other_part").alias("pair"),
                         F.explode(F.array_distinct(F.array("part", "other_part"))).alias("part"))

    def join(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(own, np.uint64) for own in table["shingles"].to_pylist()]
        ids = table["doc_id"].to_numpy()
        links = tree_join(sets, table["component"].to_numpy(), percent)
        return pa.table([pa.array([ids[a] for a, _ in links], pa.int64()), pa.array([ids[b] for _, b in links], pa.int64())], ["a", "b"])

    return placed.join(pairs, ["cluster", "part"]).select("cluster", "pair", "doc_id", "component").join(
        possible_matches(sets.select("doc_id", "shingles"), placed, ["doc_id"]), "doc_id").groupBy("cluster", "pair").applyInArrow(join, "a long, b long")


def near_copies(rows: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable over links.

    ``rows`` has doc_id and text. Texts are lower-cased (A-Z) and split at ASCII white
    space; two link when their sets of ``length``-word shingles have at least ``percent``
    in a hundred of their union in common. A text with fewer words is one shingle. Null
    and empty texts, and rows without doc_id, link with nothing; rows that share a doc_id
    count as one document, whose links are those of any of them.
    """
    ensure_session_settings(rows.sparkSession)
    counted = store(described(rows, length), "shingle-counts")
    signed = counted.filter("slice is null").select("doc_id", "n_shingles", "digest")
    full = signed.filter("n_shingles > 0 and doc_id is not null")
    firsts = full.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copies = full.join(firsts.filter("copies > 1"), "digest").filter("doc_id <> first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))

    named = rows.select("doc_id", "text").filter("doc_id is not null")
    places = int(signed.agg(F.sum("n_shingles")).first()[0] or 0) // _SHINGLES_PER_PLACE + 32
    edges = store(candidates(possible_matches(named, firsts.select(F.col("first").alias("doc_id")), ["doc_id"]),
                             length, percent, common_slots(counted), places), "candidates")
    closest = edges.groupBy("doc_id").agg(F.max_by("leader", F.struct("times", -F.col("leader"))).alias("leader"))
    ends = closest.union(edges.select("leader", F.lit(None).cast("long"))).groupBy("doc_id").agg(F.max("leader").alias("leader"))
    sets = store(with_sets(possible_matches(named, ends, ["doc_id"]), length).filter("n_shingles > 0").join(ends, "doc_id"), "shingle-sets")

    led = sets.filter("leader is not null").select("doc_id", "leader", "shingles")
    leads = possible_matches(sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("other")), led, ["leader"])
    linked = with_computed(led.join(leads, "leader"), "linked boolean", lambda batch: [pa.array([
        are_linked(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent)
        for a, b in zip(batch["shingles"], batch["other"])], pa.bool_())])
    links = store(linked.filter("linked").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")), "links")

    clusters = connected_components(edges.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
    settled = connected_components(links)
    members = sets.drop("shingles", "leader").join(clusters.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster")), "doc_id").join(
        settled.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    more = store(_joined_trees(members, sets, percent), "links")
    final = connected_components(links.union(more).union(copies)).select(F.col("id").alias("doc_id"), "component")
    return signed.select("doc_id", "n_shingles").join(final, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies(read_table(spark, root, "documents"), length=3, percent=90)
