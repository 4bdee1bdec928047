"""Store a tokenised corpus in few bits, in order, and read it back.

Token ids are written in a canonical Huffman code of limited length, fitted to how often
each id occurs in the whole corpus. The files are two Parquet tables in one folder:

* ``code``: every id in use with its number of bits. Shorter codes come first and ids of
  equal length in order, so the lengths alone give all codes.
* ``blocks``: runs of whole documents in order of doc_id. ``start`` counts the ids before
  the block, ``documents`` has each doc_id with its number of ids, ``bits`` the codes, and
  ``checkpoints`` the bit at which every 256th id begins. Blocks are read independently,
  and from all checkpoints at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runwarden.llm.arrow import text_blocks
from runwarden.llm.packing import WordIds, default_tokenizer
from runwarden.llm.storage import store
from runwarden.session import new_output_dir
from runwarden.sources.tables import read_table, write_version

END_OF_DOCUMENT = 2
#: The longest code; more bits are used if a vocabulary needs them.
MOST_BITS = 18
#: Ids from one checkpoint to the next.
STRIDE = 256
_BLOCK_BYTES = 4 << 20
_BLOCKS = "n_tokens long, documents array<struct<doc_id: bigint, n_tokens: bigint>>, checkpoints array<bigint>, bits binary"


def code_lengths(counts: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Bits for each symbol so that the total is least and no code is too long (package-merge)."""
    most_bits = max(most_bits, int(len(counts) - 1).bit_length())
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    singles = counts[order].astype(np.int64)
    row, is_single = singles, [np.ones(len(singles), bool)]
    for _ in range(most_bits - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.argsort(np.r_[singles, pairs], kind="stable")
        row = np.r_[singles, pairs][merged]
        is_single.append(merged < len(singles))
    lengths, taken = np.zeros(len(counts), np.int64), 2 * len(counts) - 2
    for marks in reversed(is_single):  # each single that is taken lengthens its code by a bit
        own = int(marks[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


@dataclass
class Code:
    """A canonical code: ids in ascending order and their numbers of bits."""

    ids: np.ndarray
    lengths: np.ndarray

    def __post_init__(self) -> None:
        self.most = int(self.lengths.max(initial=1))
        self.order = np.lexsort((self.ids, self.lengths))
        self.widths = np.int64(1) << (self.most - self.lengths[self.order])

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes as bytes, and the bit at which every STRIDE-th begins."""
        codes = np.zeros(int(self.ids.max(initial=0)) + 1, np.uint64)
        sizes = np.zeros(len(codes), np.int64)
        first = np.cumsum(self.widths) - self.widths
        codes[self.ids[self.order]] = first.astype(np.uint64) << np.uint64(64 - self.most)  # left-aligned
        sizes[self.ids] = self.lengths
        own = sizes[ids]
        ends = np.cumsum(own)
        begins = ends - own
        words = begins >> 5
        placed = codes[ids] >> (begins & 31).astype(np.uint64)
        new = np.flatnonzero(np.r_[True, words[1:] != words[:-1]][: len(words)])
        joined = np.bitwise_or.reduceat(placed, new) if len(new) else placed
        out = np.zeros((int(ends[-1]) if len(ends) else 0) // 32 + 2, np.uint32)
        out[words[new]] |= (joined >> np.uint64(32)).astype(np.uint32)
        out[words[new] + 1] |= joined.astype(np.uint32)
        return out.astype(">u4").view(np.uint8), begins[::STRIDE]

    def decoder(self) -> np.ndarray:
        """For every way the next bits can look, the id that they begin with and its number of bits."""
        entries = self.ids[self.order].astype(np.uint64) << np.uint64(6) | self.lengths[self.order].astype(np.uint64)
        table = np.zeros(1 << self.most, np.uint64)
        table[: self.widths.sum()] = np.repeat(entries, self.widths)
        return table

    def decode(self, table: np.ndarray, bits: np.ndarray, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids, read from all checkpoints side by side."""
        padded = np.r_[bits, np.zeros(8, np.uint8)].astype(np.uint32)
        windows = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        ids = np.empty((STRIDE, len(checkpoints)), np.uint32)
        at, shift, mask = checkpoints.astype(np.int64), np.uint32(32 - self.most), np.uint64(63)
        for step in range(STRIDE):
            found = table[(windows[np.minimum(at >> 3, len(windows) - 1)] << (at & 7).astype(np.uint32)) >> shift]
            ids[step] = found >> np.uint64(6)
            at = at + (found & mask).astype(np.int64)
        return ids.T.reshape(-1)[:count]


def token_ids(documents: DataFrame, tokenizer_json: str, end: int) -> tuple[DataFrame, str]:
    """(doc_id, _hash, n_tokens, ids) of every document, and the NumPy type that its ids are in."""
    from tokenizers import Tokenizer

    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = np.min_scalar_type(max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end, 256)).newbyteorder("<")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(shared.value)
        for batch in batches:
            for begin, stop in text_blocks(batch["text"], _BLOCK_BYTES):
                ids, bounds = words.of_texts(batch["text"].slice(begin, stop - begin))
                ids = np.insert(ids, bounds[1:], end).astype(kind)
                ends = np.r_[0, np.cumsum(np.diff(bounds) + 1)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(begin, stop - begin), batch["_hash"].slice(begin, stop - begin),
                     pa.array(np.diff(ends)), _as_binary(ids, ends * kind.itemsize)], ["doc_id", "_hash", "n_tokens", "ids"])

    return documents.select("doc_id", "text", F.xxhash64("text").alias("_hash")).mapInArrow(
        tokenise, "doc_id long, _hash long, n_tokens long, ids binary"), kind.str


def _as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])


def _all_ids(ids: pa.Array, kind: str) -> np.ndarray:
    joined = pa.concat_arrays([ids])  # offsets of a slice count from its beginning again
    ends = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset : joined.offset + len(joined) + 1]
    return np.frombuffer(joined.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(kind)


def _occurrences(tokens: DataFrame, kind: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                more = np.bincount(_all_ids(batch["ids"], kind), minlength=len(counts))
                more[: len(counts)] += counts
                counts = more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end: int = END_OF_DOCUMENT) -> None:
    """Tokenise ``documents`` (doc_id, text) and write them to the new folder ``path``.

    ``tokenizer`` is the path of a vocabulary file that ignores case and whose tokens span
    neither white space nor the end of a word. Each document ends with the id ``end``, which is all
    that a null or empty text has. A null doc_id comes first; rows that share a doc_id are
    stored each on their own, in an order that follows from their texts. Other columns are
    left out.
    """
    spark = documents.sparkSession
    tokens, kind = token_ids(documents, Path(tokenizer).read_text(encoding="utf-8"), end)
    tokens = store(tokens, "token-ids")
    # At most one row per id of the vocabulary reaches the driver, however large the corpus is.
    counts = sorted(tuple(row) for row in _occurrences(tokens, kind).collect())
    ids, occurrences = np.array(counts, np.int64).reshape(-1, 2).T
    code = Code(ids, code_lengths(occurrences))
    write_version(spark.createDataFrame(
        list(zip(code.ids.tolist(), code.lengths.tolist())), "id long, bits int").coalesce(1), f"{path}/code")
    shared = spark.sparkContext.broadcast(code)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for begin, stop in text_blocks(batch["ids"], _BLOCK_BYTES // 4):
                own = batch.slice(begin, stop - begin)
                values = _all_ids(own["ids"], kind)
                bits, checkpoints = shared.value.encode(values)
                members = pa.StructArray.from_arrays([own["doc_id"], own["n_tokens"]], ["doc_id", "n_tokens"])
                yield pa.RecordBatch.from_arrays(
                    [own["_part"].slice(0, 1), pa.array([before]), pa.array([len(values)]),
                     pa.ListArray.from_arrays(pa.array([0, own.num_rows], pa.int32()), members),
                     pa.array([checkpoints], pa.list_(pa.int64())), pa.array([bits.tobytes()], pa.binary())],
                    ["_part", "_before", "n_tokens", "documents", "checkpoints", "bits"])
                before += len(values)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["doc_id", "_hash", "_tie"]  # rows that share a doc_id can span parts
    ordered = tokens.withColumn("_tie", F.rand(3)).repartitionByRange(parts, *keys).sortWithinPartitions(*keys).select(
        F.spark_partition_id().alias("_part"), "doc_id", "n_tokens", "ids")
    blocks = store(ordered.mapInArrow(encode, f"_part int, _before long, {_BLOCKS}"), "token-blocks")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("_part").agg(F.sum("n_tokens").alias("_all")).select(
        "_part", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_earlier"))
    write_version(blocks.join(F.broadcast(totals), "_part").select(  # a row per partition
        (F.col("_earlier") + F.col("_before")).alias("start"), "n_tokens", "documents", "checkpoints", "bits"), f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for every document stored under ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers, with the end marker.
    """
    pairs = sorted(tuple(row) for row in spark.read.parquet(f"{path}/code").collect())  # at most the vocabulary
    ids, lengths = np.array(pairs, np.int64).reshape(-1, 2).T
    shared = spark.sparkContext.broadcast(Code(ids, lengths))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, table = shared.value, shared.value.decoder()
        for batch in batches:
            for start, count, documents, checkpoints, bits in zip(*(batch[name] for name in (
                    "start", "n_tokens", "documents", "checkpoints", "bits"))):
                own = code.decode(table, np.frombuffer(bits.as_buffer(), np.uint8), checkpoints.values.to_numpy(), count.as_py())
                sizes = documents.values.field("n_tokens").to_numpy()
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [documents.values.field("doc_id"), pa.array(start.as_py() + ends - sizes), pa.array(sizes),
                     _as_binary(own, np.r_[0, 4 * ends])],
                    ["doc_id", "start", "n_tokens", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole corpus as token files and say where each document stands in them."""
    path = new_output_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), default_tokenizer(), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
