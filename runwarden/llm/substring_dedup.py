"""Remove byte strings that occur more than once anywhere in a corpus.

As in a suffix array built by bucket pointers, every position starts in the bucket of
its first q bytes, and buckets are refined by the bucket found further on: two rounds
lead from 50 to 200 bytes, each reusing the buckets of the one before. Buckets are named
by hashes, so all tasks agree on them, and only positions whose surroundings differ
between places have to be refined and compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwarden.llm.exchange import Blocks, answer, groups, look_up
from runwarden.llm.hashing import byte_codes, combine, runs_of, text_buffer
from runwarden.llm.repeats import spans_of
from runwarden.sources.tables import read_table

_BLOCK_BYTES = 2_000_000
_SPAN = np.dtype([("anchor", "<u8"), ("key", "<u8"), ("count", "<u4")])
_SEEN = np.dtype([("key", "<u8"), ("repeated", "?"), ("speaks", "?")])
_WINDOW = np.dtype([("key", "<u8"), ("count", "<u4")])


def refined_buckets(buckets: np.ndarray, first: int, length: int) -> np.ndarray:
    """From the bucket of each position's ``first`` bytes to that of its ``length`` bytes."""
    reach = first
    while reach < length:
        further = min(reach, length - reach)
        buckets = combine(buckets[: len(buckets) - further], buckets[further:])
        reach += further
    return buckets


class _Block:
    """A block's bytes, their first buckets, and the windows in spans."""

    def __init__(self, table: pa.Table, length: int):
        self.data, self.offsets = text_buffer(table["text"])
        self.length, self.first = length, max(1, length // 4)
        codes = byte_codes(self.data)
        self.buckets = runs_of(codes, self.first)
        self.spans = spans_of(codes, self.offsets, length, self.first, np.ones(table.num_rows, bool), self.buckets)

    def state(self, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By span: whether it is repeated, and whether its windows speak for others like it or ask."""
        seen = np.frombuffer(answers.get(0, b""), _SEEN)
        known, at = look_up(self.spans.keys, seen["key"])
        if not len(seen):
            return known, known, known
        repeated = known & seen["repeated"][at]
        return repeated, known & seen["speaks"][at], known & ~repeated

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self.spans.windows_of(chosen)
        return starts, refined_buckets(self.buckets, self.first, self.length)[starts]


def _judge_spans(records: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((blocks, records["key"], records["anchor"]))
    records, blocks = records[order], blocks[order]
    new_anchor = np.r_[True, records["anchor"][1:] != records["anchor"][:-1]]
    new_key = new_anchor | np.r_[True, records["key"][1:] != records["key"][:-1]]
    anchor, key = np.cumsum(new_anchor) - 1, np.cumsum(new_key) - 1
    contested = np.bincount(anchor, new_key)[anchor] > 1
    answers = np.empty(len(records), _SEEN)
    answers["key"] = records["key"]
    answers["repeated"] = np.bincount(key, records["count"])[key] > 1
    answers["speaks"] = contested & new_key  # one block speaks for all that hold the span
    told = contested | answers["repeated"]
    return answers[told], blocks[told]


def _judge_windows(records: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order, begins = groups(records["key"])
    records, blocks = records[order], blocks[order]
    total = np.add.reduceat(records["count"].astype(np.int64), begins)
    told = np.repeat(total > 1, np.diff(np.r_[begins, len(records)]))
    return records[told], blocks[told]


def remove_repeats(rows: DataFrame, length: int = 200) -> DataFrame:
    """``rows`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left.

    A byte goes if a string of ``length`` bytes around it also starts anywhere else, in the
    same document or another, overlapping or not; no copy is spared. Strings lie within one
    document and are judged on the input. Null texts count as empty; repeated rows are
    repeats of each other. Other columns are kept; those named like the results are replaced.
    """
    blocks = Blocks(rows, ["doc_id", "text"], size=_BLOCK_BYTES)

    def find_spans(table: pa.Table, _: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        spans = _Block(table, length).spans
        order, begins = groups(spans.keys)
        records = np.empty(len(begins), _SPAN)
        records["anchor"], records["key"] = spans.anchors[order[begins]], spans.keys[order[begins]]
        records["count"] = np.diff(np.r_[begins, len(order)])
        return records["anchor"], records

    def find_windows(table: pa.Table, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        block = _Block(table, length)
        repeated, speaks, _ = block.state(answers)
        keys, counts = np.unique(block.windows(speaks & ~repeated)[1], return_counts=True)
        shared = np.unique(block.windows(speaks & repeated)[1])
        records = np.zeros(len(keys) + len(shared), _WINDOW)
        records["key"] = np.r_[keys, shared]
        records["count"] = np.r_[counts, np.full(len(shared), 2)]
        return records["key"], records

    def cut(table: pa.Table, answers: dict[int, bytes]) -> list[pa.Array]:
        block = _Block(table, length)
        repeated, _, asks = block.state(answers)
        starts, keys = block.windows(asks)
        known, _ = look_up(keys, np.frombuffer(answers.get(1, b""), _WINDOW)["key"])
        change = np.zeros(len(block.data) + 1, np.int32)
        for removed in (block.spans.windows_of(repeated), starts[known]):  # each start once
            change[removed] += 1
            change[removed + length] -= 1
        keep = np.cumsum(change[:-1]) == 0
        begins = ~keep
        begins[1:] &= keep[:-1]
        edges = block.offsets[:-1][block.offsets[:-1] < block.offsets[1:]]
        begins[edges] = ~keep[edges]
        removed, spans = np.r_[0, np.cumsum(~keep)], np.r_[0, np.cumsum(begins)]
        kept = [block.data[a:b][keep[a:b]].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
        return [pa.array(np.diff(block.offsets)), pa.array(np.diff(removed[block.offsets])),
                pa.array(np.diff(spans[block.offsets])), pa.array(kept, pa.binary())]

    spans = answer(blocks.send(find_spans, 0), _SPAN, _judge_spans)
    windows = answer(blocks.send(find_windows, 1, spans), _WINDOW, _judge_windows)
    return blocks.finish(cut, spans.unionByName(windows), "n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs elsewhere too, and a digest of the rest."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
