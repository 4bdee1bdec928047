"""Remove passages that an earlier document already has, word for word.

Seeds are winnowed runs of three words. Where documents share one, the match is
extended both ways over all windows that the seed anchors; only spans that differ from
another one at the same seed need their windows compared singly. A passage stays in the
document with the smallest id and goes from every other.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwarden.llm.exchange import Blocks, answer, groups, look_up
from runwarden.llm.hashing import runs_of, split_words, text_buffer
from runwarden.llm.repeats import Spans, spans_of
from runwarden.sources.tables import read_table

_SEED = 3
_SPAN = np.dtype([("anchor", "<u8"), ("key", "<u8"), ("owner", "<i8"), ("count", "<u4")])
_HELD = np.dtype([("key", "<u8"), ("owner", "<i8"), ("contested", "?")])
_WINDOW = np.dtype([("key", "<u8"), ("owner", "<i8")])


class _Block:
    """A block's words and spans, and the smallest document known to hold each span."""

    def __init__(self, table: pa.Table, words: int):
        data, offsets = text_buffer(table["text"])
        self.words = split_words(data, offsets)
        owners = table["doc_id"].combine_chunks()
        self.ids = owners.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        usable = ~owners.is_null().to_numpy(zero_copy_only=False)
        self.window = words
        self.spans: Spans = spans_of(self.words.hashes, self.words.first, words, _SEED, usable)
        self.owners = self.ids[self.spans.documents]

    def held(self, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """By span: whether an earlier document has all of it, and whether to compare its windows."""
        held = np.frombuffer(answers.get(0, b""), _HELD)
        known, at = look_up(self.spans.keys, held["key"])
        if not len(held):
            return known, known
        earlier = known & (held["owner"][at] < self.owners)
        return earlier, known & ~earlier & held["contested"][at]

    def window_keys(self) -> np.ndarray:
        return runs_of(self.words.hashes, self.window)


def _first_owner(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key's index, smallest owner and count."""
    order, begins = groups(keys)
    if not len(keys):
        return order, owners, begins
    return order[begins], np.minimum.reduceat(owners[order], begins), np.diff(np.r_[begins, len(keys)])


def _judge_spans(records: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((records["owner"], records["key"], records["anchor"]))
    records, blocks = records[order], blocks[order]
    new_anchor = np.r_[True, records["anchor"][1:] != records["anchor"][:-1]]
    new_key = new_anchor | np.r_[True, records["key"][1:] != records["key"][:-1]]
    anchor, key = np.cumsum(new_anchor) - 1, np.cumsum(new_key) - 1
    contested = np.bincount(anchor, new_key)[anchor] > 1
    told = contested | (np.bincount(key, records["count"])[key] > 1)
    answers = np.empty(len(records), _HELD)
    answers["key"], answers["contested"] = records["key"], contested
    answers["owner"] = records["owner"][np.flatnonzero(new_key)][key]
    return answers[told], blocks[told]


def _judge_windows(records: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order, begins = groups(records["key"])
    records, blocks = records[order], blocks[order]
    size = np.diff(np.r_[begins, len(records)])
    answers = records.copy()
    answers["owner"] = np.repeat(np.minimum.reduceat(records["owner"], begins), size)
    told = answers["owner"] < records["owner"]
    return answers[told], blocks[told]


def remove_repeats(rows: DataFrame, words: int = 13) -> DataFrame:
    """``rows`` with ``n_words``, ``n_removed`` and ``kept``, the words left joined by blanks.

    A word goes if any run of ``words`` words around it also starts in a document with a
    smaller doc_id; runs are judged on the input. Words are split at ASCII white space.
    Null texts count as empty. A row without doc_id neither takes from others nor loses
    anything, and rows that share a doc_id don't take from each other. Other columns are
    kept; those named like the results are replaced.
    """
    blocks = Blocks(rows, ["doc_id", "text"])

    def find_spans(table: pa.Table, _: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        block = _Block(table, words)
        at, owners, counts = _first_owner(block.spans.keys, block.owners)
        records = np.empty(len(at), _SPAN)
        records["anchor"], records["key"] = block.spans.anchors[at], block.spans.keys[at]
        records["owner"], records["count"] = owners, counts
        return records["anchor"], records

    def find_windows(table: pa.Table, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        block = _Block(table, words)
        chosen = block.held(answers)[1]
        starts = block.spans.windows_of(chosen)
        at, owners, _ = _first_owner(block.window_keys()[starts], block.ids[block.words.document[starts]])
        records = np.empty(len(at), _WINDOW)
        records["key"], records["owner"] = block.window_keys()[starts][at], owners
        return records["key"], records

    def cut(table: pa.Table, answers: dict[int, bytes]) -> list[pa.Array]:
        block = _Block(table, words)
        earlier, compared = block.held(answers)
        starts = block.spans.windows_of(compared)
        owners = block.ids[block.words.document[starts]]
        keys = block.window_keys()[starts]
        least = owners.copy()  # the smallest owner here, then anywhere
        if len(keys):
            order, begins = groups(keys)
            least[order] = np.repeat(np.minimum.reduceat(owners[order], begins), np.diff(np.r_[begins, len(keys)]))
        told = np.frombuffer(answers.get(1, b""), _WINDOW)
        known, at = look_up(keys, told["key"])
        least[known] = np.minimum(least[known], told["owner"][at[known]])
        removed = np.concatenate([block.spans.windows_of(earlier), starts[least < owners]])
        total = len(block.words.hashes)
        change = np.zeros(total + 1, np.int64)
        np.add.at(change, removed, 1)
        np.add.at(change, removed + words, -1)
        keep = np.cumsum(change[:-1]) == 0
        first = block.words.first
        kept = []
        for text, begin, end in zip(table["text"], first[:-1].tolist(), first[1:].tolist()):
            own = (text.as_py() or "").encode().split()
            kept.append(b" ".join(own if keep[begin:end].all() else compress(own, keep[begin:end])))
        counts = np.r_[0, np.cumsum(~keep)]
        return [pa.array(np.diff(first)), pa.array(np.diff(counts[first])), pa.array(kept, pa.binary()).cast(pa.string())]

    spans = answer(blocks.send(find_spans, 0), _SPAN, _judge_spans)
    windows = answer(blocks.send(find_windows, 1, spans), _WINDOW, _judge_windows)
    return blocks.finish(cut, spans.unionByName(windows), "n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of the rest."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
