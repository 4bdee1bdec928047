"""Pack tokenised documents into training sequences of a fixed capacity.

Which lengths share a sequence is decided on the histogram of lengths, which has at
most one entry per length whatever the corpus holds: patterns of a few lengths that
fill a sequence exactly are enumerated, non-negative least squares says how often to
use each, the counts are rounded down, and what is left goes to the fullest open
sequence it fits. Documents then take the places reserved for their length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runwarden.llm.arrow import text_blocks
from runwarden.llm.storage import store
from runwarden.sources.tables import read_table

END_OF_DOCUMENT = 1
_LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß"
#: A word of letters that normalisation only lower-cases, and the ASCII punctuation after it.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
#: Bytes of text that are tokenised together.
_BLOCK_BYTES = 4 << 20
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids of text parts between blanks, as little-endian unsigned 32-bit bytes.

    The vocabulary ignores case and never joins a word with white space or punctuation, so
    a text's ids are its parts' ids in a row, and those of a part are those of the word and
    the punctuation after it.
    """

    limit = 400_000  # parts kept from one block of texts to the next

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        bytewise = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelt = {ord(letter): bytewise.pre_tokenize_str(letter)[0][0] for letter in _LETTERS}

    def __missing__(self, part: str) -> bytes:
        if not part.strip(_LETTERS):  # nothing to normalise or to split
            ids = [token.id for token in self.tokenizer.model.tokenize(part.translate(self.spelt))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        value = struct.pack(f"<{len(ids)}I", *ids)
        if len(part) <= 64:
            self[part] = value
        return value

    def of_part(self, part: str) -> bytes:
        plain = _PLAIN.fullmatch(part)
        if plain is None:
            return self[part]
        word, punctuation = plain.groups()
        return self[word.lower()] + self[punctuation] if punctuation else self[word.lower()]

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and where each text's begin; nulls have none."""
        if len(self) > self.limit:
            self.clear()
        parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = parts.flatten().dictionary_encode()
        distinct = [self.of_part(part) for part in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
        known = np.frombuffer(b"".join(distinct), "<u4")
        which = coded.indices.to_numpy()
        ends = np.r_[0, np.cumsum(sizes[which])]
        shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        ids = known[np.repeat(shift, sizes[which]) + np.arange(ends[-1])]
        return ids, ends[np.r_[0, np.cumsum(pc.list_value_length(parts).to_numpy())]]


def tokenised_pieces(documents: DataFrame, tokenizer_json: str, capacity: int) -> DataFrame:
    """One row per piece: a document's ids, ended by a marker, cut at multiples of ``capacity``."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(shared.value)  # its memory is free again when the task ends
        end_marker = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for begin, end in text_blocks(batch["text"], _BLOCK_BYTES):
                block = batch.slice(begin, end - begin)
                ids, bounds = words.of_texts(block["text"])
                for doc_id, first, last in zip(block["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = ids[first:last].tobytes() + end_marker
                    for piece, at in enumerate(range(0, len(own), 4 * capacity)):
                        cut_out = own[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(cut_out) // 4, zlib.crc32(cut_out)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([
                pa.array(column, kind) for column, kind in zip(
                    columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, _PIECES)


def exact_patterns(lengths: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Multisets of up to four present lengths that fill a sequence exactly, a few per length."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    found: set[tuple[int, ...]] = set()
    for longest in lengths[::-1].tolist():
        rest = capacity - longest
        if rest == 0:
            found.add((longest,))
            continue
        if present[rest]:
            found.add(tuple(sorted((longest, rest))))
        for parts in (2, 3):  # spread the rest over two or three documents of similar length
            share = rest // parts
            near = np.flatnonzero(present[max(1, share - 40) : share + 41]) + max(1, share - 40)
            for other in near[:: max(1, len(near) // 4)].tolist():
                last = rest - other * (parts - 1)
                if 0 < last <= capacity and present[last]:
                    found.add(tuple(sorted((longest, last, *[other] * (parts - 1)))))
    return sorted(found)


def least_squares(patterns: list[tuple[int, ...]], histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative repeat counts whose patterns come closest to the histogram."""
    rows = np.concatenate([np.asarray(p) for p in patterns])
    columns = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    target = histogram.astype(float)
    repeats = np.ones(len(patterns))
    wanted = np.bincount(columns, target[rows], len(patterns))
    for _ in range(rounds):  # multiplicative updates keep every count non-negative
        made = np.bincount(rows, repeats[columns], len(histogram))
        repeats *= wanted / np.maximum(np.bincount(columns, made[rows], len(patterns)), 1e-12)
    return repeats


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """(how many sequences, lengths in each), using up the histogram (count by length)."""
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[int, list[int]]] = []
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    if patterns:
        repeats = least_squares(patterns, left)
        for index in np.argsort(-repeats, kind="stable"):
            lengths, needs = np.unique(patterns[index], return_counts=True)
            times = int(min(np.floor(repeats[index] + 1e-9), (left[lengths] // needs).min()))
            if times > 0:
                left[lengths] -= times * needs
                plan.append((times, list(patterns[index])))
    # Best fit for the residual, longest first, all documents of a length at once.
    spaces: list[int] = []
    by_space: dict[int, list[tuple[int, list[int]]]] = {}

    def put(times: int, lengths: list[int]) -> None:
        space = capacity - sum(lengths)
        if space not in by_space:
            by_space[space] = []
            insort(spaces, space)
        by_space[space].append((times, lengths))

    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                each = min(capacity // length, count)
                put(count // each, [length] * each)
                count -= count // each * each
                continue
            group = by_space[spaces[at]]
            times, lengths = group.pop()
            if not group:
                del by_space[spaces.pop(at)]
            used = min(times, count)
            if times > used:
                put(times - used, lengths)
            put(used, [*lengths, length])
            count -= used
    return plan + [entry for group in by_space.values() for entry in group]


def reserved_places(plan: list[tuple[int, list[int]]]) -> tuple[np.ndarray, ...]:
    """Places by length: from which rank on, in which sequence and at which offset there."""
    places, used, sequence = [], {}, 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            places.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    return tuple(table.T)


def pack(documents: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Give every piece of every document its place in a sequence of ``capacity`` tokens.

    ``tokenizer`` is the path of a vocabulary file that ignores case and whose tokens
    span neither white space nor the end of a word. Only documents longer than a sequence are cut. A null text counts as
    empty, which still has its end marker; rows that repeat are packed each on
    their own; a null doc_id is kept. Columns besides doc_id and text are ignored.
    """
    pieces = store(
        tokenised_pieces(documents, Path(tokenizer).read_text(encoding="utf-8"), capacity), "token-pieces")
    # At most one row per length reaches the driver, however large the corpus is.
    histogram = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    lengths, ranks, sequences, offsets = reserved_places(plan_sequences(histogram, capacity))

    # Pieces are numbered within their length, in hashed portions as one length may be very common.
    portions = max(1, int(histogram.sum()) // 20_000)
    dealt = pieces.withColumn("_portion", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(portions)))
    before = Window.partitionBy("length").orderBy("_portion").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("length", "_portion").agg(F.count("*").alias("_rows")).select(
        "length", "_portion", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_portion").orderBy("doc_id", "piece", "start")
    ranked = dealt.withColumn("_number", F.row_number().over(within)).join(counts, ["length", "_portion"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32",
                           (F.col("_before") + F.col("_number") - 1).alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = lengths * (1 << 48) + ranks
        for batch in batches:
            length, rank = (batch[name].to_numpy() for name in ("length", "_rank"))
            at = np.searchsorted(keys, length * (1 << 48) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"{_PIECES}, sequence_id long, offset long")


def default_tokenizer() -> str:
    """The vocabulary file used unless told otherwise, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole corpus in as few 4096-token training sequences as the packer manages."""
    return pack(read_table(spark, root, "documents"), default_tokenizer())
