"""Find benchmark items that leaked into documents, copied with or without small edits.

Comparing an item with every stretch of every document by edit distance would take far too
long. So a random walk reads the item, and the same walk reads the text from each word on:
at every step a letter is noted, and a coin that depends on the step and the letter decides
whether to move on. After an edit two walks soon fall into step again, so texts within few
edits note mostly the same letters at the same steps (the CGK embedding, which turns edit
distance into Hamming distance). Samples of those notes are looked up among the items', and
what agrees in any sample is measured exactly by edit distance.

Edits disturb a walk in stretches. Each sample is therefore drawn from steps close
together, which are undisturbed together far more often than steps drawn from anywhere.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runwarden.llm.arrow import with_computed
from runwarden.sources.tables import read_table

#: Edits a leak may have, as a share of the item's length.
MAX_EDITS = 0.1
ITEMS_PER_BLOCK = 20_000
#: Words an item needs: shorter ones stand in many texts by chance.
FEWEST_WORDS = 3
#: Steps that one sample spans, about two for each letter. Shorter items count only if copied exactly.
SPAN = 24
#: An item is walked through from every so many words on.
WORDS_BETWEEN_WALKS = 8
_STARTS_AT_ONCE = 1 << 14
_LETTER_BITS = 5
_FILTER_BITS = 20
_PIECE = 4
_WORD = re.compile(r"\w+")
_LEAKS = "leaks array<struct<item_id: bigint, edits: int, first_word: int>>"


def plain(text: str | None) -> str:
    """The words of a text in lower case, one blank apart."""
    return " ".join(_WORD.findall((text or "").lower()))


def edits_within(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (Myers' bit-parallel search)."""
    masks: defaultdict[str, int] = defaultdict(int)
    for place, letter in enumerate(item):
        masks[letter] |= 1 << place
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for letter in text:
        match = masks.get(letter, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        higher, lower = down | ~(diagonal | up) & full, up & diagonal
        score += bool(higher & top) - bool(lower & top)
        higher, lower = higher << 1 & full, lower << 1 & full
        up, down = lower | ~(diagonal | higher) & full, higher & diagonal
        best = min(best, score)
    return best


@dataclass
class Samples:
    """One sample of each walk: the letters it read since the sample's first step, hashed."""

    step: int
    entries: np.ndarray  # where each walk stood at the sample's first step
    places: np.ndarray  # where it stands now
    keys: np.ndarray


class Items:
    """Benchmark items prepared for comparison with any number of documents."""

    def __init__(self, ids: list[int], texts: list[str], seed: int = 11) -> None:
        self.ids, self.texts = ids, texts
        self.coded = [text.encode() for text in texts]
        lengths = np.array([len(text) for text in self.coded], np.int64)
        self.allowed = [int(MAX_EDITS * len(text)) if size >= SPAN else 0 for text, size in zip(texts, lengths.tolist())]
        self.pieces = [[text[at : at + _PIECE] for at in range(0, len(text) - _PIECE + 1, _PIECE)] for text in texts]
        spans = -(-3 * int(lengths.max(initial=0)) // SPAN)
        self.steps = {int(size) // 2 * 2 for size in lengths if size < SPAN} | {(span + 1) * SPAN for span in range(spans)}
        self.turns = self._coins(spans * SPAN // 2, np.random.default_rng(seed))
        self.index: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self._fill(lengths)

    @staticmethod
    def _coins(turns: int, random: np.random.Generator) -> np.ndarray:
        """What two steps at a time do, for each turn and pair of letters a walk may stand before.

        The lower half of a number says how far the walk moves, the upper half is a hash of
        the letters it reads.
        """
        letters = 1 << _LETTER_BITS
        moves = random.integers(0, 2, (turns, 2, letters))
        noted = random.integers(0, 1 << 31, (turns, 2, letters)) << 32
        first, second = (moves + noted)[:, 0, :, None], (moves + noted)[:, 1]
        moved = moves[:, 0, :, None] == 1
        return (first + np.where(moved, second[:, None, :], second[:, :, None])).reshape(turns, letters * letters)

    def _fill(self, lengths: np.ndarray) -> None:
        """Index the samples of the items' own walks, as far as these stay within their item.

        Longer items are read from later words on too, or edits massed at the start could
        keep the only walk out of step up to the end.
        """
        data = np.frombuffer(b" ".join([*self.coded, b""]), np.uint8)
        ends = np.cumsum(lengths + 1) - 1
        words = np.append(0, np.flatnonzero(data[:-1] == 32) + 1) if len(data) else lengths
        owners = np.searchsorted(ends, words)
        nth = np.arange(len(words)) - np.searchsorted(owners, owners)
        read = (nth == 0) | (nth % WORDS_BETWEEN_WALKS == 0) & (lengths[owners] >= SPAN)
        words, owners = words[read], owners[read]
        for sample in self._walk(data, words, merge=False):
            whole = sample.places <= ends[owners]  # a blank follows every word of a document too
            sizes = lengths[owners]
            whole &= (sizes // 2 * 2 == sample.step) if sample.step < SPAN else (sizes >= SPAN)
            offsets = sample.entries - (ends - lengths)[owners]
            rows = np.unique(np.stack([sample.keys, owners, offsets], 1)[whole], axis=0)
            if len(rows):
                self.index[sample.step] = rows[:, 0].copy(), rows[:, 1:].copy()
                self.filter[rows[:, 0] & (1 << _FILTER_BITS) - 1] = True
        self.steps = set(self.index)
        self.turns = self.turns[: -(-max(self.steps, default=0) // SPAN) * SPAN // 2]

    def _walk(self, data: np.ndarray, starts: np.ndarray, merge: bool = True) -> Iterator[Samples]:
        """Samples of the walks that start at ``starts``, in ascending order.

        Walks that have met stay together, so ``merge`` goes on with one of them.
        """
        if not len(starts):
            return
        origin, places = starts[0], starts - starts[0]
        letters = data[origin : starts[-1] + 2 * len(self.turns) + 2].astype(np.int64) & (1 << _LETTER_BITS) - 1
        pairs = letters << _LETTER_BITS
        pairs[:-1] |= letters[1:]
        for turn, coins in enumerate(self.turns):
            if 2 * turn % SPAN == 0:
                if merge:
                    places = places[np.append(True, places[1:] != places[:-1])]
                entries, walks = places, places.copy()
            walks += coins.take(pairs.take(places, mode="clip"), mode="clip")
            places = walks & 0xFFFFFFFF
            if 2 * turn + 2 in self.steps:
                yield Samples(2 * turn + 2, entries + origin, places + origin, walks >> 32)

    def candidates(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distinct rows (item, place of its first letter) that agree in any sample."""
        found = [np.zeros((0, 2), np.int64)]
        for at in range(0, len(starts), _STARTS_AT_ONCE):
            for sample in self._walk(data, starts[at : at + _STARTS_AT_ONCE]):
                likely = np.flatnonzero(self.filter.take(sample.keys & (1 << _FILTER_BITS) - 1))
                keys, owners = self.index[sample.step]
                low = np.searchsorted(keys, sample.keys[likely])
                count = np.searchsorted(keys, sample.keys[likely], side="right") - low
                place = np.repeat(sample.entries[likely], count)
                nth = np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count)
                number, offset = owners[np.repeat(low, count) + nth].T
                found.append(np.stack([number, place - offset], 1))
        return np.unique(np.concatenate(found), axis=0)

    def edits(self, number: int, window: str) -> int | None:
        """Fewest edits between an item and a part of ``window``; None if more than allowed."""
        text, pieces, allowed = self.texts[number], self.pieces[number], self.allowed[number]
        if sum(piece in window for piece in pieces) < len(pieces) - allowed:
            return None  # an edit changes one piece at most
        edits = edits_within(text, window)
        return edits if edits <= allowed else None

    def leaks(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text, the items found in it, with their edits and first word."""
        found: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        coded = [plain(text).encode() for text in texts]
        joined = b" ".join([b"", *coded, b""])
        data = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([len(text) + 1 for text in coded])
        starts = np.flatnonzero((data[:-1] == 32) & (data[1:] != 32)) + 1
        measured: dict[tuple[int, bytes], int | None] = {}
        for number, start in self.candidates(data, starts).tolist() if self.texts else []:
            document = min(int(np.searchsorted(ends, start, side="right")), len(texts) - 1)
            begin, end = int(ends[document]) - len(coded[document]), int(ends[document])
            item, spare = self.coded[number], self.allowed[number]
            if begin <= start and joined[start - 1 : start + len(item) + 1] == b" " + item + b" " and start + len(item) <= end:
                edits = 0
            elif not spare or found[document].get(number, (1, 0))[0] == 0:
                continue
            else:
                window = joined[max(begin, start - spare) : min(end, start + len(item) + spare)]
                if (number, window) not in measured:
                    measured[number, window] = self.edits(number, window.decode(errors="ignore"))
                edits = measured[number, window]
            if edits is not None:
                leak = edits, joined.count(b" ", begin, max(begin, start))
                found[document][number] = min(found[document].get(number, leak), leak)
        return [[{"item_id": self.ids[number], "edits": edits, "first_word": word}
                 for number, (edits, word) in sorted(own.items())] for own in found]


def with_leaks(rows: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``rows`` with ``leaks``: the benchmark items in each text, with edits and first word.

    Case and punctuation don't count and whole texts are searched. Items whose text is
    null or has fewer than three words are too common to tell a leak by and match
    nothing. A null text has no leaks; an input column leaks is replaced. The benchmark
    is handed to the tasks in blocks of at most ITEMS_PER_BLOCK items.
    """
    usable = benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text").distinct()
    blocks = max(1, -(-usable.count() // ITEMS_PER_BLOCK))
    kind = T.StructType.fromDDL(_LEAKS)["leaks"].dataType
    result = rows.drop("leaks")
    for block in range(blocks):
        own = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        texts = {(row["item_id"], plain(row["text"])) for row in own}
        chosen = sorted(pair for pair in texts if pair[1].count(" ") >= FEWEST_WORDS - 1)
        items = rows.sparkSession.sparkContext.broadcast(
            Items([item_id for item_id, _ in chosen], [text for _, text in chosen]))

        def search(batch: pa.RecordBatch, items=items) -> list[pa.Array]:
            from pyspark.sql.pandas.types import to_arrow_type

            return [pa.array(items.value.leaks(batch["text"].to_pylist()), to_arrow_type(kind))]

        result = with_computed(result, _LEAKS.replace("leaks", f"_leaks_{block}", 1), search)
    names = [f"_leaks_{block}" for block in range(blocks)]
    return result.withColumn("leaks", F.concat(*names)).drop(*names)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item found in a document, with the number of edits."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return with_leaks(documents, read_table(spark, root, "benchmark")).select(
        "doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
