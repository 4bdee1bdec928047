"""Find stretches of words that repeat themselves, as looping text does.

A stretch with period q matches itself q words further on, and the match ends where the
period does on either side. So its start and the place q words later are a maximal pair:
two places followed by the same words, for longer than any other pair at these places
would be, and with different words before them. All such pairs are met by going up the
tree of LCP intervals, whose nodes hold the places that share their next words, each with
the class of the word to its left. A pair no further apart than its match is long is a run.
"""

from __future__ import annotations

from bisect import bisect, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from runwarden.llm.arrow import text_blocks, with_computed

_BLOCK_BYTES = 4 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _told_apart(ranks: np.ndarray, alike: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Rank suffixes whose ranks tie by further ``keys``; returns those that still tie."""
    order = np.argsort(ranks[alike] * (keys.max(initial=0) + 1) + keys)
    alike, keys = alike[order], keys[order]
    old = ranks[alike]
    group = np.r_[True, old[1:] != old[:-1]][: len(old)]
    new = group | np.r_[True, keys[1:] != keys[:-1]][: len(old)]
    at = np.arange(len(old))
    head = np.maximum.accumulate(np.where(new, at, 0))
    ranks[alike] = old + head - np.maximum.accumulate(np.where(group, at, 0))
    return alike[np.bincount(head, minlength=len(old))[head] > 1]


def repeated_suffixes(words: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in suffix order, and how many words each shares with the one before.

    ``first`` has each document's first word and a closing entry; nothing is shared between
    documents. Places that share too few words for ``least`` with any other are left out.
    """
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    ends = first[1:][document]
    ranks = np.zeros(len(words), np.int64)
    alike = _told_apart(ranks, np.arange(len(words)), document * (words.max(initial=0) + 1) + words)
    levels, candidates = [ranks.astype(np.int32)], alike
    while len(alike):  # by the first 2, 4, 8, ... words
        reach = 1 << (len(levels) - 1)
        further = alike + reach
        following = np.where(further < ends[alike], ranks[np.minimum(further, len(words) - 1)] + 1, 0)
        alike = _told_apart(ranks, alike, following)
        levels.append(ranks.astype(np.int32))
        if 2 * reach <= least:
            candidates = alike
    places = candidates[np.argsort(ranks[candidates])]
    one, other = places[:-1], places[1:]
    shared = np.zeros(len(one), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        a, b = one + shared, other + shared
        inside = (document[one] == document[other]) & (np.maximum(a, b) < ends[one])
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        shared += (inside & (levels[power][a] == levels[power][b])).astype(np.int64) << power
    return places, np.r_[0, shared][: len(places)]


def _joined(one: list[int], other: list[int], shared: int, before: np.ndarray, shortest: int,
            found: dict[tuple[int, int], int]) -> list[int]:
    """The places of two children of an interval whose places share ``shared`` words.

    Of the places in the other child only the nearest can be one period away: another in
    between would mean a shorter period.
    """
    if len(one) < len(other):
        one, other = other, one
    for place in other:
        at = bisect(one, place)
        for near in one[max(at - 1, 0) : at + 1]:
            start, period = min(near, place), abs(near - place)
            if period <= shared and shared + period >= shortest and before[near] != before[place]:
                stretch = start, start + shared + period
                found[stretch] = min(found.get(stretch, period), period)
    for place in other:
        insort(one, place)
    return one


def periodic_runs(words: np.ndarray, first: np.ndarray, shortest: int) -> np.ndarray:
    """(start, end, period) of all runs, in order; places count from the block's first word."""
    least = -(-shortest // 2)
    places, shared = repeated_suffixes(words, first, least)
    before = np.r_[-1, words[:-1]][: len(words)]
    before[first[:-1][first[:-1] < first[1:]]] = -1
    found: dict[tuple[int, int], int] = {}
    path: list[tuple[int, list[int]]] = []  # open intervals, with the words shared with the one below
    for place, depth in zip([*places.tolist(), -1], [*shared.tolist(), 0]):
        while len(path) > 1 and path[-1][0] >= depth:
            joint, own = path.pop()
            below, rest = path.pop()
            path.append((below, _joined(rest, own, joint, before, shortest, found)))
        if depth < least:
            path.clear()
        path.append((depth, [place]))
    runs = np.array([(start, end, period) for (start, end), period in found.items()], np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: pa.Array, shortest: int) -> tuple[pa.Array, pa.Array]:
    """By text: its runs, and its words without those that only repeat."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = parts.flatten()
    real = pc.not_equal(flat, "")
    ends = np.r_[0, np.cumsum(pc.list_value_length(parts).to_numpy())]
    first = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))][ends]
    flat = flat.filter(real)
    runs = periodic_runs(flat.dictionary_encode().indices.to_numpy().astype(np.int64), first, shortest)
    start, end, period = runs.T
    document = np.searchsorted(first, start, side="right") - 1
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change[:-1]) == 0
    bounds = pa.array(np.r_[0, np.cumsum(kept)][first], pa.int32())
    collapsed = pc.binary_join(pa.ListArray.from_arrays(bounds, flat.filter(pa.array(kept))), " ")
    rows = pa.StructArray.from_arrays([pa.array(start - first[document]), pa.array(end - start), pa.array(period)],
                                      fields=list(_RUN))
    own = pa.array(np.searchsorted(document, np.arange(len(texts) + 1)), pa.int32())
    return pa.ListArray.from_arrays(own, rows), collapsed


def with_runs(rows: DataFrame, shortest: int = 12) -> DataFrame:
    """``rows`` with ``runs`` and ``collapsed``, the text without what only repeats.

    A run is a stretch of at least ``shortest`` words that holds its smallest period twice
    or more and can't be extended; words are separated by ASCII white space and compared
    as they are. ``runs`` gives start (a word number), length and period of each, by start
    and period. ``collapsed`` keeps the first period of every run, with single blanks
    between words. Whole texts are searched, each on its own. A null or empty text has no runs and
    collapses to an empty one. Other columns are kept; those named like the results are
    replaced.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [_searched(batch["text"].slice(begin, end - begin), shortest)
                 for begin, end in text_blocks(batch["text"], _BLOCK_BYTES)]
        if not found:
            return [pa.array([], pa.list_(_RUN)), pa.array([], pa.string())]
        return [pa.concat_arrays(list(column)) for column in zip(*found)]

    return with_computed(rows, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", compute)
