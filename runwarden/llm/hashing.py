"""Vectorised hashes of words, word runs and byte strings over a block of documents.

The documents of a block are laid end to end in one NumPy buffer, so every step
below is a handful of array operations however many documents there are. All hashes
are 64-bit and depend on content alone: equal strings get equal hashes on every
executor, which is what lets tasks compare text by exchanging hashes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from runwarden.llm.reuse import kept_for

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
#: From this many bytes on, some pairs of words have equal sums in every odd base.
_LONG_WORD = 512
_BYTE_CODES = np.random.default_rng(20_250_101).integers(1, 2**63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of an ordered pair of hashes."""
    return mix(first * np.uint64(0xD6E8FEB86659FD93) + second + np.uint64(0x632BE59BD9B4E019))


@dataclass
class Words:
    """Every word of a block: its hash, byte range and document."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each document's first word, with one closing entry

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def _powers(name: str, base: int, length: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, kept between blocks and grown when a longer one comes."""
    tables = kept_for("hash sums")
    if len(tables.get(name, ())) < length:
        table = np.full((length >> 19) + 1 << 19, np.uint64(base))
        table[0] = 1
        tables[name] = np.multiply.accumulate(table, out=table)
    return tables[name][:length]


def slices(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice of ``codes``, from prefix sums of a polynomial in an odd base.

    An odd base has an inverse modulo 2**64, so a slice's sum can be moved back to
    position 0 and depends on the slice alone.
    """
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers("up", int(_BASE), len(codes)), out=sums[1:])
    back = _powers("down", pow(int(_BASE), -1, 2**64), len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words are maximal runs without ASCII white space; ``lower`` folds A-Z first."""
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = ~_is_space(data)
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]  # documents touch: words end there
    begins[edges] = inside[edges]
    later = edges[edges > 0] - 1
    stops[later] = inside[later]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = slices(_BYTE_CODES[data], starts, ends)
    for word in np.flatnonzero(ends - starts >= _LONG_WORD):
        digest = hashlib.blake2b(data[starts[word] : ends[word]], digest_size=8).digest()
        hashes[word] = int.from_bytes(digest, "little")
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def runs_of(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbours, by start; shorter than the input by length - 1."""
    count = len(codes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers("up", int(_BASE), len(codes)), out=sums[1:])
    back = _powers("down", pow(int(_BASE), -1, 2**64), count)
    return mix((sums[length:] - sums[:count]) * back + np.uint64(length))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit number for each byte, to build ``slices`` hashes from."""
    return _BYTE_CODES[data]


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours; shorter than the input by width - 1."""
    if len(values) < width:
        return values[:0]
    reach, result = 1, values
    while reach * 2 <= width:
        result = np.minimum(result[:-reach], result[reach:])
        reach *= 2
    return np.minimum(result[: len(values) - width + 1], result[width - reach :]) if reach < width else result


def inside_documents(first: np.ndarray, length: int) -> np.ndarray:
    """Which runs of ``length`` items, by start, stay within one document.

    ``first`` has the index of each document's first item and one closing entry.
    """
    ends = np.repeat(first[1:], np.diff(first))
    return (np.arange(len(ends)) + length <= ends)[: max(len(ends) - length + 1, 0)]
