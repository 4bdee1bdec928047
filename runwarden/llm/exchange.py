"""Compare what documents hold across a corpus by exchanging packed hashes.

Documents are dealt into blocks of a few megabytes. A block's task sends records, one
per distinct content, to the place that the content's hash names; there all blocks'
records of it meet and an answer goes back to each. A content that fills a third of the
corpus so costs one record per block, and text itself moves only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 4_000_000
_MAIL = pa.schema([("_place", pa.int64()), ("_block", pa.int64()), ("_topic", pa.int32()), ("_records", pa.binary())])
_MAIL_DDL = "_place long, _block long, _topic int, _records binary"


class Blocks:
    """Documents in blocks, with the steps that send, answer and finish."""

    def __init__(self, rows: DataFrame, keys: list[str], text: str = "text", size: int = BLOCK_BYTES):
        total = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
        self.count = int(total) // size + 1
        self.columns = rows.columns
        # Columns that only pass through travel in one struct, whatever their names are.
        self.used = sorted({*keys, text})
        self.others = [name for name in rows.columns if name not in self.used]
        packed = [F.struct(*self.others).alias("_others")] if self.others else []
        self.rows = rows.select(
            F.pmod(F.xxhash64(*keys), F.lit(self.count)).alias("_block"), *self.used, *packed).repartition("_block")

    def send(self, find: Callable[[pa.Table, dict[int, np.ndarray]], tuple[np.ndarray, np.ndarray]], topic: int,
             answers: DataFrame | None = None) -> DataFrame:
        """Records that ``find`` makes of each block, sent to the place its hashes name."""
        places = self.count

        def mail(table: pa.Table, found: dict[int, np.ndarray]) -> pa.Table:
            hashes, records = find(table, found)
            place = (hashes % np.uint64(places)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            place, records = place[order], records[order]
            starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else np.zeros(0, np.int64)
            ends = np.r_[starts[1:], len(place)] if len(starts) else starts
            block = table["_block"][0].as_py()
            return pa.table([place[starts], np.full(len(starts), block), np.full(len(starts), topic, np.int32),
                             [records[a:b].tobytes() for a, b in zip(starts, ends)]], schema=_MAIL)

        if answers is None:
            return self.rows.groupBy("_block").applyInArrow(lambda table: mail(table, {}), _MAIL_DDL)
        return self.rows.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(
            lambda table, replies: mail(table, unpack(replies)) if table.num_rows else _MAIL.empty_table(), _MAIL_DDL)

    def finish(self, complete: Callable[[pa.Table, dict[int, np.ndarray]], list[pa.Array]], answers: DataFrame,
               added: str) -> DataFrame:
        """The documents with the columns of ``added``, which replace any of the same name."""
        new = T.StructType.fromDDL(added)
        passed = [name for name in self.rows.columns if name != "_block"]
        own = [f"_{name}" for name in new.names]
        schema = T.StructType([*(self.rows.schema[name] for name in passed),
                               *(T.StructField(name, field.dataType) for name, field in zip(own, new.fields))])

        def run(table: pa.Table, replies: pa.Table) -> pa.Table:
            return pa.table([*(table[name] for name in passed), *complete(table, unpack(replies))], [*passed, *own])

        done = self.rows.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(run, schema)
        kept = [F.col("_others")[name].alias(name) if name in self.others else F.col(name)
                for name in self.columns if name not in new.names]
        return done.select(*kept, *[F.col(f"_{name}").alias(name) for name in new.names])


def answer(mail: DataFrame, kind: np.dtype, reply: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """What each place answers: ``reply`` gets the records and their blocks, and returns the same."""
    def judge(table: pa.Table) -> pa.Table:
        packed = table["_records"].to_pylist()
        records = np.frombuffer(b"".join(packed), kind)
        blocks = np.repeat(table["_block"].to_numpy(), [len(own) // kind.itemsize for own in packed])
        answers, to = reply(records, blocks)
        order = np.argsort(to, kind="stable")
        answers, to = answers[order], to[order]
        starts = np.flatnonzero(np.r_[True, to[1:] != to[:-1]]) if len(to) else np.zeros(0, np.int64)
        ends = np.r_[starts[1:], len(to)] if len(starts) else starts
        size = len(starts)
        return pa.table([np.zeros(size, np.int64), to[starts], np.full(size, table["_topic"][0].as_py(), np.int32),
                         [answers[a:b].tobytes() for a, b in zip(starts, ends)]], schema=_MAIL)

    return mail.groupBy("_place").applyInArrow(judge, _MAIL_DDL)


def unpack(replies: pa.Table) -> dict[int, bytes]:
    """A block's answers by topic, each as one run of packed records."""
    found: dict[int, list[bytes]] = {}
    for topic, records in zip(replies["_topic"].to_pylist(), replies["_records"].to_pylist()):
        found.setdefault(topic, []).append(records)
    return {topic: b"".join(parts) for topic, parts in found.items()}


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each group begins in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(keys)])


def look_up(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it is in ``known``, and at which index."""
    if not len(known):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    order = np.argsort(known, kind="stable")
    at = order[np.minimum(np.searchsorted(known, keys, sorter=order), len(known) - 1)]
    return known[at] == keys, at
