"""Columns computed in Python on Arrow batches, beside the ones a table already has."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def text_blocks(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most_bytes`` of text each; a longer text is a block of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    begin = 0
    while begin < len(ends):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield begin, end
        begin = end


def with_computed(rows: DataFrame, added: str, compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
                  at_once: int | None = None) -> DataFrame:
    """``rows`` plus the columns of the DDL string ``added``, replacing any of the same name.

    ``compute`` gets a batch that still holds every input column, of at most ``at_once`` rows.
    """
    new = T.StructType.fromDDL(added)
    replaced = {name.lower() for name in new.names}
    kept = [name for name in rows.columns if name.lower() not in replaced]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            step = at_once or max(whole.num_rows, 1)
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[name] for name in kept), *compute(batch)], [*kept, *new.names])

    fields = [rows.schema[name] for name in kept]
    return rows.mapInArrow(extend, T.StructType([*fields, *new.fields]))
