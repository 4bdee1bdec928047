"""Pick one row per group by an explicit total order, as an aggregate.

``first_by`` keeps the row that sorts first under an ordering that may mix
ascending and descending keys with nulls first or last. It is written as
``min`` over a struct whose fields encode that order, so Spark aggregates it
partially on the map side: a group holding a third of all rows is reduced
before the shuffle instead of being sorted in one task, as a window would be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def asc(name: str, nulls: str = "first") -> tuple[str, str, str]:
    return (name, "asc", nulls)


def desc(name: str, nulls: str = "last") -> tuple[str, str, str]:
    return (name, "desc", nulls)


def _descending(column: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(column.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(column)
    if isinstance(dtype, T.BooleanType):
        return ~column
    if isinstance(dtype, T.NumericType):
        return -column
    raise TypeError(f"descending order is not supported for {dtype.simpleString()}")


def sort_struct(df: DataFrame, order: Sequence[tuple[str, str, str]]) -> list[Column]:
    """Struct fields whose ascending comparison equals ``order``."""
    fields = []
    for i, (name, direction, nulls) in enumerate(order):
        column = F.col(name)
        dtype = df.schema[name].dataType
        value = column if direction == "asc" else _descending(column, dtype)
        # false sorts before true: nulls first puts "not null" after null.
        null_flag = column.isNotNull() if nulls == "first" else column.isNull()
        fields.append(null_flag.alias(f"_n{i}"))
        fields.append(value.alias(f"_v{i}"))
    return fields


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str, str]],
             columns: Sequence[str], where: Column | None = None) -> DataFrame:
    """One row per ``keys`` group: ``columns`` of the row first in ``order``.

    Rows failing ``where`` are ignored; groups with no such row give no row.
    Put enough keys in ``order`` to make it total, or ties pick arbitrarily.
    """
    payload = F.struct(*sort_struct(df, order), F.struct(*[F.col(c) for c in columns]).alias("row"))
    if where is not None:
        payload = F.when(where, payload)
    picked = df.groupBy(*keys).agg(F.min(payload).alias("_first"))
    picked = picked.filter(F.col("_first").isNotNull())
    return picked.select(*keys, *[F.col("_first.row")[c].alias(c) for c in columns])


def first_by_column(df: DataFrame, order: Sequence[tuple[str, str, str]],
                    columns: Sequence[str], where: Column | None = None) -> Column:
    """The aggregate behind ``first_by``, for use inside a larger ``agg``.

    Returns a struct column holding ``columns`` of the first row; null when no
    row of the group passes ``where``.
    """
    payload = F.struct(*sort_struct(df, order), F.struct(*[F.col(c) for c in columns]).alias("row"))
    if where is not None:
        payload = F.when(where, payload)
    return F.min(payload)["row"]
