"""A projection the optimizer does not push filters through.

Catalyst pushes a filter below a projection by substituting each column it
references with that column's full expression. Over a chain of derived
columns that reference each other several times (artifact validation is one),
the substituted predicate grows with every level and can exceed the JVM's
64 KB method limit in generated code. A projection holding a non-deterministic
column is never crossed by pushdown, so later filters run on the computed
columns instead. The extra column costs one integer per row and is dropped
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BARRIER_COLUMN = "_barrier"


def optimizer_barrier(df: DataFrame) -> DataFrame:
    """``df`` with a marker column that keeps filters above this projection."""
    return df.withColumn(BARRIER_COLUMN, F.spark_partition_id())
