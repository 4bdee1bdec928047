"""Data tests: each returns the violating rows, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwarden.operators.models import station_expectation


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """(model, column_name, failures): null rows per column, in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, failures)") \
        .select(F.lit(model).alias("model"), "column_name", "failures")


def unique(df: DataFrame, *columns: str) -> DataFrame:
    """(value, occurrences) for every combination without nulls that occurs more than once.

    Several columns are joined by a vertical bar in ``value``.
    """
    named = reduce(and_, [F.col(name).isNotNull() for name in columns])
    counted = df.filter(named).groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.filter(F.col("occurrences") > 1).select(
        F.concat_ws("|", *[F.col(name).cast("string") for name in columns]).alias("value"), "occurrences")


def daily_observation_rules() -> Column:
    """True for a daily observation row breaking any of the sixteen rules."""
    c = F.col
    required = ["station_id", "station_name", "observation_date", "min_temp_c", "max_temp_c",
                "mean_temp_c", "temperature_range_c", "precipitation_mm", "is_wet_day"]
    rule = F.lit(False)
    for name in required:
        rule = rule | c(name).isNull()
    rule = (rule
            | (c("min_temp_c") > c("mean_temp_c"))
            | (c("mean_temp_c") > c("max_temp_c"))
            | (F.abs(c("mean_temp_c") - (c("min_temp_c") + c("max_temp_c")) / 2.0) > 0.01)
            | (c("temperature_range_c") < 0)
            | (F.abs(c("temperature_range_c") - (c("max_temp_c") - c("min_temp_c"))) > 0.01)
            | (c("precipitation_mm") < 0)
            | (c("is_wet_day") != (c("precipitation_mm") > 0)))
    return rule


def row_violations(df: DataFrame, rule: Column) -> DataFrame:
    """Rows for which ``rule`` is true; each row at most once per occurrence."""
    return df.filter(rule)


def reconcile(actual: DataFrame, expected: DataFrame, keys: Sequence[str], exact: Sequence[str] = (),
              tolerances: dict[str, float] | None = None, rules: Column | None = None) -> DataFrame:
    """Keys of ``actual`` rows that differ from ``expected``, and of rows found on one side only.

    Rows match on equal non-null keys. Columns in ``exact`` must be equal and those in
    ``tolerances`` within their tolerance; ``rules`` is true for a row that is wrong by
    itself and may read the columns of either side as ``actual.x`` and ``expected.x``. One
    row comes out per failing pair.
    """
    sides = [side.select(F.struct(*side.columns).alias(name)) for side, name in
             ((actual, "actual"), (expected, "expected"))]
    same = [F.col(f"actual.{key}") == F.col(f"expected.{key}") for key in keys]
    pairs = sides[0].join(sides[1], reduce(and_, same), "full_outer")
    apart = [F.col(f"actual.{name}") != F.col(f"expected.{name}") for name in exact]
    apart += [F.abs(F.col(f"actual.{name}") - F.col(f"expected.{name}")) > tolerance
              for name, tolerance in (tolerances or {}).items()]
    failures = [F.col("actual").isNull(), F.col("expected").isNull(), *apart]
    if rules is not None:
        failures.append(rules)
    return pairs.filter(reduce(or_, [F.coalesce(failed, F.lit(False)) for failed in failures])).select(
        *[F.coalesce(f"actual.{key}", f"expected.{key}").alias(key) for key in keys])


def station_summary_mismatches(summary: DataFrame, observations: DataFrame) -> DataFrame:
    """Station ids whose summary row disagrees with a recomputation from observations."""
    def between(low: str, value: str, high: str) -> Column:
        return ~F.col(f"actual.{value}").between(F.col(f"actual.{low}"), F.col(f"actual.{high}"))

    own = F.col("actual")
    incomplete = reduce(or_, [own[name].isNull() for name in summary.columns])
    impossible = (
        (F.col("expected.station_names") != 1) | (own["observation_days"] < 1) | (own["wet_days"] < 0)
        | (own["total_precipitation_mm"] < 0) | (own["wet_days"] > own["observation_days"])
        | between("first_observation_date", "last_observation_date", "last_observation_date")
        | between("period_min_temp_c", "average_mean_temp_c", "period_max_temp_c"))
    measured = ["average_mean_temp_c", "period_min_temp_c", "period_max_temp_c", "total_precipitation_mm"]
    counted = [name for name in summary.columns if name not in ("station_id", "station_name", *measured)]
    return reconcile(summary, station_expectation(observations), ["station_id"], counted,
                     dict.fromkeys(measured, 0.01), incomplete | impossible)
