"""Seed loading: typed reads of the taxi and weather seeds.

Seeds are bound to their declared schema by column name, never by position,
and a value that does not fit its declared type fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from runwarden import schemas
from runwarden.sources.tables import apply_schema, read_table


def load_csv_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV seed with declared column types, binding columns by header name.

    Values are read as text with ``FAILFAST`` (a malformed line fails the
    load), then each declared column is taken by name and cast strictly, so
    a value that does not fit its type fails the job instead of becoming null.
    """
    df = (spark.read.option("header", True)
          .option("inferSchema", False)
          .option("mode", "FAILFAST")
          .csv(path))
    return apply_schema(df, schema)


def load_seed(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read the seed table ``name`` under ``root`` with its declared column types."""
    return apply_schema(read_table(spark, root, name), schema)


def taxi_seed(spark: SparkSession, root: str) -> DataFrame:
    return load_seed(spark, root, "taxi_trip_seed", schemas.TAXI_SEED)


def weather_seed(spark: SparkSession, root: str) -> DataFrame:
    return load_seed(spark, root, "weather_daily_seed", schemas.WEATHER_SEED)
