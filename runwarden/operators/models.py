"""Tested models built from the taxi and weather seeds.

Each model is a plain ``DataFrame -> DataFrame`` function; Catalyst plans the
chain seed -> model -> summary as one query, pruning columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trips(seed: DataFrame) -> DataFrame:
    """Typed trips with renamed timestamps and the duration in minutes.

    ``trip_minutes`` is the whole seconds from pickup to drop-off (truncated
    toward zero) divided by 60, rounded half away from zero to 2 places as
    ``decimal(24,2)``. Nothing is filtered: negative and very long trips stay.
    """
    seconds = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"),
                               F.col("tpep_dropoff_datetime"))
    minutes = F.round(seconds.cast("decimal(20,0)") / F.lit(60).cast("decimal(3,1)"), 2)
    return seed.select(
        F.col("tpep_pickup_datetime").cast("timestamp").alias("pickup_at"),
        F.col("tpep_dropoff_datetime").cast("timestamp").alias("dropoff_at"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("pickup_zip").cast("int").alias("pickup_zip"),
        F.col("dropoff_zip").cast("int").alias("dropoff_zip"),
        minutes.cast("decimal(24,2)").alias("trip_minutes"),
    )


def long_trips(trips_df: DataFrame, minutes: float = 30) -> DataFrame:
    """Trips lasting at least ``minutes``; trips without a duration are left out."""
    return trips_df.filter(F.col("trip_minutes") >= F.lit(minutes))


def trip_stats(trips_df: DataFrame) -> DataFrame:
    """Row count and the average duration rounded to 2 places (one row)."""
    return trips_df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(F.avg("trip_minutes"), 2).cast("decimal(25,2)").alias("average_trip_minutes"),
    )


def daily_observations(seed: DataFrame) -> DataFrame:
    """Station-day observations with a synthetic key, mean, range and wet-day flag.

    Doubles are rounded half away from zero on their shortest decimal form,
    so a mean of 17.375 becomes 17.38.
    """
    typed = seed.select(
        F.col("station_id").cast("string").alias("station_id"),
        F.col("station_name").cast("string").alias("station_name"),
        F.col("observation_date").cast("date").alias("observation_date"),
        F.col("min_temp_c").cast("double").alias("min_temp_c"),
        F.col("max_temp_c").cast("double").alias("max_temp_c"),
        F.col("precipitation_mm").cast("double").alias("precipitation_mm"),
    )
    return typed.select(
        F.concat(F.col("station_id"), F.lit("__"),
                 F.date_format("observation_date", "yyyy-MM-dd")).alias("weather_observation_key"),
        "station_id", "station_name", "observation_date", "min_temp_c", "max_temp_c",
        F.round((F.col("min_temp_c") + F.col("max_temp_c")) / 2.0, 2).alias("mean_temp_c"),
        F.round(F.col("max_temp_c") - F.col("min_temp_c"), 2).alias("temperature_range_c"),
        "precipitation_mm",
        (F.col("precipitation_mm") > 0).alias("is_wet_day"),
    )


def _station_measures() -> list:
    return [
        F.min("observation_date").alias("first_observation_date"),
        F.max("observation_date").alias("last_observation_date"),
        F.count(F.lit(1)).alias("observation_days"),
        F.round(F.avg("mean_temp_c"), 2).alias("average_mean_temp_c"),
        F.min("min_temp_c").alias("period_min_temp_c"),
        F.max("max_temp_c").alias("period_max_temp_c"),
        F.round(F.sum("precipitation_mm"), 2).alias("total_precipitation_mm"),
        F.count_if(F.col("is_wet_day")).alias("wet_days"),
    ]


def station_summary(observations: DataFrame) -> DataFrame:
    """One row per station id and name; a renamed station gives two rows."""
    return observations.groupBy("station_id", "station_name").agg(*_station_measures())


def station_report(summary: DataFrame) -> DataFrame:
    """Five summary columns ordered by station id (nulls first)."""
    return summary.select(
        "station_id", "observation_days", "average_mean_temp_c", "total_precipitation_mm",
        "wet_days",
    ).orderBy(F.col("station_id").asc_nulls_first())


def station_expectation(observations: DataFrame) -> DataFrame:
    """The summary recomputed per station id alone, with its count of distinct names."""
    return observations.groupBy("station_id").agg(
        *_station_measures(), F.count_distinct("station_name").alias("station_names"))
