"""Sorting out seed rows that would break the data tests, before any model is built from them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwarden import schemas
from runwarden.operators import models, quality

ACCEPTED = "ACCEPTED"


def judge_trips(seed: DataFrame) -> DataFrame:
    """Taxi rows with a ``reason``: INVALID without a pick-up or drop-off time, else ACCEPTED."""
    complete = F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
    return seed.withColumn("reason", F.when(complete, ACCEPTED).otherwise("INVALID"))


def judge_weather(seed: DataFrame) -> DataFrame:
    """Distinct weather rows, each with a ``reason`` and the number of seed ``rows`` it goes for.

    A row that breaks a rule or holds a number that isn't finite is INVALID. Different rows
    for one station and day are all CONTRADICTORY. Of equal rows one goes on and the others are
    REPEATED. What is then left of a station with several names is RENAMED, and the rest
    ACCEPTED. Copies are counted before anything is compared, so none are shuffled one by one.
    """
    columns = schemas.WEATHER_SEED.names
    endless = [F.coalesce(F.isnan(name) | (F.abs(name) == float("inf")), F.lit(False))
               for name in ("min_temp_c", "max_temp_c", "precipitation_mm")]
    invalid = F.coalesce(quality.daily_observation_rules(), F.lit(False)) | reduce(or_, endless)
    copies = models.daily_observations(seed).withColumn("_invalid", invalid).groupBy(*columns, "_invalid").agg(
        F.count(F.lit(1)).alias("_copies"))

    day = ["station_id", "observation_date"]
    by_day = copies.filter("NOT _invalid").groupBy(*day).agg(
        F.count(F.lit(1)).alias("_versions"), F.min("station_name").alias("_name"))
    names = by_day.filter("_versions = 1").groupBy("station_id").agg(
        (F.min("_name") != F.max("_name")).alias("_renamed"))

    def part(reason, rows):
        return F.struct(reason.alias("reason"), rows.cast("bigint").alias("rows"))

    every = F.col("_copies")
    last = F.when(F.col("_renamed"), "RENAMED").otherwise(ACCEPTED)
    parts = (F.when(F.col("_invalid"), F.array(part(F.lit("INVALID"), every)))
             .when(F.col("_versions") > 1, F.array(part(F.lit("CONTRADICTORY"), every)))
             .when(every > 1, F.array(part(F.lit("REPEATED"), every - 1), part(last, F.lit(1))))
             .otherwise(F.array(part(last, F.lit(1)))))
    return copies.join(by_day, day, "left").join(names, "station_id", "left").select(*columns, F.inline(parts))
