"""The daily model build and its queries, each reading the seeds under ``root``.

``build_models`` is the whole build: load both seeds, write the trips table,
publish the daily observations view, write the station summary table, then
run the ten data tests after the model each one checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwarden.operators import guards, models, quality
from runwarden.session import new_output_dir
from runwarden.sources import seeds
from runwarden.sources.tables import write_version


def load_taxi_seed(spark: SparkSession, root: str) -> DataFrame:
    """The taxi seed with its declared column types."""
    return seeds.taxi_seed(spark, root)


def load_weather_seed(spark: SparkSession, root: str) -> DataFrame:
    """The weather seed with its declared column types."""
    return seeds.weather_seed(spark, root)


def trips_model(spark: SparkSession, root: str) -> DataFrame:
    return models.trips(seeds.taxi_seed(spark, root))


def daily_observations_model(spark: SparkSession, root: str) -> DataFrame:
    return models.daily_observations(seeds.weather_seed(spark, root))


def station_summary_model(spark: SparkSession, root: str) -> DataFrame:
    return models.station_summary(daily_observations_model(spark, root))


def trips(spark: SparkSession, root: str) -> DataFrame:
    """The trips table, fully rebuilt under the work folder and read back."""
    return write_version(trips_model(spark, root), new_output_dir(spark, "trips"), "overwrite")


def daily_observations(spark: SparkSession, root: str) -> DataFrame:
    """The daily observations, published as the view ``daily_observations``."""
    view = daily_observations_model(spark, root)
    view.createOrReplaceTempView("daily_observations")
    return view


def station_summary(spark: SparkSession, root: str) -> DataFrame:
    """The station summary table, fully rebuilt under the work folder and read back."""
    return write_version(station_summary_model(spark, root),
                         new_output_dir(spark, "station_summary"), "overwrite")


def long_trips(spark: SparkSession, root: str, minutes: float = 30) -> DataFrame:
    return models.long_trips(trips_model(spark, root), minutes)


def trip_stats(spark: SparkSession, root: str) -> DataFrame:
    return models.trip_stats(trips_model(spark, root))


def station_report(spark: SparkSession, root: str) -> DataFrame:
    return models.station_report(station_summary_model(spark, root))


def _not_null_rows(trips_df: DataFrame, observations: DataFrame, summary: DataFrame,
                   seed: DataFrame) -> DataFrame:
    return (quality.null_counts(trips_df, "trips", ["pickup_at", "dropoff_at"])
            .unionByName(quality.null_counts(observations, "daily_observations",
                                             ["weather_observation_key"]))
            .unionByName(quality.null_counts(summary, "station_summary", ["station_id"]))
            .unionByName(quality.null_counts(seed, "weather_daily_seed",
                                             ["station_id", "observation_date"])))


def _unique_rows(observations: DataFrame, summary: DataFrame) -> DataFrame:
    def tagged(df: DataFrame, model: str, column: str) -> DataFrame:
        return quality.unique(df, column).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            "value", "occurrences")
    return (tagged(observations, "daily_observations", "weather_observation_key")
            .unionByName(tagged(summary, "station_summary", "station_id")))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """The six declared not-null tests with their null-row counts."""
    seed = seeds.weather_seed(spark, root)
    observations = models.daily_observations(seed)
    return _not_null_rows(trips_model(spark, root), observations,
                          models.station_summary(observations), seed)


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """The two declared unique tests: repeated non-null values with their counts."""
    observations = daily_observations_model(spark, root)
    return _unique_rows(observations, models.station_summary(observations))


def daily_observation_violations(spark: SparkSession, root: str) -> DataFrame:
    """Daily observation rows breaking any range or consistency rule."""
    return quality.row_violations(daily_observations_model(spark, root),
                                  quality.daily_observation_rules())


def station_summary_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Station ids whose summary row disagrees with a recomputation."""
    observations = daily_observations_model(spark, root)
    return quality.station_summary_mismatches(models.station_summary(observations), observations)


@dataclass
class ModelBuild:
    """Outputs of one build: the written tables, the view and the test results."""

    trips: DataFrame
    daily_observations: DataFrame
    station_summary: DataFrame
    tests: DataFrame

    def failed(self) -> bool:
        """True when any data test found violations."""
        return self.tests.filter(F.col("status") == "fail").limit(1).count() > 0


def build_models(spark: SparkSession, taxi_seed: DataFrame, weather_seed: DataFrame,
                 trips_path: str, station_summary_path: str) -> ModelBuild:
    """Build the three models and run the ten data tests.

    The trips and station summary tables are rebuilt at the given paths; the
    daily observations are published as a view. A failing test does not stop
    the others or remove written output; see ``ModelBuild.failed``.
    """
    trips_df = write_version(models.trips(taxi_seed), trips_path, "overwrite")
    observations = models.daily_observations(weather_seed)
    observations.createOrReplaceTempView("daily_observations")
    summary = write_version(models.station_summary(observations), station_summary_path,
                            "overwrite")

    not_null = _not_null_rows(trips_df, observations, summary, weather_seed).select(
        F.concat(F.lit("not_null_"), F.col("model"), F.lit("_"), F.col("column_name"))
        .alias("test_name"), "failures")
    unique_failures = _unique_rows(observations, summary).groupBy("model", "column_name") \
        .agg(F.count(F.lit(1)).alias("failures"))
    unique_tests = (
        observations.sparkSession.createDataFrame(
            [("daily_observations", "weather_observation_key"), ("station_summary", "station_id")],
            "model string, column_name string")
        .join(unique_failures, ["model", "column_name"], "left")
        .select(F.concat(F.lit("unique_"), F.col("model"), F.lit("_"), F.col("column_name"))
                .alias("test_name"), F.coalesce(F.col("failures"), F.lit(0)).alias("failures")))
    ranges = quality.row_violations(observations, quality.daily_observation_rules()).agg(
        F.count(F.lit(1)).alias("failures")).select(
        F.lit("daily_observation_ranges").alias("test_name"), "failures")
    invariants = quality.station_summary_mismatches(summary, observations).agg(
        F.count(F.lit(1)).alias("failures")).select(
        F.lit("station_summary_invariants").alias("test_name"), "failures")
    tests = (not_null.unionByName(unique_tests).unionByName(ranges).unionByName(invariants)
             .select("test_name", F.col("failures").cast("bigint").alias("failures"),
                     F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")))
    return ModelBuild(trips_df, observations, summary, tests)


def model_build(spark: SparkSession, root: str) -> DataFrame:
    """The daily build over the seeds under ``root``; one row per data test."""
    build = build_models(spark, seeds.taxi_seed(spark, root), seeds.weather_seed(spark, root),
                         new_output_dir(spark, "trips"), new_output_dir(spark, "station_summary"))
    return build.tests


@dataclass
class GuardedBuild:
    """Models built from sound seed rows, and how many rows of each seed were judged how."""

    models: ModelBuild
    reasons: DataFrame


def build_guarded(spark: SparkSession, taxi_seed: DataFrame, weather_seed: DataFrame, out_dir: str) -> GuardedBuild:
    """Set aside the seed rows that the data tests would reject, then build and test the models.

    Rows set aside are written under ``out_dir`` with their reason, as are the tables and
    the results of the tests.
    """
    weather = write_version(guards.judge_weather(weather_seed), f"{out_dir}/judged_weather")
    trips_judged = guards.judge_trips(taxi_seed)
    accepted = F.col("reason") == guards.ACCEPTED
    write_version(weather.filter(~accepted), f"{out_dir}/set_aside/weather_daily_seed")
    write_version(trips_judged.filter(~accepted), f"{out_dir}/set_aside/taxi_trip_seed")
    build = build_models(spark, trips_judged.filter(accepted).drop("reason"), weather.filter(accepted).drop("reason", "rows"),
                         f"{out_dir}/trips", f"{out_dir}/station_summary")
    build.tests = write_version(build.tests, f"{out_dir}/tests")
    counts = [judged.groupBy("reason").agg(F.sum(rows).cast("bigint").alias("rows")).select(
        F.lit(seed).alias("seed_name"), "reason", "rows")
        for seed, judged, rows in [("taxi_trip_seed", trips_judged, F.lit(1)), ("weather_daily_seed", weather, F.col("rows"))]]
    return GuardedBuild(build, counts[0].unionByName(counts[1]))


def guarded_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the models from seeds that may be dirty; the rows of each seed by what became of them."""
    return build_guarded(spark, seeds.taxi_seed(spark, root), seeds.weather_seed(spark, root),
                         new_output_dir(spark, "guarded_build")).reasons
