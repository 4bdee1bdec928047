"""Seed rows set aside before a build, on made-up dirty rows."""

from __future__ import annotations

from datetime import date

from helpers import rows, ts
from runwarden import schemas
from runwarden.plans import models


def test_dirty_rows_are_set_aside_and_all_tests_pass(spark, tmp_path):
    first, second = date(2026, 1, 1), date(2026, 1, 2)
    nan, endless = float("nan"), float("inf")
    weather = [
        ("a", "A", first, 1.0, 3.0, 0.0), ("a", "A", first, 1.0, 3.0, 0.0), ("a", "A", second, 2.0, 4.0, 1.5),
        ("a", "A", second, 5.0, 4.0, 1.5),  # colder at its warmest
        ("b", "B", first, 1.0, 3.0, 0.0), ("b", "B", first, 1.0, 3.0, 0.1), ("b", "B", first, 1.0, 3.0, 0.1),
        ("b", "B", second, 1.0, 3.0, 0.0),
        ("c", "C", first, 1.0, 3.0, 0.0), ("c", "C", first, 1.0, 3.0, 0.0), ("c", "c", second, 1.0, 3.0, 0.0),
        ("d", "D", first, nan, 3.0, 0.0), ("d", "D", first, 1.0, 3.0, endless), (None, "D", first, 1.0, 3.0, 0.0),
        ("d", None, first, 1.0, 3.0, 0.0), ("d", "D", first, 1.0, 3.0, 0.0)]
    start = ts("2026-01-01T10:00")
    taxi = [(start, start, 1.0, 5.0, 1, 2)] * 2 + [(None, start, 1.0, 5.0, 1, 2), (start, None, None, None, None, None)]
    got = models.build_guarded(spark, spark.createDataFrame(taxi, schemas.TAXI_SEED),
                               spark.createDataFrame(weather, schemas.WEATHER_SEED), str(tmp_path / "build"))
    assert rows(got.reasons) == [
        ("taxi_trip_seed", "ACCEPTED", 2), ("taxi_trip_seed", "INVALID", 2),
        ("weather_daily_seed", "ACCEPTED", 4), ("weather_daily_seed", "CONTRADICTORY", 3),
        ("weather_daily_seed", "INVALID", 5), ("weather_daily_seed", "RENAMED", 2), ("weather_daily_seed", "REPEATED", 2)]
    assert {row.status for row in got.models.tests.collect()} == {"pass"} and got.models.tests.count() == 10
    assert {row.station_id for row in got.models.station_summary.collect()} == {"a", "b", "d"}


def test_all_tests_pass_on_what_is_left_of_large_seeds(spark, root, tmp_path):
    taxi, weather = models.load_taxi_seed(spark, root), models.load_weather_seed(spark, root)
    got = models.build_guarded(spark, taxi, weather, str(tmp_path / "build"))
    assert got.models.tests.filter("status <> 'pass'").isEmpty()
    sizes = {row[0]: row[1] for row in got.reasons.groupBy("seed_name").sum("rows").collect()}
    assert sizes == {"taxi_trip_seed": taxi.count(), "weather_daily_seed": weather.count()}
