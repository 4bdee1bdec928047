"""Seed models and data tests on hand-built rows, including dirty ones."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

from helpers import rows, ts
from runwarden import schemas
from runwarden.operators import models, quality
from runwarden.plans import models as model_jobs


def taxi(spark, data):
    return spark.createDataFrame(data, schemas.TAXI_SEED)


def weather(spark, data):
    return spark.createDataFrame(data, schemas.WEATHER_SEED)


def test_trip_minutes(spark):
    seed = taxi(spark, [
        (ts("2026-01-01T00:00:00"), ts("2026-01-01T00:30:00"), 1.0, 10.0, 10027, 10001),
        (ts("2026-01-01T00:00:00.900000"), ts("2026-01-01T00:00:01.100000"), 0.0, -1.0, 0, 0),
        (ts("2026-01-01T01:00:00"), ts("2026-01-01T00:59:00"), 1.0, 5.0, 1, 2),
        (ts("2026-01-01T00:00:00"), ts("2026-01-01T23:00:01"), 9.0, 99.0, 1, 2),
        (ts("2026-01-01T00:00:00"), ts("2026-01-01T00:00:01"), 0.1, 1.0, 1, 2),
        (None, ts("2026-01-01T00:00:00"), None, None, None, None),
    ])
    out = models.trips(seed)
    assert str(out.schema["trip_minutes"].dataType) == "DecimalType(24,2)"
    minutes = [r.trip_minutes for r in out.collect()]
    assert minutes == [Decimal("30.00"), Decimal("0.00"), Decimal("-1.00"), Decimal("1380.02"),
                       Decimal("0.02"), None]
    assert models.long_trips(out).count() == 2
    stats = models.trip_stats(out).collect()[0]
    assert stats.rows == 6
    assert stats.average_trip_minutes == Decimal("281.81")


def test_daily_observations_and_summary(spark):
    seed = weather(spark, [
        ("WS1", "North", date(2026, 1, 1), 10.0, 24.75, 0.0),
        ("WS1", "North", date(2026, 1, 2), 12.0, 20.0, 3.5),
        ("WS1", "North ", date(2026, 1, 3), 15.0, 11.0, None),
        ("ws1", "North", date(2026, 1, 3), 1.005, 1.005, -1.0),
        (None, "Nowhere", date(2026, 1, 1), None, None, 1.0),
    ])
    obs = models.daily_observations(seed)
    got = {(r.station_id, r.station_name, r.observation_date): r for r in obs.collect()}
    first = got[("WS1", "North", date(2026, 1, 1))]
    assert first.weather_observation_key == "WS1__2026-01-01"
    assert first.mean_temp_c == 17.38 and first.temperature_range_c == 14.75
    assert first.is_wet_day is False
    renamed = got[("WS1", "North ", date(2026, 1, 3))]
    assert renamed.temperature_range_c == -4.0 and renamed.is_wet_day is None
    assert got[("ws1", "North", date(2026, 1, 3))].mean_temp_c == 1.01
    assert got[(None, "Nowhere", date(2026, 1, 1))].weather_observation_key is None

    summary = {(r.station_id, r.station_name): r for r in models.station_summary(obs).collect()}
    assert len(summary) == 4
    north = summary[("WS1", "North")]
    assert (north.observation_days, north.wet_days, north.total_precipitation_mm) == (2, 1, 3.5)
    assert north.average_mean_temp_c == 16.69
    assert summary[("WS1", "North ")].total_precipitation_mm is None

    violations = quality.row_violations(obs, quality.daily_observation_rules())
    assert sorted(r.observation_date.day for r in violations.collect()) == [1, 3, 3]
    reconciled = [r.station_id for r in
                  quality.station_summary_mismatches(models.station_summary(obs), obs).collect()]
    # the null id is unmatched on both sides, so it gives two rows
    assert Counter(reconciled) == Counter(["WS1", "WS1", "ws1", None, None])


def test_unique_and_not_null(spark):
    seed = weather(spark, [
        ("WS1", "A", date(2026, 1, 1), 1.0, 2.0, 0.0),
        ("WS1", "A", date(2026, 1, 1), 1.0, 2.0, 1.0),
        ("WS1", "B", date(2026, 1, 2), 1.0, 2.0, 0.0),
        (None, "C", None, 1.0, 2.0, 0.0),
    ])
    obs = models.daily_observations(seed)
    assert rows(quality.unique(obs, "weather_observation_key")) == [("WS1__2026-01-01", 2)]
    assert rows(quality.unique(models.station_summary(obs), "station_id")) == [("WS1", 2)]
    counts = rows(quality.null_counts(seed, "weather_daily_seed",
                                      ["station_id", "observation_date"]))
    assert counts == [("weather_daily_seed", "observation_date", 1),
                      ("weather_daily_seed", "station_id", 1)]


def test_model_build_reports_ten_tests(spark, small_root):
    tests = {r.test_name: r for r in model_jobs.model_build(spark, small_root).collect()}
    assert len(tests) == 10
    for row in tests.values():
        assert row.status == ("pass" if row.failures == 0 else "fail")
    assert tests["not_null_trips_pickup_at"].failures == \
        model_jobs.trips_model(spark, small_root).filter("pickup_at is null").count()


def test_strict_seed_load_fails_on_unfit_value(spark):
    import pytest
    from pyspark.errors import PySparkException

    from runwarden.sources.tables import apply_schema

    df = spark.createDataFrame([("12", "x")], "pickup_zip string, other string")
    bad = apply_schema(df.selectExpr("'abc' as pickup_zip"),
                       schemas.TAXI_SEED.__class__([schemas.TAXI_SEED["pickup_zip"]]))
    with pytest.raises(PySparkException):
        bad.collect()
    with pytest.raises(ValueError):
        apply_schema(df, schemas.TAXI_SEED)
