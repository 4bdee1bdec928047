"""Time stamps and JSON documents as artifact files hold them; all values are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runwarden.functions.text import parse_iso_utc
from runwarden.operators import artifacts


def test_iso_8601_forms(spark):
    cases = {
        "2026-01-02": "2026-01-02 00:00:00", "20260102": "2026-01-02 00:00:00",
        "2026-01-02T03:04": "2026-01-02 03:04:00", "2026-01-02 03:04:05.25": "2026-01-02 03:04:05.25",
        "20260102T030405Z": "2026-01-02 03:04:05", "2026-01-02T03:04:05+0100": "2026-01-02 02:04:05",
        "2026-01-02T03:04:05-01:30": "2026-01-02 04:34:05", "20260102T0304+01": "2026-01-02 02:04:00",
        "2026-0102": None, "2026-13-02": None, "2026-01-02T25:00": None, "yesterday": None, "": None, None: None,
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    found = {row.text: row.time for row in df.select(
        "text", parse_iso_utc(F.col("text")).cast("string").alias("time")).collect()}
    assert found == cases


@pytest.mark.parametrize("text, valid", [
    ('{"a": 1}', True), (' [1, 2]\n', True), ('{"a": 1} {}', False), ('{"a": 1}}', False), ('{"a": 1}, {"b": 2}', False),
    ('{"a": 1},"end"', False), ("", False), ('{"a": ', False)])
def test_nothing_may_follow_a_json_value(spark, text, valid):
    ok = artifacts._parsed(F.lit(text))[1]
    assert spark.range(1).select(ok.alias("ok")).first().ok is valid
