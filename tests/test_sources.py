"""Seed loading, materialization and fact-table writing."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from helpers import ts
from runwarden import schemas
from runwarden.operators import reports
from runwarden.sources import seeds, tables


def test_csv_seed_binds_columns_by_name(spark, tmp_path):
    path = tmp_path / "weather.csv"
    # made-up seed rows, with the header in a different order than the schema
    path.write_text("station_name,station_id,observation_date,min_temp_c,max_temp_c,"
                    "precipitation_mm\nNorth,WS1,2026-01-01,1.5,3.0,\n")
    row = seeds.load_csv_seed(spark, str(path), schemas.WEATHER_SEED).collect()[0]
    assert (row.station_id, row.station_name, row.min_temp_c, row.precipitation_mm) == \
        ("WS1", "North", 1.5, None)
    bad = tmp_path / "bad.csv"
    bad.write_text("station_id,station_name,observation_date,min_temp_c,max_temp_c,"
                   "precipitation_mm\nWS1,North,not-a-date,1.5,3.0,0\n")
    with pytest.raises(PySparkException):
        seeds.load_csv_seed(spark, str(bad), schemas.WEATHER_SEED).collect()


def test_materialize_table_and_view(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    tables.materialize(df, "materialized_view_test", "view")
    assert spark.sql("select * from materialized_view_test").count() == 1
    written = tables.materialize(df, "materialized_table_test", "table", str(tmp_path / "t"))
    assert written.count() == 1 and spark.table("materialized_table_test").count() == 1
    with pytest.raises(ValueError):
        tables.materialize(df, "x", "snapshot")


def test_write_facts_round_trip(spark, tmp_path):
    values = dict(workspace_id=1, job_id=2, job_run_id=3, repair_count=0, task_run_id=4,
                  execution_count=1, invocation_id="i", unique_id="u", resource_type="model",
                  node_name="n", status="success", execution_seconds=1.0,
                  ingested_at=ts("2027-01-01T00:00:00"))
    nodes = spark.createDataFrame([tuple(values.get(f.name) for f in
                                         schemas.NODE_RESULTS.fields)], schemas.NODE_RESULTS)
    written = tables.write_facts({"node_result_facts": nodes}, str(tmp_path))
    again = tables.read_fact(spark, str(tmp_path), "node_result_facts")
    assert written["node_result_facts"].count() == again.count() == 1
    picked = reports.lookup_by_key(again, again.select(*schemas.KEY))
    assert picked.count() == 1


def test_output_folders_stay_under_the_checkpoint_folder(spark):
    from runwarden.session import new_output_dir, work_root

    root = work_root(spark)
    path = new_output_dir(spark, "example")
    assert path.startswith(root + "/runwarden/example/version-")
