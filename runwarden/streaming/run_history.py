"""Streaming ingestion of polled run snapshots into a run-history table.

Each micro-batch of snapshots is written to the history table as its own
folder, named by batch id and overwritten if the batch is replayed, so a
restart after a failure resumes from the checkpoint without duplicates. The
history is append-only; ``latest_runs`` reads it as one row per job run, the
snapshot with the greatest ``observed_at`` (a completed one on ties), so a
late, older snapshot never replaces a newer one and batch boundaries do not
change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runwarden import schemas
from runwarden.operators.discovery import latest_snapshots
from runwarden.session import new_output_dir
from runwarden.sources import tables


def append_batch(history_dir: str):
    """A ``foreachBatch`` function writing batch ``i`` to ``history_dir/batch=i``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{history_dir}/batch={batch_id}")
    return write


def snapshot_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(schemas.JOB_RUNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables.stream_path(spark, root, "job_runs"))


def ingest_run_history(spark: SparkSession, root: str, history_dir: str,
                       checkpoint_dir: str) -> None:
    """Process all snapshots available now into ``history_dir`` and stop."""
    query = (snapshot_stream(spark, root).writeStream
             .foreachBatch(append_batch(history_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """All snapshots appended so far."""
    return tables.apply_schema(spark.read.schema(schemas.JOB_RUNS).parquet(history_dir),
                               schemas.JOB_RUNS)


def latest_runs(history: DataFrame) -> DataFrame:
    """One row per job run: its newest snapshot, all nine columns unchanged."""
    return latest_snapshots(history, completed_only=False).select(
        *[f.name for f in schemas.JOB_RUNS.fields])


def run_history_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the polled snapshots under ``root`` into a new run-history table."""
    base = new_output_dir(spark, "run_history")
    history_dir, checkpoint_dir = f"{base}/history", f"{base}/checkpoint"
    ingest_run_history(spark, root, history_dir, checkpoint_dir)
    return latest_runs(read_history(spark, history_dir))
