"""The collector as a stream: every micro-batch of run snapshots triggers a sweep.

Batch ``i`` appends its snapshots to the run-history table, then sweeps over
the latest snapshot of each run with the state (registry, facts, store) that
batch ``i - 1`` committed, writing its own state under ``state/batch=i``. A
replayed batch overwrites its own folder from the same inputs, so a restart
resumes without loss or duplicates; the registry is the only state, so no
watermark is needed.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwarden.plans.settings import DEFAULT_NOW
from runwarden.plans.sweep import SweepConfig, SweepInputs, inputs_from_root, run_sweep
from runwarden.session import new_output_dir
from runwarden.sources import tables
from runwarden.streaming.run_history import latest_runs, read_history, snapshot_stream

#: What a batch hands on to the next one.
STATE_TABLES = ("registry", "invocations", "nodes", "store_index")


def _state_inputs(spark: SparkSession, root: str, state_dir: str, batch_id: int,
                  history_dir: str) -> SweepInputs:
    """The tables under ``root`` with what the batches before this one changed.

    Only the last batch's list of buckets is read, however many came before.
    """
    base = replace(inputs_from_root(spark, root), job_runs=latest_runs(read_history(spark, history_dir)))
    if batch_id == 0:
        return base
    saved = f"{state_dir}/batch={batch_id - 1}/version"
    return base.with_buckets({name: base.bucketed(name).restored(spark, f"{saved}/{name}") for name in STATE_TABLES})


def sweep_batch(spark: SparkSession, root: str, history_dir: str, state_dir: str,
                config: SweepConfig):
    """A ``foreachBatch`` function: append the batch, then sweep with the committed state."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{history_dir}/batch={batch_id}")
        inputs = _state_inputs(spark, root, state_dir, batch_id, history_dir)
        folder = f"{state_dir}/batch={batch_id}"
        result = run_sweep(inputs, folder, config, mode="overwrite")
        for name in STATE_TABLES:
            result.buckets[name].save(f"{folder}/version/{name}", "overwrite")
        result.summary.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{state_dir}/summaries/batch={batch_id}")
    return process


def capture_stream(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                   max_files_per_trigger: int | None = None,
                   base_dir: str | None = None) -> DataFrame:
    """Run the collector stream over the snapshots available now; one summary row per batch.

    ``base_dir`` holds the checkpoint, run history and per-batch state; pass
    the same folder again to resume a stopped stream (a new one by default).
    """
    base = base_dir or new_output_dir(spark, "capture_stream")
    history_dir, state_dir = f"{base}/history", f"{base}/state"
    query = (snapshot_stream(spark, root, max_files_per_trigger).writeStream
             .foreachBatch(sweep_batch(spark, root, history_dir, state_dir,
                                       SweepConfig(now=now)))
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(f"{state_dir}/summaries").drop("batch")
