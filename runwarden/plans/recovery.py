"""Jobs for reviews and emergencies: what is stored, what can be restored, and what recovered."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwarden.functions.prefilter import possible_matches
from runwarden.operators import archives, artifacts, capture, discovery, history, inventory
from runwarden.plans.settings import BUILD_TASK_KEY, DEFAULT_NOW, EVIDENCE_ROOT, MANIFEST_SCHEMA, RUN_RESULTS_SCHEMA
from runwarden.schemas import KEY, TASK_RUN
from runwarden.session import new_output_dir
from runwarden.sources import tables


def build_recoveries(spark: SparkSession, root: str) -> DataFrame:
    """Whether each completed build succeeded at once, after a retry, after a repair or never."""
    return history.build_recoveries(tables.job_runs(spark, root), tables.registry(spark, root), BUILD_TASK_KEY)


def node_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Since when each model or test has been failing, how often, and when it recovered."""
    return history.node_incidents(tables.registry(spark, root), tables.invocations(spark, root),
                                  tables.node_results(spark, root))


def evidence_inventory(spark: SparkSession, root: str) -> DataFrame:
    """An index of the evidence store, reconciled with the registry and written without archive bytes."""
    return tables.write_new_version(inventory.evidence_inventory(
        tables.archive_store(spark, root), tables.registry(spark, root), EVIDENCE_ROOT), "evidence_inventory")


@dataclass(frozen=True)
class Restored:
    """What each attempt's archive gave, and the tables rebuilt from all of them."""

    outcomes: DataFrame
    registry: DataFrame
    invocations: DataFrame
    nodes: DataFrame


def restore(store: DataFrame, job_runs: DataFrame, out_dir: str, now: datetime) -> Restored:
    """Rebuild the registry and both fact tables from the stored archives and the run history alone.

    Each attempt's newest intact archive counts, so a damaged one never hides it. Quarantined
    evidence stays quarantined, even if it would pass today. The store isn't changed.
    """
    chosen = tables.write_version(inventory.newest_intact(inventory.addressed(store, EVIDENCE_ROOT)), f"{out_dir}/chosen")
    contents = possible_matches(store.select("archive_path", "content"), chosen, ["archive_path"])
    distinct = contents.join(chosen.select(*KEY, "archive_path", "archive_sha256"), "archive_path").filter(
        F.sha2("content", 256) == F.col("archive_sha256"))
    scanned = archives.scan_archives(distinct.dropDuplicates(KEY), keep=KEY)
    parsed = artifacts.parse_artifacts(scanned.select(*KEY, "manifest", "run_results", "error_code"),
                                       MANIFEST_SCHEMA, RUN_RESULTS_SCHEMA)
    state = discovery.task_result_state(F.col("result_state"), F.col("termination_code"))
    states = discovery.tasks_of(discovery.latest_snapshots(job_runs), task_key=None).select(
        *TASK_RUN, "task_key", state.alias("state")).groupBy(*TASK_RUN).agg(
        F.max(F.struct("state", "task_key")).alias("task"))
    complete = (F.col("zone") == "raw") & F.col("error_code").isNull()
    judged = tables.write_version(
        chosen.join(parsed.attempts, KEY).join(scanned.select(*KEY, "file_count", "total_uncompressed_bytes"), KEY)
        .join(states, TASK_RUN, "left").withColumn("complete", complete)
        .withColumn("upstream_result_state", F.coalesce("task.state", F.lit("unknown")))
        .withColumn("task_key", F.coalesce("task.task_key", F.lit("unknown"))).drop("task"), f"{out_dir}/judged")

    # Facts first, then the registry, so an interrupted run never lists attempts without facts.
    passed = judged.filter("complete").select(*KEY)
    invocations = tables.write_version(
        artifacts.invocation_rows(parsed, now).join(passed, KEY, "left_semi"), f"{out_dir}/invocation_facts")
    nodes = tables.write_version(
        artifacts.node_rows(parsed, now).join(passed, KEY, "left_semi"), f"{out_dir}/node_result_facts")
    status = F.when(F.col("complete"), "COMPLETE").otherwise("QUARANTINED")
    always = {name: F.col(name) for name in ("archive_path", "archive_sha256", "archive_bytes", "file_count",
                                             "total_uncompressed_bytes")}
    if_complete = {name: F.when(F.col("complete"), F.col(name)) for name in (
        "invocation_id", "dbt_version", "adapter_type", "manifest_schema_version", "run_results_schema_version")}
    registry = tables.write_version(judged.select(
        *capture.registry_row(status, F.col("error_code"), now, **always, **if_complete)), f"{out_dir}/capture_registry")
    outcomes = judged.select(
        *KEY, "archive_path", status.alias("capture_status"), F.col("error_code").alias("capture_error_code"),
        "upstream_result_state", *[F.when(F.col("complete"), F.col(name)).alias(name) for name in (
            "invocation_id", "generated_at", "invocation_status", "total_nodes")])
    return Restored(outcomes, registry, invocations, nodes)


def restore_from_evidence(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Recover from the loss of the registry and the fact tables; see ``restore``."""
    return restore(tables.archive_store(spark, root), tables.job_runs(spark, root),
                   new_output_dir(spark, "restored"), now).outcomes
