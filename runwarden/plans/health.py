"""Health views and reports over the fact and timeline tables under ``root``.

Every function takes ``(spark, root)`` and returns a lazy DataFrame. The views
are the ones ``publish_health_views`` registers; reports read those views.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwarden.functions.prefilter import possible_matches
from runwarden.operators import facts, merges, reports, timelines
from runwarden.plans.settings import DEFAULT_NOW
from runwarden.schemas import KEY, REQUIRED_COLUMNS
from runwarden.sources import tables


def run_health(spark: SparkSession, root: str) -> DataFrame:
    """Every registry row with its invocation facts."""
    return facts.run_health(tables.registry(spark, root), tables.invocations(spark, root))


def node_health(spark: SparkSession, root: str) -> DataFrame:
    """Node facts of complete, hashed attempts whose node count matches."""
    return facts.node_health(tables.registry(spark, root), tables.invocations(spark, root),
                             tables.node_results(spark, root))


def complete_facts(spark: SparkSession, root: str) -> DataFrame:
    return facts.complete_facts(tables.invocations(spark, root), tables.node_results(spark, root))


def capture_state_full(spark: SparkSession, root: str) -> DataFrame:
    return facts.capture_state(tables.registry(spark, root), tables.invocations(spark, root),
                               tables.node_results(spark, root))


def capture_state(spark: SparkSession, root: str) -> DataFrame:
    """Each registry row marked terminal or not."""
    return capture_state_full(spark, root).select(*facts.CAPTURE_STATE_COLUMNS)


def registry_violations(spark: SparkSession, root: str) -> DataFrame:
    return facts.registry_violations(tables.registry(spark, root))


def idempotency_audit(spark: SparkSession, root: str) -> DataFrame:
    return facts.idempotency_audit(tables.registry(spark, root), tables.invocations(spark, root),
                                   tables.node_results(spark, root))


def acceptance_check(spark: SparkSession, root: str) -> DataFrame:
    return facts.acceptance_check(tables.registry(spark, root))


def terminal_capture_audit(spark: SparkSession, root: str) -> DataFrame:
    return facts.terminal_capture_audit(tables.registry(spark, root))


def attempt_shape(spark: SparkSession, root: str) -> DataFrame:
    return facts.attempt_shape(node_health(spark, root))


def node_duration_summary(spark: SparkSession, root: str) -> DataFrame:
    return facts.node_duration_summary(node_health(spark, root))


def facts_needing_repair(spark: SparkSession, root: str) -> DataFrame:
    return facts.facts_needing_repair(tables.registry(spark, root),
                                      tables.invocations(spark, root),
                                      tables.node_results(spark, root))


def fact_privacy_audit(spark: SparkSession, root: str,
                       sentinel: str = "canary-secret-") -> DataFrame:
    """(table, column, rows) of string columns where a planted secret reached a fact table."""
    return (facts.sentinel_hits(tables.registry(spark, root), "capture_registry", sentinel)
            .unionByName(facts.sentinel_hits(tables.invocations(spark, root),
                                             "invocation_facts", sentinel))
            .unionByName(facts.sentinel_hits(tables.node_results(spark, root),
                                             "node_result_facts", sentinel)))


def fact_table_check(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of each required column; an absent table reads as empty."""
    out = None
    for name, columns in REQUIRED_COLUMNS.items():
        part = facts.required_null_counts(tables.read_fact(spark, root, name), name, columns)
        out = part if out is None else out.unionByName(part)
    return out


def error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return facts.error_breakdown(tables.registry(spark, root))


def unresolved_count(spark: SparkSession, root: str) -> DataFrame:
    return facts.unresolved_count(tables.registry(spark, root))


def recent_runs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return reports.recent_runs(run_health(spark, root), k)


def failed_attempt_evidence(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Which recent build attempts failed, and was their evidence captured?"""
    return reports.failed_attempt_evidence(run_health(spark, root), k)


def latest_invocations(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    return reports.latest_invocations(run_health(spark, root), k)


def captures_needing_action(spark: SparkSession, root: str) -> DataFrame:
    return reports.captures_needing_action(run_health(spark, root))


def problem_nodes(spark: SparkSession, root: str) -> DataFrame:
    return reports.problem_nodes(node_health(spark, root))


def lookup_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows for the (job run, task run) pairs named in the comparison phases."""
    return reports.lookup_attempts(tables.registry(spark, root),
                                   tables.comparison_phases(spark, root))


def _facts_of(spark: SparkSession, root: str, attempts: DataFrame) -> list[DataFrame]:
    """Registry, invocations and nodes without the rows of attempts that aren't in ``attempts``."""
    return [possible_matches(table(spark, root), attempts, KEY)
            for table in (tables.registry, tables.invocations, tables.node_results)]


def compare_attempts(spark: SparkSession, root: str) -> DataFrame:
    phases = tables.comparison_phases(spark, root)
    return reports.compare_attempts(phases, facts.run_health(*_facts_of(spark, root, phases)[:2]))


def compare_nodes(spark: SparkSession, root: str) -> DataFrame:
    phases = tables.comparison_phases(spark, root)
    return reports.compare_nodes(phases, facts.node_health(*_facts_of(spark, root, phases)))


def job_timeline_slices(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                        workspace_id: int | None = None, job_id: int | None = None) -> DataFrame:
    return timelines.job_timeline_slices(tables.job_timeline(spark, root), now, workspace_id,
                                         job_id)


def task_timeline_slices(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                         workspace_id: int | None = None, job_id: int | None = None) -> DataFrame:
    return timelines.task_timeline_slices(tables.task_timeline(spark, root), now,
                                          workspace_id=workspace_id, job_id=job_id)


def latest_terminal_job_slice(spark: SparkSession, root: str) -> DataFrame:
    return timelines.latest_terminal_job_slice(job_timeline_slices(spark, root))


def latest_terminal_task_slice(spark: SparkSession, root: str) -> DataFrame:
    return timelines.latest_terminal_task_slice(task_timeline_slices(spark, root))


def job_run_health(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    return timelines.job_run_health(job_timeline_slices(spark, root, now))


def task_run_health(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    return timelines.task_run_health(task_timeline_slices(spark, root, now))


def job_health(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    return timelines.job_health(job_run_health(spark, root, now),
                                task_run_health(spark, root, now), run_health(spark, root))


def job_health_report(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The operator's health query: the most recently ended job health rows."""
    return timelines.job_health_report(job_health(spark, root), k)


def evidence_coverage(spark: SparkSession, root: str) -> DataFrame:
    return timelines.evidence_coverage(job_health(spark, root))


def register_views(registry: DataFrame, invocations: DataFrame, nodes: DataFrame,
                   job_runs: DataFrame | None = None, task_runs: DataFrame | None = None) -> dict[str, DataFrame]:
    """Register the health views over the given facts; the job views need job and task run health."""
    views = {"run_health": facts.run_health(registry, invocations),
             "node_health": facts.node_health(registry, invocations, nodes)}
    if job_runs is not None and task_runs is not None:
        views |= {"job_run_health": job_runs, "task_run_health": task_runs,
                  "job_health": timelines.job_health(job_runs, task_runs, views["run_health"])}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def publish_views(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                  with_timelines: bool | None = None) -> dict[str, DataFrame]:
    """Register the health views; the three timeline views only when timelines are readable."""
    if with_timelines is None:
        with_timelines = _timelines_readable(spark, root)
    runs = (job_run_health(spark, root, now), task_run_health(spark, root, now)) if with_timelines else ()
    return register_views(tables.registry(spark, root), tables.invocations(spark, root),
                          tables.node_results(spark, root), *runs)


def _timelines_readable(spark: SparkSession, root: str) -> bool:
    try:
        tables.job_timeline(spark, root).schema
        tables.task_timeline(spark, root).schema
    except Exception:
        return False
    return True


def publish_health_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the health views and report each one's row count."""
    views = publish_views(spark, root)
    out = None
    for name, df in views.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def attempt_detail(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """Run facts and the list of node results of chosen attempts, by default each job's newest.

    Facts are reduced to the attempts before the views are built over them.
    """
    registry = tables.registry(spark, root)
    if keys is None:
        newest = F.max(F.struct("captured_at", *KEY)).alias("newest")
        keys = registry.groupBy("workspace_id", "job_id").agg(newest).select(*[f"newest.{name}" for name in KEY])
    keys = keys.select(*KEY).distinct()
    registry, invocations, nodes = (df.join(keys, KEY, "left_semi") for df in _facts_of(spark, root, keys))
    node = F.struct("resource_type", "node_name", "unique_id", "status", "execution_seconds")
    listed = facts.node_health(registry, invocations, nodes).groupBy(*KEY, "invocation_id").agg(
        F.sort_array(F.collect_list(node)).alias("nodes"))
    return facts.run_health(registry, invocations).join(listed, [*KEY, "invocation_id"], "left").select(
        *KEY, "captured_at", "capture_status", "invocation_id", "invocation_status", "elapsed_seconds",
        "total_nodes", "success_nodes", "warning_nodes", "failed_nodes", "skipped_nodes",
        F.coalesce("nodes", F.array().cast(listed.schema["nodes"].dataType)).alias("nodes"))


def fact_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys held by several rows: plain repeats, or facts that contradict each other."""
    invocations = facts.repeated_keys(tables.invocations(spark, root), merges.INVOCATION_KEY)
    nodes = facts.repeated_keys(tables.node_results(spark, root), merges.NODE_KEY)
    columns = [*merges.NODE_KEY, "rows", "distinct_rows"]
    return invocations.withColumn("unique_id", F.lit(None).cast("string")).select(
        F.lit("invocation_facts").alias("table_name"), *columns).unionByName(
        nodes.select(F.lit("node_result_facts").alias("table_name"), *columns))


def project_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed in each job's project from one complete attempt to the next."""
    nodes, invocations = tables.node_results(spark, root), tables.invocations(spark, root)
    partitions = facts.node_partitions(nodes)
    spread = nodes.repartition(partitions, *KEY, "invocation_id")
    return facts.project_changes(facts.node_health(tables.registry(spark, root), invocations, spread), invocations, partitions)
