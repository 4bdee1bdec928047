"""Operational reports over the health views: top-k lists, action lists, comparisons.

Each ordering is total (ties broken by the attempt key), so results are
repeatable. Sort-with-limit plans as a top-k per partition, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwarden.functions.prefilter import possible_matches
from runwarden.operators.facts import NODE_COUNTS, problem_statuses
from runwarden.schemas import KEY, RETRYABLE_STATUSES



def key_asc() -> list:
    """The attempt key, ascending with nulls first: the tie-break of every report."""
    return [F.col(k).asc_nulls_first() for k in KEY]


def recent_runs(run_health: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most recently captured attempts with their outcome."""
    return run_health.orderBy(
        F.col("captured_at").desc_nulls_last(), *key_asc(), F.col("invocation_id").asc_nulls_first()
    ).limit(k).select(
        *KEY, "upstream_result_state", "capture_status", "staging_cleanup_status",
        "invocation_status", "failed_nodes", "warning_nodes", "elapsed_seconds", "captured_at")


def failed_attempt_evidence(run_health: DataFrame, k: int = 100) -> DataFrame:
    """Recent attempts that failed upstream or in the build, and whether evidence exists."""
    failed = ((F.col("upstream_result_state") != "success")
              | (F.col("invocation_status") == "failed"))
    return run_health.filter(F.coalesce(failed, F.lit(False))).orderBy(
        F.col("captured_at").desc_nulls_last(), *key_asc(),
        F.col("invocation_id").asc_nulls_first(),
    ).limit(k).select(
        *KEY, "upstream_result_state", "invocation_status", "failed_nodes", "capture_status",
        "capture_error_code",
        F.coalesce(F.col("capture_status") == "COMPLETE", F.lit(False)).alias("evidence_captured"),
        "captured_at")


LATEST_INVOCATION_COLUMNS = KEY + [
    "generated_at", "captured_at", "dbt_version", "adapter_type", "command",
    "upstream_result_state", "capture_status", "staging_cleanup_status", "invocation_status",
    "elapsed_seconds", *NODE_COUNTS,
]


def latest_invocations(run_health: DataFrame, k: int | None = None) -> DataFrame:
    """Run health rows newest invocation first; the first ``k`` or all of them."""
    ordered = run_health.orderBy(F.col("generated_at").desc_nulls_last(), *key_asc(),
                                 F.col("captured_at").desc_nulls_last())
    if k is not None:
        if k < 1:
            raise ValueError("k must be a positive count or None")
        ordered = ordered.limit(k)
    return ordered.select(*LATEST_INVOCATION_COLUMNS)


def captures_needing_action(run_health: DataFrame) -> DataFrame:
    """Quarantined, not produced, retryable or not yet cleaned captures, newest first."""
    status = F.col("capture_status")
    needs = (status.isin("QUARANTINED", "NOT_PRODUCED", *RETRYABLE_STATUSES)
             | ~F.coalesce(F.col("staging_cleanup_status") == "DELETED", F.lit(False)))
    return run_health.filter(needs).orderBy(
        F.col("captured_at").desc_nulls_last(), *key_asc()
    ).select(*KEY, "upstream_result_state", "capture_status", "capture_error_code",
             "staging_cleanup_status", "staging_cleanup_error_code", "captured_at")


def problem_nodes(node_health: DataFrame) -> DataFrame:
    """Warning and failed nodes of complete attempts, newest first."""
    return node_health.filter(F.col("status").isin(*problem_statuses())).orderBy(
        F.col("ingested_at").desc_nulls_last(), F.col("unique_id").asc_nulls_first(), *key_asc()
    ).select(*KEY, "resource_type", "unique_id", "status", "failures", "execution_seconds")


LOOKUP_COLUMNS = KEY + [
    "upstream_result_state", "capture_status", "capture_error_code", "staging_cleanup_status",
]


def lookup_attempts(registry: DataFrame, pairs: DataFrame) -> DataFrame:
    """Registry rows recording any (job_run_id, task_run_id) of ``pairs``.

    Rows that can't match are dropped before the join, so only few are shuffled.
    """
    pair = ["job_run_id", "task_run_id"]
    return possible_matches(registry, pairs, pair).join(pairs.select(*pair), pair, "left_semi").select(
        *LOOKUP_COLUMNS, F.col("archive_path").isNotNull().alias("archive_path_recorded"),
        "archive_sha256", "archive_bytes", "file_count", "invocation_id", "parser_version")


def lookup_by_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` (registry, run health or node health) for the given attempt keys.

    Rows that can't match are dropped before the join, so only few are shuffled.
    """
    return possible_matches(df, keys, KEY).join(keys.select(*KEY), KEY, "left_semi")


COMPARE_ATTEMPT_COLUMNS = [
    "generated_at", "captured_at", "upstream_result_state", "capture_status",
    "staging_cleanup_status", "invocation_status", "elapsed_seconds", *NODE_COUNTS,
]


def _match_phases(phases: DataFrame, facts: DataFrame) -> DataFrame:
    p = phases.alias("p")
    f = facts.withColumn("_found", F.lit(True)).alias("f")
    cond = [F.col(f"p.{k}") == F.col(f"f.{k}") for k in KEY]
    return p.join(f, cond, "left")


def compare_attempts(phases: DataFrame, run_health: DataFrame) -> DataFrame:
    """Labelled attempts side by side in phase order, each FOUND or MISSING."""
    joined = _match_phases(phases, run_health)
    found = F.coalesce(F.col("f._found"), F.lit(False))
    return joined.select(
        F.col("p.phase_order").alias("phase_order"), F.col("p.phase").alias("phase"),
        F.when(found, "FOUND").otherwise("MISSING").alias("match_status"),
        *[F.col(f"f.{c}").alias(c) for c in COMPARE_ATTEMPT_COLUMNS],
    ).orderBy(F.col("phase_order").asc_nulls_first(), F.col("captured_at").asc_nulls_first())


def compare_nodes(phases: DataFrame, node_health: DataFrame) -> DataFrame:
    """The nodes of labelled attempts side by side, by phase, resource type and name."""
    joined = _match_phases(phases, node_health)
    found = F.coalesce(F.col("f._found"), F.lit(False))
    cols = ["resource_type", "node_name", "unique_id", "status", "execution_seconds",
            "failures", "rows_affected"]
    return joined.select(
        F.col("p.phase_order").alias("phase_order"), F.col("p.phase").alias("phase"),
        F.when(found, "FOUND").otherwise("MISSING").alias("match_status"),
        *[F.col(f"f.{c}").alias(c) for c in cols],
    ).orderBy(*[F.col(c).asc_nulls_first() for c in
                ["phase_order", "resource_type", "node_name", "unique_id"]])
