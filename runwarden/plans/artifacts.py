"""Artifact validation and flattening of the staged files under ``root``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwarden.operators import artifacts, discovery
from runwarden.plans.settings import (
    DEFAULT_NOW, MANIFEST_SCHEMA, RUN_RESULTS_SCHEMA, STAGING_ROOT,
)
from runwarden.schemas import KEY
from runwarden.session import new_output_dir
from runwarden.sources import tables


def staged_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Artifact pairs of staged attempts that produced at least one readable file.

    ``error_code`` holds what packing the pair into one archive would report:
    a member over 50 MiB, or a missing member.
    """
    files = tables.staged_files(spark, root)
    staged = discovery.staged_artifacts(files, discovery.staged_attempts(files, STAGING_ROOT))
    return staged.filter(F.col("error_code").isNull()).select(
        *KEY, "manifest", "run_results",
        artifacts.member_codes(F.col("manifest"), F.col("run_results")).alias("error_code"))


def parsed_staged(spark: SparkSession, root: str) -> artifacts.ParsedArtifacts:
    return artifacts.parse_artifacts(staged_pairs(spark, root), MANIFEST_SCHEMA,
                                     RUN_RESULTS_SCHEMA)


def validate_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Each staged attempt with the code of its first failing rule (null: valid)."""
    return artifacts.validation_codes(parsed_staged(spark, root))


def invocations(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """One sanitized invocation fact row per staged attempt whose artifacts pass."""
    return artifacts.invocation_rows(parsed_staged(spark, root), now)


def node_results(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """One sanitized node fact row per result of every staged attempt that passes."""
    return artifacts.node_rows(parsed_staged(spark, root), now)


def phase_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Compile and execute durations of each node result."""
    return artifacts.phase_seconds(parsed_staged(spark, root))


@dataclass(frozen=True)
class Ingested:
    """What became of each staged attempt, and the fact tables written from the valid ones."""

    outcomes: DataFrame
    invocations: DataFrame
    nodes: DataFrame


def ingest(pairs: DataFrame, out_dir: str, now: datetime) -> Ingested:
    """Validate artifact pairs and write the facts of those that pass as two tables under ``out_dir``."""
    parsed = artifacts.parse_artifacts(pairs, MANIFEST_SCHEMA, RUN_RESULTS_SCHEMA)
    invocation_facts = tables.write_version(artifacts.invocation_rows(parsed, now), f"{out_dir}/invocation_facts")
    node_facts = tables.write_version(artifacts.node_rows(parsed, now), f"{out_dir}/node_result_facts")
    counts = node_facts.groupBy(*KEY).agg(F.count(F.lit(1)).alias("node_rows"))
    outcomes = parsed.attempts.join(counts, KEY, "left").select(
        *KEY, F.when(F.col("error_code").isNull(), "FLATTENED").otherwise("QUARANTINED")
        .alias("outcome"), "error_code", "invocation_id", "invocation_status", "total_nodes",
        F.coalesce(F.col("node_rows"), F.lit(0)).alias("node_rows"))
    return Ingested(outcomes, invocation_facts, node_facts)


def artifact_ingest(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Validate staged artifacts and flatten them into fact tables: one outcome row per staged attempt.

    Valid attempts become invocation and node rows in a new folder; invalid ones are
    quarantined with their code.
    """
    return ingest(staged_pairs(spark, root), new_output_dir(spark, "artifact_ingest"), now).outcomes
