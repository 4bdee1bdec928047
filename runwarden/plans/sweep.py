"""The collector sweep: one incremental, idempotent capture over all jobs at once.

A sweep reads the run history, the staging listing, the three fact tables,
the evidence store and the cleanup reports, and writes the next version of
each output under ``out_dir`` in this order:

1. ``store/``: new archives (the store is append-only);
2. ``invocation_facts/`` and ``node_result_facts/``: facts of new captures;
3. ``capture_registry/``: the registry with new rows merged and cleanup
   reports applied.

The fact tables and the registry are kept in buckets (``runwarden.sources.buckets``), and a
sweep writes only those that hold an attempt it changed.

The health views are then registered over the new tables, or over the old ones when a
sweep fails before it has written new ones.

Facts are written before the registry marks an attempt terminal, so an
interrupted sweep leaves at worst facts without a registry row, which the
next sweep recaptures and repairs. Running a sweep again over its own output
with the same ``now`` changes nothing. Intermediate results are written under
``out_dir`` too, which cuts their lineage: a lost executor recomputes from
those files, not from the raw inputs.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwarden import schemas
from runwarden.functions.prefilter import possible_matches
from runwarden.operators import archives, artifacts, capture, discovery, facts, merges
from runwarden.plans import health
from runwarden.plans.settings import (
    BUILD_TASK_KEY, DEFAULT_BUDGET, DEFAULT_LOOKBACK_DAYS, DEFAULT_NOW, EVIDENCE_ROOT,
    MANIFEST_SCHEMA, RUN_RESULTS_SCHEMA, STAGING_ROOT,
)
from runwarden.schemas import KEY
from runwarden.session import new_output_dir
from runwarden.sources import archive_store, tables
from runwarden.sources.buckets import Buckets
from runwarden.sources.layers import Layers
from runwarden.sources.tables import write_version


@dataclass
class SweepInputs:
    """Tables a sweep reads.

    ``store_parts`` are the evidence store's folders, save those that ``buckets`` has an index of.
    """

    job_runs: DataFrame
    staged_files: DataFrame
    registry: DataFrame
    invocations: DataFrame
    nodes: DataFrame
    store_parts: list[str]
    cleanup_reports: DataFrame
    job_run_health: DataFrame | None = None
    task_run_health: DataFrame | None = None
    #: Buckets behind ``registry``, ``invocations``, ``nodes`` and the ``store_index`` of archives that
    #: earlier sweeps stored; what is missing here begins with the rows given above. Layers take their
    #: place where many sweeps follow each other.
    buckets: dict[str, Buckets | Layers] = field(default_factory=dict)

    def bucketed(self, name: str) -> Buckets | Layers:
        if name in self.buckets:
            return self.buckets[name]
        if name == "store_index":
            empty = self.registry.sparkSession.createDataFrame([], schemas.STORE_INDEX)
            return Buckets(empty, ["archive_path"])
        return Buckets(getattr(self, name))

    def layered(self) -> SweepInputs:
        """The same tables, of which each sweep now writes only the attempts it changes."""
        names = ["registry", "invocations", "nodes", "store_index"]
        return replace(self, buckets={name: Layers(table.rows(), table.keys) for name, table in zip(names, map(self.bucketed, names))})

    def with_buckets(self, changed: dict[str, Buckets | Layers]) -> SweepInputs:
        rows = {name: table.rows() for name, table in changed.items() if name != "store_index"}
        return replace(self, buckets=self.buckets | changed, **rows)


@dataclass
class SweepConfig:
    now: datetime = DEFAULT_NOW
    lookback_days: int = DEFAULT_LOOKBACK_DAYS
    budget: int | None = None
    task_key: str = BUILD_TASK_KEY
    staging_root: str = STAGING_ROOT
    evidence_root: str = EVIDENCE_ROOT
    manifest_schema: str = MANIFEST_SCHEMA
    run_results_schema: str = RUN_RESULTS_SCHEMA


@dataclass
class SweepResult:
    """What a sweep wrote, read back from ``out_dir``."""

    out_dir: str
    backlog: DataFrame
    outcomes: DataFrame
    registry: DataFrame
    invocations: DataFrame
    nodes: DataFrame
    store_parts: list[str]
    summary: DataFrame
    buckets: dict[str, Buckets] = field(default_factory=dict)


def inputs_from_root(spark: SparkSession, root: str) -> SweepInputs:
    return SweepInputs(
        job_runs=tables.job_runs(spark, root), staged_files=tables.staged_files(spark, root),
        registry=tables.registry(spark, root), invocations=tables.invocations(spark, root),
        nodes=tables.node_results(spark, root),
        store_parts=[tables.table_path(root, "archive_store")],
        cleanup_reports=tables.cleanup_results(spark, root),
        job_run_health=health.job_run_health(spark, root),
        task_run_health=health.task_run_health(spark, root))


@dataclass
class Discovered:
    """What a sweep found: staged attempts, their runs, the capture state and the backlog."""

    attempts: DataFrame
    correlated: DataFrame
    state: DataFrame
    backlog: DataFrame


@dataclass
class Captured:
    """Outcomes of the attempts taken up, their parsed artifacts and the store with their archives."""

    parsed: artifacts.ParsedArtifacts
    outcomes: DataFrame
    store_parts: list[str]
    store_index: Buckets | Layers


def discover(inputs: SweepInputs, out_dir: str, cfg: SweepConfig, mode: str = "errorifexists",
             past_lookback: bool = False) -> Discovered:
    """Find and rank what is left to capture.

    ``past_lookback`` takes the runs that are too old for a regular sweep instead of the recent ones.
    """
    def write_version(df: DataFrame, name: str) -> DataFrame:
        return tables.write_version(df, f"{out_dir}/work/{name}", mode)

    discovery.check_lookback(cfg.lookback_days)
    discovery.check_budget(cfg.budget)
    state = write_version(facts.capture_state(inputs.registry, inputs.invocations, inputs.nodes),
                          "capture_state")
    listed = discovery.runs_past_lookback if past_lookback else discovery.listed_runs
    runs = listed(inputs.job_runs, cfg.now, cfg.lookback_days)
    tasks = discovery.tasks_of(runs, cfg.task_key)
    attempts = write_version(discovery.staged_attempts(inputs.staged_files, cfg.staging_root),
                             "staged_attempts")
    correlated = write_version(discovery.correlate_staging(attempts, runs, tasks), "correlated")
    gaps = discovery.evidence_gaps(tasks, discovery.assign_repair(tasks, runs), attempts, state,
                                   cfg.staging_root)
    incomplete = discovery.incomplete_attempts(correlated, inputs.registry, state)
    items = (gaps.select(*KEY, "task_key", "upstream_result_state", "run_start_time")
             .unionByName(incomplete.select(*KEY, F.lit(cfg.task_key).alias("task_key"),
                                            "upstream_result_state", "run_start_time")))
    backlog = write_version(
        discovery.rank_backlog(gaps, incomplete, cfg.budget).join(items, KEY, "left"), "backlog")
    return Discovered(attempts, correlated, state, backlog)


def capture_attempts(inputs: SweepInputs, attempts: DataFrame, items: DataFrame, out_dir: str,
                     cfg: SweepConfig, mode: str = "errorifexists") -> Captured:
    """Validate, pack and store the backlog ``items`` and classify each one's outcome."""
    def write_version(df: DataFrame, name: str) -> DataFrame:
        return tables.write_version(df, f"{out_dir}/work/{name}", mode)

    selected = items.select(*KEY, "kind", "task_key", "upstream_result_state")
    registry = inputs.bucketed("registry").near(selected)
    chosen = possible_matches(attempts, selected, KEY).join(
        selected.filter(F.col("kind") != "gap").select(*KEY), KEY, "left_semi")
    staged = discovery.staged_artifacts(inputs.staged_files, chosen)
    staged = write_version(staged.select(
        "*",
        (F.col("manifest").isNotNull().cast("int")
         + F.col("run_results").isNotNull().cast("int")).alias("file_count"),
        (F.coalesce(F.octet_length("manifest"), F.lit(0))
         + F.coalesce(F.octet_length("run_results"), F.lit(0))).cast("bigint")
        .alias("total_uncompressed_bytes")), "staged")
    pairs = staged.filter(F.col("error_code").isNull()).select(
        *KEY, "manifest", "run_results",
        artifacts.member_codes(F.col("manifest"), F.col("run_results")).alias("error_code"))
    parsed = artifacts.parse_artifacts(pairs, cfg.manifest_schema, cfg.run_results_schema)
    parsed_attempts = write_version(parsed.attempts, "parsed_attempts")
    packed = write_version(
        archives.pack_archives(staged.select(*KEY, "manifest", "run_results", "error_code")),
        "packed")

    # Archives first: digests that collide with the registry are never stored.
    collisions = archives.hash_conflicts(packed, registry).select(*KEY).distinct()
    zone = F.when(F.col("error_code").isNull(), "raw").otherwise("quarantine")
    candidates = (packed.join(collisions, KEY, "left_anti")
                  .join(parsed_attempts.select(*KEY, "error_code"), KEY, "left")
                  .filter(F.octet_length("archive") <= archives.MAX_ARCHIVE_BYTES)
                  .select(archives.archive_address(cfg.evidence_root, zone,
                                                   F.sha2("archive", 256)).alias("archive_path"),
                          F.col("archive").alias("content")))
    spark, index = inputs.registry.sparkSession, inputs.bucketed("store_index")
    store_outcomes = archive_store.store_archives(
        archive_store.read_store(spark, inputs.store_parts), candidates, f"{out_dir}/store", cfg.now, mode,
        index.near(candidates.select("archive_path")))
    added = spark.read.parquet(f"{out_dir}/store/index")
    index = index.rewritten(added, lambda rows: rows.unionByName(added), f"{out_dir}/store/all_indexed", mode)
    outcomes = write_version(
        capture.capture_outcomes(selected, staged, packed, parsed_attempts, registry,
                                 store_outcomes, cfg.evidence_root, cfg.now), "outcomes")
    return Captured(parsed, outcomes, [*inputs.store_parts, f"{out_dir}/store/archives"], index)


def _of_complete(rows: DataFrame, captured: Captured) -> DataFrame:
    complete = captured.outcomes.filter(F.col("capture_status") == "COMPLETE").select(*KEY)
    return rows.join(complete, KEY, "left_semi")


def merge_captured(inputs: SweepInputs, captured: Captured, out_dir: str, cfg: SweepConfig,
                   mode: str = "errorifexists", registry_name: str = "capture_registry") -> SweepInputs:
    """Write the changed buckets of the facts, then of the registry; returns the inputs with them."""
    changed = {"store_index": captured.store_index}
    for name, folder, fresh, upsert in [
            ("invocations", "invocation_facts", artifacts.invocation_rows, merges.upsert_invocations),
            ("nodes", "node_result_facts", artifacts.node_rows, merges.upsert_node_results)]:
        rows = tables.write_version(_of_complete(fresh(captured.parsed, cfg.now), captured), f"{out_dir}/work/new_{name}", mode)
        changed[name] = inputs.bucketed(name).rewritten(
            rows, lambda stored, rows=rows, upsert=upsert: upsert(stored, rows), f"{out_dir}/{folder}", mode)
    rows = capture.registry_rows(captured.outcomes)
    changed["registry"] = inputs.bucketed("registry").rewritten(
        rows, lambda stored: merges.merge_registry(stored, rows), f"{out_dir}/{registry_name}", mode)
    return inputs.with_buckets(changed)


def run_sweep(inputs: SweepInputs, out_dir: str, config: SweepConfig | None = None,
              mode: str = "errorifexists") -> SweepResult:
    """Discover, rank, capture, archive, merge and clean up; see the module docstring.

    ``mode`` is the write mode of every output; a replayed stream batch uses
    ``overwrite`` to rewrite its own folder.
    """
    cfg = config or SweepConfig()
    health.register_views(inputs.registry, inputs.invocations, inputs.nodes,
                          inputs.job_run_health, inputs.task_run_health)
    found = discover(inputs, out_dir, cfg, mode)
    captured = capture_attempts(inputs, found.attempts, found.backlog.filter("selected"), out_dir,
                                cfg, mode)
    merged = merge_captured(inputs, captured, out_dir, cfg, mode, "work/registry_merged")

    # Cleanup: apply deletion reports to terminal rows still pending.
    reports = _reports_after_capture(inputs.cleanup_reports, merged.registry)
    pending = discovery.cleanup_candidates(
        facts.capture_state(merged.registry, merged.invocations, merged.nodes))
    merged = merged.with_buckets({"registry": merged.bucketed("registry").rewritten(
        reports, lambda stored: merges.record_cleanup(stored, reports), f"{out_dir}/capture_registry", mode)})
    cleanup = (pending.select(*KEY).join(merges.latest_cleanup_reports(reports),
                                         KEY, "inner"))
    health.register_views(merged.registry, merged.invocations, merged.nodes, inputs.job_run_health,
                          inputs.task_run_health)
    summary = sweep_summary(found.correlated, found.state, found.backlog, captured.outcomes, cleanup)
    return SweepResult(out_dir, found.backlog, captured.outcomes, merged.registry, merged.invocations,
                       merged.nodes, captured.store_parts, summary, merged.buckets)


def _reports_after_capture(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Deletion reports no older than the attempt's capture; staging seen since then still exists."""
    captured = registry.groupBy(*KEY).agg(F.max("captured_at").alias("_captured_at"))
    current = reports.join(captured, KEY).filter(F.col("reported_at") >= F.col("_captured_at"))
    return current.select(reports.columns)


COUNTERS = ["discovered", "discovery_gaps", "gaps_recorded", "terminal_skipped", "attempted",
            "captured", "cleaned", "failed", "deferred"]


def sweep_summary(correlated: DataFrame, state: DataFrame, backlog: DataFrame, outcomes: DataFrame,
                  cleanup: DataFrame) -> DataFrame:
    """One row: the nine counters, the sorted codes of failures, and whether all went well."""
    def events(df: DataFrame, event, code=None) -> DataFrame:
        return df.select(F.lit(event).alias("event") if isinstance(event, str) else
                         event.alias("event"),
                         (F.lit(None).cast("string") if code is None else code).alias("code"))

    valid = correlated.filter(F.col("error_code").isNull())
    terminal = facts.terminal_keys(state)
    kind, sel = F.col("kind"), F.col("selected")
    parts = [
        events(valid, "discovered"),
        events(valid.join(terminal, KEY, "left_semi"), "terminal_skipped"),
        events(backlog.filter(kind == "gap"), "discovery_gaps"),
        events(backlog.filter((kind == "gap") & sel), "gaps_recorded"),
        events(backlog.filter(sel), "attempted"),
        events(backlog.filter(~sel), "deferred"),
        events(outcomes.filter(F.col("capture_status") == "COMPLETE"), "captured"),
        events(outcomes.filter(F.coalesce(F.col("capture_status") != "COMPLETE", F.lit(True))),
               "failed", F.col("outcome_code")),
        events(cleanup.filter(F.col("report_deleted_at").isNotNull()), "cleaned"),
        events(cleanup.filter(F.col("report_deleted_at").isNull()), "failed",
               F.col("report_code")),
    ]
    all_events = parts[0]
    for part in parts[1:]:
        all_events = all_events.unionByName(part)
    counts = all_events.agg(
        *[F.count_if(F.col("event") == name).alias(name) for name in COUNTERS],
        F.collect_set("code").alias("_codes"))
    codes = F.array_sort(F.array_distinct(F.concat(
        F.col("_codes"), F.when(F.col("deferred") > 0, F.array(F.lit("BATCH_DEFERRED")))
        .otherwise(F.array().cast("array<string>")))))
    healthy = (F.col("failed") == 0) & (F.col("deferred") == 0)
    return counts.select(*COUNTERS, codes.alias("error_codes"),
                         healthy.alias("healthy"))


def collector_sweep(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """One sweep over the tables under ``root``; returns each selected attempt's outcome."""
    result = run_sweep(inputs_from_root(spark, root), new_output_dir(spark, "sweep"),
                       SweepConfig(now=now))
    return result.outcomes.select(*KEY, "kind", "capture_status", "outcome_code", "write_row")


def sweep_summary_job(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The counters and error codes of one sweep over the tables under ``root``."""
    return run_sweep(inputs_from_root(spark, root), new_output_dir(spark, "sweep"),
                     SweepConfig(now=now)).summary


def _capture_backlog(spark: SparkSession, root: str, now: datetime,
                     budget: int | None = None) -> tuple[SweepInputs, Captured, str]:
    """Capture the backlog of the tables under ``root`` without merging it into them."""
    inputs, out, cfg = inputs_from_root(spark, root), new_output_dir(spark, "capture"), SweepConfig(now=now, budget=budget)
    found = discover(inputs, out, cfg)
    return inputs, capture_attempts(inputs, found.attempts, found.backlog.filter("selected"), out, cfg), out


def _decisions(outcomes: DataFrame, *more: str) -> DataFrame:
    return outcomes.select(*KEY, "kind", *more, "capture_status",
                           F.col("outcome_code").alias("capture_error_code"))


def sweep_outcomes(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                   budget: int | None = None) -> DataFrame:
    """What a sweep decides on each attempt it takes up, with the reason.

    The status is null where a new archive contradicts the digest on record.
    """
    return _decisions(_capture_backlog(spark, root, now, budget)[1].outcomes)


def registry_rows(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The 26-column registry rows one sweep shapes for the attempts it captures."""
    return capture.registry_rows(_capture_backlog(spark, root, now)[1].outcomes)


def merge_registry(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The registry's next version: freshly captured attempts merged into it."""
    inputs, captured, out = _capture_backlog(spark, root, now)
    return write_version(merges.merge_registry(inputs.registry, capture.registry_rows(captured.outcomes)),
                         f"{out}/capture_registry")


def backlog_drain(spark: SparkSession, root: str, budget: int = DEFAULT_BUDGET,
                  now: datetime = DEFAULT_NOW) -> DataFrame:
    """Work off the whole backlog in sweeps of ``budget`` attempts per job.

    Every item is attempted once, in its rank's order; one that fails waits for a later run.
    Each sweep starts from the tables the one before it wrote.
    """
    return drain(inputs_from_root(spark, root), new_output_dir(spark, "drain"), budget, SweepConfig(now=now))[0]


def drain(inputs: SweepInputs, out: str, budget: int, cfg: SweepConfig) -> tuple[DataFrame, SweepInputs]:
    """See ``backlog_drain``; also returns the inputs with the tables the last sweep left."""
    if budget is None:
        raise discovery.RuntimeParameterError("budget must be a positive integer")
    discovery.check_budget(budget)
    spark, inputs = inputs.registry.sparkSession, inputs.layered()
    found = discover(inputs, out, cfg)
    waiting = found.backlog.withColumn("sweep_number", F.ceil(F.col("backlog_rank") / budget).cast("int"))
    sweeps = waiting.agg(F.max("sweep_number")).first()[0] or 0
    folders = [f"{out}/sweep={number}" for number in range(1, sweeps + 1)]
    for number, folder in enumerate(folders, 1):
        captured = capture_attempts(inputs, found.attempts, waiting.filter(F.col("sweep_number") == number), folder, cfg)
        inputs = merge_captured(inputs, captured, folder, cfg)
    if not folders:
        return waiting.select(*KEY, "kind", "sweep_number", F.lit(None).cast("string").alias("capture_status"),
                              F.lit(None).cast("string").alias("capture_error_code")), inputs
    outcomes = spark.read.parquet(*[f"{folder}/work/outcomes" for folder in folders])
    return _decisions(outcomes.join(waiting.select(*KEY, "sweep_number"), KEY), "sweep_number"), inputs


def evidence_backfill(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW,
                      lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Capture what was left behind by runs too old for any scheduled sweep.

    After a long outage this saves staging that still exists and records the attempts whose
    evidence is lost.
    """
    inputs, out = inputs_from_root(spark, root), new_output_dir(spark, "backfill")
    cfg = SweepConfig(now=now, lookback_days=lookback_days)
    found = discover(inputs, out, cfg, past_lookback=True)
    captured = capture_attempts(inputs, found.attempts, found.backlog, out, cfg)
    merge_captured(inputs, captured, out, cfg)
    return _decisions(captured.outcomes.join(found.backlog.select(*KEY, "run_start_time"), KEY), "run_start_time")


def record_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """The registry's next version with the staging deletion reports applied."""
    registry = tables.registry(spark, root)
    nxt = merges.record_cleanup(registry, tables.cleanup_results(spark, root))
    return write_version(nxt, new_output_dir(spark, "capture_registry"))


def rejected_cleanup_reports(spark: SparkSession, root: str) -> DataFrame:
    """Cleanup reports that cannot be applied, with their KEY and reason."""
    return merges.rejected_cleanup_reports(tables.cleanup_results(spark, root))


def upsert_invocations(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The invocation facts' next version with this sweep's parsed invocations upserted."""
    inputs, captured, out = _capture_backlog(spark, root, now)
    fresh = _of_complete(artifacts.invocation_rows(captured.parsed, now), captured)
    return write_version(merges.upsert_invocations(inputs.invocations, fresh), f"{out}/invocation_facts")


def upsert_node_results(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The node facts' next version with the freshly parsed staged node rows upserted."""
    from runwarden.plans.artifacts import parsed_staged

    fresh = artifacts.node_rows(parsed_staged(spark, root), now)
    nxt = merges.upsert_node_results(tables.node_results(spark, root), fresh)
    return write_version(nxt, new_output_dir(spark, "node_result_facts"))
