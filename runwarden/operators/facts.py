"""Joins and audits over the three fact tables: registry, invocations, node results.

All joins are equi-joins on the attempt ``KEY`` (plus the invocation id where
it identifies a row). The key includes the task run id, so join keys spread
evenly even when one job owns a large share of the attempts. Counts are
aggregated before they are joined, so a join never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwarden.functions.ranking import number_within
from runwarden.operators.merges import NODE_KEY
from runwarden.schemas import (
    CLEANUP_STATUSES, FAILED_STATUSES, KEY, RETRYABLE_STATUSES, WARNING_STATUSES,
)

INVOCATION_FACT_COLUMNS = [
    "invocation_id", "generated_at", "dbt_version", "adapter_type", "command",
    "invocation_status", "elapsed_seconds", "total_nodes", "success_nodes", "warning_nodes",
    "failed_nodes", "skipped_nodes",
]

RUN_HEALTH_COLUMNS = KEY + [
    "task_key", "upstream_result_state", "capture_status", "capture_error_code", "captured_at",
    "staging_cleanup_status", "staging_cleanup_error_code", "staging_cleanup_updated_at",
    "staging_deleted_at", "archive_sha256",
] + INVOCATION_FACT_COLUMNS

#: Node rows that a task can sort in little memory.
ROWS_PER_PARTITION = 200_000

NODE_COUNTS = ["total_nodes", "success_nodes", "warning_nodes", "failed_nodes", "skipped_nodes"]


def complete_facts(invocations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct (KEY, invocation_id, total_nodes) whose stored node rows equal the total.

    Node rows are counted per (KEY, invocation_id) first, repeats included;
    an invocation with no node rows matches a total of 0.
    """
    counted = nodes.groupBy(*KEY, "invocation_id").agg(F.count(F.lit(1)).alias("node_rows"))
    declared = invocations.select(*KEY, "invocation_id", "total_nodes").distinct()
    return (declared.join(counted, [*KEY, "invocation_id"], "left")
            .filter(F.coalesce(F.col("node_rows"), F.lit(0)) == F.col("total_nodes"))
            .select(*KEY, "invocation_id", "total_nodes"))


def complete_invocations(invocations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct (KEY, invocation_id) with a ``complete_facts`` row."""
    return complete_facts(invocations, nodes).select(*KEY, "invocation_id").distinct()


def run_health(registry: DataFrame, invocations: DataFrame) -> DataFrame:
    """Every registry row with its invocation facts (left join on KEY and invocation id).

    A null registry invocation id never matches; a registry row matching two
    invocation rows appears twice. ``invocation_id`` comes from the facts.
    """
    r = registry.alias("r")
    i = invocations.alias("i")
    cond = [F.col(f"r.{k}") == F.col(f"i.{k}") for k in KEY]
    cond.append(F.col("r.invocation_id") == F.col("i.invocation_id"))
    joined = r.join(i, cond, "left")
    registry_cols = [F.col(f"r.{c}").alias(c) for c in RUN_HEALTH_COLUMNS[:16]]
    fact_cols = [F.col(f"i.{c}").alias(c) for c in INVOCATION_FACT_COLUMNS]
    return joined.select(*registry_cols, *fact_cols)


def qualifying_complete(registry: DataFrame) -> DataFrame:
    """Distinct (KEY, invocation_id) of COMPLETE, hashed registry rows."""
    return (registry.filter((F.col("capture_status") == "COMPLETE")
                            & F.col("archive_sha256").isNotNull()
                            & F.col("invocation_id").isNotNull())
            .select(*KEY, "invocation_id").distinct())


def node_health(registry: DataFrame, invocations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Node facts of COMPLETE, hashed attempts whose stored node count matches.

    Semi-joins keep every node row once, however many registry rows qualify.
    """
    keys = [*KEY, "invocation_id"]
    return (nodes.join(qualifying_complete(registry), keys, "left_semi")
            .join(complete_invocations(invocations, nodes), keys, "left_semi"))


def capture_state(registry: DataFrame, invocations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every registry row with ``is_terminal`` (all registry columns kept).

    Terminal: NOT_PRODUCED; hashed QUARANTINED; or hashed COMPLETE whose
    invocation passes ``complete_facts``. COMPLETE with a missing node and the
    retryable statuses are not terminal, so they are captured again.
    """
    complete = complete_invocations(invocations, nodes).withColumn("_complete", F.lit(True))
    status = F.col("capture_status")
    hashed = F.col("archive_sha256").isNotNull()
    terminal = (
        (status == "NOT_PRODUCED")
        | ((status == "QUARANTINED") & hashed)
        | ((status == "COMPLETE") & hashed & F.col("invocation_id").isNotNull()
           & F.coalesce(F.col("_complete"), F.lit(False)))
    )
    return (registry.join(complete, [*KEY, "invocation_id"], "left")
            .withColumn("is_terminal", F.coalesce(terminal, F.lit(False)))
            .drop("_complete"))


CAPTURE_STATE_COLUMNS = KEY + [
    "task_key", "upstream_result_state", "capture_status", "captured_at",
    "staging_cleanup_status", "is_terminal",
]


def terminal_keys(state: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct ``columns`` (default KEY) of terminal capture_state rows."""
    return state.filter(F.col("is_terminal")).select(*(columns or KEY)).distinct()


def registry_violations(registry: DataFrame) -> DataFrame:
    """(KEY, error_code, rows): keys recorded twice, and unknown cleanup statuses."""
    valid_cleanup = F.coalesce(F.col("staging_cleanup_status").isin(*CLEANUP_STATUSES),
                               F.lit(False))
    counts = registry.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(~valid_cleanup).alias("_invalid"))
    return counts.selectExpr(
        *KEY,
        "stack(2, 'DUPLICATE_REGISTRY_KEY', if(_rows > 1, _rows, null),"
        " 'STAGING_CLEANUP_STATE_INVALID', if(_invalid > 0, _invalid, null))"
        " as (error_code, rows)",
    ).filter(F.col("rows").isNotNull())


def rows_stored(keys: DataFrame, registry: DataFrame, invocations: DataFrame, nodes: DataFrame) -> DataFrame:
    """``keys`` with the numbers of rows that each table holds for them, 0 when there are none."""
    reg = registry.groupBy(*KEY).agg(F.count(F.lit(1)).alias("registry_rows"))
    inv = invocations.groupBy(*KEY).agg(F.count(F.lit(1)).alias("invocation_rows"))
    nod = nodes.groupBy(*KEY).agg(F.count(F.lit(1)).alias("node_rows"),
                                  F.count_distinct("unique_id").alias("distinct_node_ids"))
    counts = ["registry_rows", "invocation_rows", "node_rows", "distinct_node_ids"]
    return keys.join(reg, KEY, "left").join(inv, KEY, "left").join(nod, KEY, "left").select(
        *keys.columns, *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in counts])


def facts_stored_once() -> Column:
    """Whether the counts of ``rows_stored`` are those of one whole capture."""
    return ((F.col("invocation_rows") == 1) & (F.col("node_rows") > 0)
            & (F.col("node_rows") == F.col("distinct_node_ids")))


def idempotency_audit(registry: DataFrame, invocations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per KEY with a COMPLETE row: registry, invocation and node row counts, and a verdict."""
    complete_keys = registry.filter(F.col("capture_status") == "COMPLETE").select(*KEY).distinct()
    return rows_stored(complete_keys, registry, invocations, nodes).withColumn(
        "passed", (F.col("registry_rows") == 1) & facts_stored_once())


def acceptance_check(registry: DataFrame) -> DataFrame:
    """Whether each registry row meets the bar of a normal successful capture."""
    c = F.col
    accepted = ((c("capture_status") == "COMPLETE") & c("capture_error_code").isNull()
                & (c("staging_cleanup_status") == "DELETED") & c("archive_path").isNotNull()
                & c("archive_sha256").isNotNull() & c("invocation_id").isNotNull()
                & (c("file_count") == 2))
    for k in KEY:
        accepted = accepted & c(k).isNotNull()
    return registry.select(*KEY, "capture_status",
                           F.coalesce(accepted, F.lit(False)).alias("accepted"))


def terminal_capture_audit(registry: DataFrame) -> DataFrame:
    """Per KEY: registry rows and the smallest status and code (code-point order)."""
    return registry.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("capture_status").alias("capture_status"),
        F.min("capture_error_code").alias("capture_error_code"))


def attempt_shape(node_health_df: DataFrame) -> DataFrame:
    """Seeds, models and tests per complete attempt, and rows the seeds loaded."""
    rt = F.col("resource_type")
    return node_health_df.groupBy(*KEY, "invocation_id").agg(
        F.count_if(rt == "seed").alias("seeds"),
        F.count_if(rt == "model").alias("models"),
        F.count_if(rt == "test").alias("tests"),
        F.sum(F.when(rt == "seed", F.col("rows_affected"))).cast("bigint")
        .alias("seed_rows_affected"))


def node_duration_summary(node_health_df: DataFrame) -> DataFrame:
    """Per job and node: executions, mean and longest run time, failures."""
    return node_health_df.groupBy("workspace_id", "job_id", "unique_id").agg(
        F.count(F.lit(1)).alias("executions"),
        F.avg("execution_seconds").alias("avg_execution_seconds"),
        F.max("execution_seconds").alias("max_execution_seconds"),
        F.count_if(F.col("status").isin(*FAILED_STATUSES)).alias("failed"))


def facts_needing_repair(registry: DataFrame, invocations: DataFrame,
                         nodes: DataFrame) -> DataFrame:
    """Attempts an interrupted capture left inconsistent, with the reason."""
    orphan = (invocations.join(registry.select(*KEY), KEY, "left_anti")
              .select(*KEY, "invocation_id", F.lit("NO_REGISTRY_ROW").alias("reason")))
    short = (qualifying_complete(registry)
             .join(complete_invocations(invocations, nodes), [*KEY, "invocation_id"], "left_anti")
             .select(*KEY, "invocation_id", F.lit("NODE_COUNT_MISMATCH").alias("reason")))
    return orphan.unionByName(short).distinct()


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def sentinel_hits(df: DataFrame, table_name: str, sentinel: str) -> DataFrame:
    """(table_name, column_name, rows) for string columns holding ``sentinel``."""
    cols = string_columns(df)
    counts = df.agg(*[F.count_if(F.col(c).contains(sentinel)).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return (counts.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, rows)")
            .filter(F.col("rows") > 0)
            .select(F.lit(table_name).alias("table_name"), "column_name", "rows"))


def required_null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each required column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return (counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)")
            .select(F.lit(table_name).alias("table_name"), "column_name", "null_rows"))


def is_retryable(status: Column) -> Column:
    return status.isin(*RETRYABLE_STATUSES)


def error_breakdown(registry: DataFrame) -> DataFrame:
    """Attempts per capture status and code and cleanup status and code, largest first."""
    cols = ["capture_status", "capture_error_code", "staging_cleanup_status",
            "staging_cleanup_error_code"]
    return (registry.groupBy(*cols).agg(F.count(F.lit(1)).alias("attempts"))
            .orderBy(F.col("attempts").desc(), *[F.col(c).asc_nulls_first() for c in cols]))


def unresolved_count(registry: DataFrame) -> DataFrame:
    """Registry rows still retryable or awaiting staging cleanup (one row)."""
    unresolved = is_retryable(F.col("capture_status")) | (F.col("staging_cleanup_status")
                                                          == "PENDING")
    return registry.agg(F.count_if(F.coalesce(unresolved, F.lit(False))).alias("unresolved"))


def problem_statuses() -> list[str]:
    return WARNING_STATUSES + FAILED_STATUSES


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that several rows hold, with the number of rows and of different rows.

    Nulls equal each other, in keys and in rows. Whole rows are only compared for such keys.
    """
    held = df.groupBy(*keys).agg(F.count("*").alias("rows")).filter("rows > 1")
    r, h = df.alias("r"), held.alias("h")
    rows = r.join(h, [F.col(f"r.{k}").eqNullSafe(F.col(f"h.{k}")) for k in keys], "left_semi")
    same = rows.groupBy(*df.columns).agg(F.count("*").alias("_same"))
    return same.groupBy(*keys).agg(F.sum("_same").alias("rows"), F.count("*").alias("distinct_rows"))


def node_partitions(nodes: DataFrame) -> int:
    """How many partitions keep the sorts of a task small.

    Node rows compress so well that partitions sized by their shuffled bytes hold too many of them.
    """
    return nodes.count() // ROWS_PER_PARTITION + 1


def project_changes(node_health_df: DataFrame, invocations: DataFrame, partitions: int | None = None) -> DataFrame:
    """How each complete attempt's nodes differ from those of the job's attempt before it.

    Counts nodes added and removed, nodes whose statuses changed and seeds that loaded another
    number of rows. A job's first attempt has nulls. Attempts are numbered per job; each
    node then meets its own earlier state by number, so no window holds a job's nodes.
    With ``partitions`` they meet in so many; see ``node_partitions``.
    """
    attempt, job = [*KEY, "invocation_id"], ["workspace_id", "job_id"]
    times = invocations.groupBy(*attempt).agg(F.max("generated_at").alias("generated_at"))
    order = [F.col(name).asc_nulls_first() for name in ["generated_at", *attempt]]
    attempts = number_within(node_health_df.select(*attempt).distinct().join(times, attempt), job,
                             F.date_trunc("day", "generated_at"), order, "number")

    def values(name: str) -> Column:  # a struct keeps nulls, which a set of plain values drops
        return F.sort_array(F.collect_set(F.struct(name)))

    nodes = node_health_df.groupBy(*attempt, "unique_id").agg(
        values("status").alias("statuses"), values("rows_affected").alias("loaded"),
        F.max(F.coalesce(F.col("resource_type") == "seed", F.lit(False))).alias("seed"))
    nodes = nodes.join(attempts.select(*attempt, "number"), attempt).select(
        *job, "number", "unique_id", F.struct("statuses", "loaded", "seed").alias("node"))
    sides = nodes.withColumn("later", F.lit(True)).unionByName(
        nodes.withColumn("number", F.col("number") + 1).withColumn("later", F.lit(False)))
    if partitions:
        sides = sides.repartition(partitions, *job, "number", "unique_id")
    pairs = sides.groupBy(*job, "number", "unique_id").agg(
        F.first(F.when(F.col("later"), F.col("node")), ignorenulls=True).alias("now"),
        F.first(F.when(~F.col("later"), F.col("node")), ignorenulls=True).alias("then"))
    both = F.col("now").isNotNull() & F.col("then").isNotNull()
    counts = {"nodes_added": F.col("then").isNull(), "nodes_removed": F.col("now").isNull(),
              "status_changed": both & (F.col("now.statuses") != F.col("then.statuses")),
              "seed_rows_changed": both & F.col("now.seed") & F.col("then.seed")
              & (F.col("now.loaded") != F.col("then.loaded"))}
    changes = pairs.groupBy(*job, "number").agg(*[F.count_if(test).alias(name) for name, test in counts.items()])
    before = attempts.select(*job, (F.col("number") + 1).alias("number"),
                             F.col("invocation_id").alias("previous_invocation_id"))
    return attempts.join(changes, [*job, "number"]).join(before, [*job, "number"], "left").select(
        *attempt, "generated_at", "previous_invocation_id",
        *[F.when(F.col("previous_invocation_id").isNotNull(), F.col(name)).alias(name) for name in counts])


def node_fact_differences(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Nodes on which stored facts disagree with rebuilt ones, and how.

    MISSING: not stored; UNEXPECTED: stored only; REPEATED: stored more than once; DIFFERENT:
    type, name or status differs, or the run time by over a microsecond.
    """
    compared = ["resource_type", "node_name", "status", "execution_seconds"]
    sides = rebuilt.select(*NODE_KEY, *compared, F.lit(True).alias("fresh")).unionByName(
        stored.select(*NODE_KEY, *compared, F.lit(False).alias("fresh")))
    nodes = sides.groupBy(*NODE_KEY).agg(
        F.first(F.when(F.col("fresh"), F.struct(*compared)), ignorenulls=True).alias("new"),
        F.first(F.when(~F.col("fresh"), F.struct(*compared)), ignorenulls=True).alias("old"),
        F.count_if(~F.col("fresh")).alias("copies"))
    same = F.coalesce(F.abs(F.col("new.execution_seconds") - F.col("old.execution_seconds")) <= 0.000001, F.lit(False))
    for name in compared[:3]:
        same &= F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
    difference = (F.when(F.col("old").isNull(), "MISSING").when(F.col("new").isNull(), "UNEXPECTED")
                  .when(F.col("copies") > 1, "REPEATED").when(~same, "DIFFERENT"))
    return nodes.select(*NODE_KEY, difference.alias("difference")).filter("difference is not null")
