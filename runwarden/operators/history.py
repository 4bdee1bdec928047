"""How builds and their nodes fared over time: recoveries after a failure, and series of failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwarden.operators import discovery, facts
from runwarden.schemas import KEY, RUN, TASK_RUN

NODE = ["workspace_id", "job_id", "unique_id"]
FAILED_STATUSES = ["error", "fail", "runtime error"]


def build_recoveries(job_runs: DataFrame, registry: DataFrame, task_key: str) -> DataFrame:
    """How each completed run's build ended: at once, after a retry, after a repair or never.

    ``delay_seconds`` lies between the ends of the first and the last attempt.
    ``captured_attempts`` counts attempts with complete evidence. Attempts without valid
    numbers are left out, and so are runs that have no others.
    """
    runs = discovery.latest_snapshots(job_runs)
    tasks = discovery.tasks_of(runs, task_key, more=["end_time"]).filter(F.col("error_code").isNull()).select(
        *TASK_RUN, (F.col("attempt_number") + 1).alias("execution_count"), "end_time",
        discovery.task_result_state(F.col("result_state"), F.col("termination_code")).alias("state"))
    repairs = discovery.assign_repair(discovery.tasks_of(runs, task_key), runs).distinct()
    captured = registry.filter("capture_status = 'COMPLETE'").select(*TASK_RUN).distinct().withColumn("captured", F.lit(1))
    attempts = tasks.join(repairs, [*TASK_RUN, "execution_count"]).join(captured, TASK_RUN, "left")
    attempt = F.struct("repair_count", "execution_count", "task_run_id", "state", "end_time")
    by_run = attempts.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("attempts"), F.min(attempt).alias("first"), F.max(attempt).alias("last"),
        F.count("captured").alias("captured_attempts"))
    outcome = (F.when(F.col("last.state") != "success", "FAILED").when(F.col("first.state") == "success", "FIRST_TRY")
               .when(F.col("last.repair_count") > 0, "REPAIRED").otherwise("RETRIED"))
    delay = (F.unix_micros("last.end_time") - F.unix_micros("first.end_time")) / 1e6
    return by_run.select(*RUN, "attempts", F.col("first.state").alias("first_state"), F.col("last.state").alias("final_state"),
                         outcome.alias("outcome"), delay.alias("delay_seconds"), "captured_attempts")


def node_incidents(registry: DataFrame, invocations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each unbroken series of failures of a model or test, and when the node recovered.

    Attempts that skip or lack the node neither end nor lengthen a series. Rows are reduced
    to one per node and attempt first; the windows then hold one node's history, which
    grows with the runs of its job and not with the number of nodes.
    """
    attempt = [*KEY, "invocation_id"]
    times = invocations.groupBy(*attempt).agg(F.max("generated_at").alias("generated_at"))
    failed = F.coalesce(F.max(F.col("status").isin(FAILED_STATUSES)), F.lit(False))
    executions = facts.node_health(registry, invocations, nodes).filter(~F.col("status").eqNullSafe("skipped")).groupBy(
        *attempt, "unique_id").agg(failed.alias("failed")).join(times, attempt)
    history = Window.partitionBy(*NODE).orderBy("generated_at", *KEY, "invocation_id")
    placed = executions.select(
        *KEY, "invocation_id", "unique_id", "failed", "generated_at",
        (F.col("failed") & ~F.lag("failed", 1, False).over(history)).alias("begins"),
        (F.col("failed") & ~F.lead("failed", 1, False).over(history)).alias("ends"),
        F.lead("generated_at").over(history).alias("next_at"))
    numbered = placed.withColumn("incident", F.count_if("begins").over(history).cast("int"))
    return numbered.filter("failed").groupBy(*NODE, "incident").agg(
        F.count(F.lit(1)).alias("failed_attempts"),
        F.max(F.when(F.col("begins"), F.col("generated_at"))).alias("started_at"),
        F.max(F.when(F.col("ends"), F.col("generated_at"))).alias("last_failed_at"),
        F.max(F.when(F.col("ends"), F.col("next_at"))).alias("recovered_at"))
