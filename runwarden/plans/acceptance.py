"""Acceptance after a deployment: two sweeps in a row, the second of which must find nothing to add."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwarden.operators import facts
from runwarden.plans import sweep
from runwarden.plans.settings import DEFAULT_NOW
from runwarden.schemas import KEY
from runwarden.session import new_output_dir
from runwarden.sources.tables import write_version


@dataclass(frozen=True)
class Acceptance:
    """One row per attempt that the first sweep took up, with what both sweeps left of it."""

    attempts: DataFrame

    def failed(self) -> bool:
        """True when any attempt was taken up twice or isn't stored exactly once."""
        return not self.attempts.filter(~F.col("passed")).isEmpty()


def accept(inputs: sweep.SweepInputs, out_dir: str, now: datetime) -> Acceptance:
    """Run two sweeps without a budget, the second on the tables that the first wrote."""
    config, taken = sweep.SweepConfig(now=now, budget=None), []
    for name in ("first", "second"):
        folder = f"{out_dir}/{name}"
        found = sweep.discover(inputs, folder, config)
        captured = sweep.capture_attempts(inputs, found.attempts, found.backlog.filter("selected"), folder, config)
        inputs = sweep.merge_captured(inputs, captured, folder, config)
        taken.append(captured.outcomes.select(*KEY, "capture_status"))
    again = taken[1].select(*KEY).distinct().withColumn("_again", F.lit(True))
    attempts = taken[0].join(again, KEY, "left").select(
        *KEY, "capture_status", F.col("_again").isNotNull().alias("retaken"))
    complete = F.col("capture_status").eqNullSafe("COMPLETE")
    passed = ~F.col("retaken") & (F.col("registry_rows") == 1) & (~complete | facts.facts_stored_once())
    return Acceptance(write_version(facts.rows_stored(
        attempts, inputs.registry, inputs.invocations, inputs.nodes).withColumn("passed", passed), f"{out_dir}/acceptance"))


def acceptance_run(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Whether each attempt that a sweep takes up is captured once and for all."""
    return accept(sweep.inputs_from_root(spark, root), new_output_dir(spark, "acceptance"), now).attempts
