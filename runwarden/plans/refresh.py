"""Stored health tables, kept current by applying only what a sweep changed.

Run health and node health of an attempt follow from that attempt's own facts. So after a
sweep only the attempts it took up, and those with new deletion reports, are looked at
again, and only the buckets that hold them are written.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwarden.functions.prefilter import possible_matches
from runwarden.operators import facts
from runwarden.plans import sweep
from runwarden.plans.settings import DEFAULT_NOW
from runwarden.schemas import KEY
from runwarden.session import new_output_dir
from runwarden.sources import tables
from runwarden.sources.buckets import Buckets

#: Health views by name, from the registry, invocations and nodes.
VIEWS = {
    "run_health": lambda registry, invocations, nodes: facts.run_health(registry, invocations),
    "node_health": facts.node_health,
}


@dataclass(frozen=True)
class Refreshed:
    """The stored tables' next versions, and the attempts whose rows differ."""

    tables: dict[str, Buckets]
    changes: DataFrame


def stored_views(registry: DataFrame, invocations: DataFrame, nodes: DataFrame, folder: str) -> dict[str, Buckets]:
    """Build and store both health tables from scratch."""
    return {name: Buckets(tables.write_version(view(registry, invocations, nodes), f"{folder}/{name}")) for name, view in VIEWS.items()}


def refresh(stored: dict[str, Buckets], changed: DataFrame, registry: DataFrame, invocations: DataFrame,
            nodes: DataFrame, folder: str) -> Refreshed:
    """Bring the rows of the ``changed`` attempts (KEY) up to date; all others stay as stored."""
    changed = tables.write_version(changed.select(*KEY).distinct(), f"{folder}/changed_attempts")
    source = [possible_matches(table, changed, KEY).join(changed, KEY, "left_semi") for table in (registry, invocations, nodes)]
    result, differences = {}, []
    for name, view in VIEWS.items():
        new = tables.write_version(view(*source), f"{folder}/new_{name}")
        old = possible_matches(stored[name].rows(), changed, KEY).join(changed, KEY, "left_semi")
        # Equal rows of an attempt are counted on both sides; its rows differ if any count does.
        row = F.struct(*[F.col(column) for column in new.columns])
        sides = [table.select(*KEY, row.alias("_row"), F.lit(old_row).alias("_old"), F.lit(1 - old_row).alias("_new"))
                 for table, old_row in ((old, 1), (new, 0))]
        counted = sides[0].unionByName(sides[1]).groupBy(*KEY, "_row").agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
        differences.append(counted.groupBy(*KEY).agg(
            F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"), F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"),
        ).filter("_differs").select(F.lit(name).alias("view_name"), *KEY, "old_rows", "new_rows"))
        found = tables.write_version(differences[-1], f"{folder}/changes_of_{name}")
        differences[-1] = found
        result[name] = stored[name].rewritten(
            found, lambda rows, new=new, found=found: rows.join(found, KEY, "left_anti").select(*rows.columns).unionByName(
                new.join(found, KEY, "left_semi")), f"{folder}/{name}")
    return Refreshed(result, differences[0].unionByName(differences[1]))


def refresh_health(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Run a sweep and bring the stored health tables up to date; one row per attempt whose health changed."""
    inputs, folder = sweep.inputs_from_root(spark, root), new_output_dir(spark, "health")
    stored = stored_views(inputs.registry, inputs.invocations, inputs.nodes, f"{folder}/before")
    swept = sweep.run_sweep(inputs, f"{folder}/sweep", sweep.SweepConfig(now=now))
    changed = swept.outcomes.select(*KEY).unionByName(inputs.cleanup_reports.select(*KEY))
    return refresh(stored, changed, swept.registry, swept.invocations, swept.nodes, f"{folder}/after").changes
