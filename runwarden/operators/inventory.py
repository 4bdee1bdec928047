"""What the evidence store holds, judged from each archive's own address and bytes."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwarden.operators import archives
from runwarden.schemas import KEY

_COUNTS = ("repair_count", "execution_count")


def addressed(store: DataFrame, evidence_root: str) -> DataFrame:
    """Each stored archive with the key and zone that its path names, its digest and whether they agree.

    Only a path that is written exactly like the address of a valid key and digest names
    anything; for others the key and zone are null. The bytes are read once and not returned.
    """
    labels = "/".join(f"{name}=([0-9]+)" for name in KEY)
    pattern = f"\\A{re.escape(evidence_root.rstrip('/'))}/(raw|quarantine)/{labels}/sha256=([0-9a-f]{{64}})/.*\\z"

    def part(number: int):
        return F.regexp_extract("archive_path", pattern, number)

    named = store.select(
        "archive_path", "stored_at", F.sha2("content", 256).alias("archive_sha256"),
        F.octet_length("content").cast("bigint").alias("archive_bytes"), part(1).alias("zone"),
        *[part(at).try_cast("int" if name in _COUNTS else "bigint").alias(name) for at, name in enumerate(KEY, 2)],
        part(len(KEY) + 2).alias("_digest"))
    address = archives.archive_address(evidence_root, F.col("zone"), F.col("_digest"))
    exact = F.coalesce(archives.identifiers_valid() & (address == F.col("archive_path")), F.lit(False))
    judged = named.withColumn("_exact", exact)
    return judged.select(
        "archive_path", *[F.when(F.col("_exact"), F.col(name)).alias(name) for name in [*KEY, "zone"]],
        "archive_sha256", "archive_bytes", "stored_at",
        (F.col("_exact") & F.coalesce(F.col("_digest") == F.col("archive_sha256"), F.lit(False))).alias("intact"))


def evidence_inventory(store: DataFrame, registry: DataFrame, evidence_root: str) -> DataFrame:
    """Every stored archive, and whether the registry names it, names another one of its attempt, or neither."""
    recorded = registry.filter(F.col("archive_path").isNotNull())
    paths = recorded.select("archive_path").distinct().withColumn("_named", F.lit(True))
    attempts = recorded.select(*KEY).distinct().withColumn("_replaced", F.lit(True))
    registration = (F.when(F.col("_named"), "REGISTERED").when(F.col("_replaced"), "SUPERSEDED")
                    .otherwise("UNREGISTERED"))
    return addressed(store, evidence_root).join(paths, "archive_path", "left").join(attempts, KEY, "left").select(
        "archive_path", *KEY, "zone", "archive_sha256", "archive_bytes", "stored_at", "intact",
        registration.alias("registration"))


def newest_intact(inventory: DataFrame) -> DataFrame:
    """Of each attempt's intact archives the one stored last; the greatest path decides ties."""
    newest = F.max(F.struct("stored_at", "archive_path", "zone", "archive_sha256", "archive_bytes")).alias("newest")
    return inventory.filter("intact").groupBy(*KEY).agg(newest).select(*KEY, "newest.*")
