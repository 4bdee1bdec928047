"""Upserts: the next version of a table from its current rows and a batch of new rows.

Parquet has no in-place update, so each upsert returns a new DataFrame that
the caller writes to a new location. A target row whose key has a source row
is replaced whole when the condition holds (a null condition keeps the
target); source rows with no target are appended; no target row is removed.
The source must not repeat a key, which is checked before anything is written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwarden.functions.prefilter import split_by_match
from runwarden.schemas import CAPTURE_STATUSES, KEY, RETRYABLE_STATUSES, TERMINAL_STATUSES


class DuplicateSourceKeyError(ValueError):
    """The upsert source holds a key more than once."""


def require_unique(source: DataFrame, keys: Sequence[str]) -> None:
    """Fail when ``source`` repeats a key (a distributed count, one row back at most)."""
    repeated = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1)
    if repeated.count() > 0:
        raise DuplicateSourceKeyError(f"upsert source repeats a key of ({', '.join(keys)})")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           condition: Callable[[Callable[[str], Column], Callable[[str], Column]], Column]
           | None = None, check: bool = True) -> DataFrame:
    """Replace matched target rows with the source row (when ``condition``), append the rest.

    ``condition(t, s)`` receives column accessors for the target and source
    rows. Target repeats are decided one by one. Only target rows that may match a
    source row are shuffled; the others pass straight through.
    """
    if check:
        require_unique(source, keys)
    columns = target.columns
    matching, others = split_by_match(target, source, keys)
    t = matching.alias("t")
    s = source.select(*columns).withColumn("_src", F.lit(True)).alias("s")

    def tc(name: str) -> Column:
        return F.col(f"t.{name}")

    def sc(name: str) -> Column:
        return F.col(f"s.{name}")

    matched = F.col("s._src").isNotNull()
    replace = matched if condition is None else matched & F.coalesce(condition(tc, sc),
                                                                    F.lit(False))
    joined = t.join(s, [tc(k) == sc(k) for k in keys], "left")
    kept = joined.select(*[F.when(replace, sc(c)).otherwise(tc(c)).alias(c) for c in columns])
    added = source.select(*columns).join(matching.select(*keys), list(keys), "left_anti")
    return others.unionByName(kept).unionByName(added)


def registry_replacement(t: Callable[[str], Column], s: Callable[[str], Column]) -> Column:
    """A registry row is replaced when it gains a first digest or leaves a retryable state."""
    first_digest = t("archive_sha256").isNull() & s("archive_sha256").isNotNull()
    retry = t("capture_status").isin(*RETRYABLE_STATUSES) & s("capture_status").isin(
        *CAPTURE_STATUSES)
    return first_digest | retry


def merge_registry(registry: DataFrame, rows: DataFrame) -> DataFrame:
    """The next registry: new keys inserted, replaced only by ``registry_replacement``."""
    return upsert(registry, rows, KEY, registry_replacement)


INVOCATION_KEY = [*KEY, "invocation_id"]
NODE_KEY = [*KEY, "invocation_id", "unique_id"]


def upsert_invocations(facts: DataFrame, rows: DataFrame) -> DataFrame:
    return upsert(facts, rows, INVOCATION_KEY)


def upsert_node_results(facts: DataFrame, rows: DataFrame) -> DataFrame:
    return upsert(facts, rows, NODE_KEY)


CLEANUP_CODE = "\\A[A-Z][A-Z0-9_]*\\z"


def classify_cleanup_reports(reports: DataFrame) -> DataFrame:
    """Reports with ``rejection``: null when valid, else why the report is ignored."""
    deleted = F.col("staging_deleted_at").isNotNull()
    coded = F.col("cleanup_error_code").isNotNull()
    rejection = (F.when(deleted & coded, "BOTH_OUTCOMES_SET")
                 .when(~deleted & ~coded, "NO_OUTCOME_SET")
                 .when(coded & ~F.coalesce(F.col("cleanup_error_code").rlike(CLEANUP_CODE),
                                           F.lit(False)), "CLEANUP_CODE_INVALID"))
    return reports.withColumn("rejection", rejection)


def latest_cleanup_reports(reports: DataFrame) -> DataFrame:
    """Per KEY, the valid report with the latest ``reported_at`` (ties: a deletion first)."""
    valid = classify_cleanup_reports(reports).filter(F.col("rejection").isNull())
    order = F.struct(F.col("reported_at"), F.col("staging_deleted_at").isNotNull(),
                     F.col("staging_deleted_at"), F.coalesce(F.col("cleanup_error_code"),
                                                             F.lit("")))
    payload = F.struct("staging_deleted_at", "cleanup_error_code", "reported_at")
    picked = valid.groupBy(*KEY).agg(F.max_by(payload, order).alias("_r"))
    return picked.select(*KEY, F.col("_r.staging_deleted_at").alias("report_deleted_at"),
                         F.col("_r.cleanup_error_code").alias("report_code"),
                         F.col("_r.reported_at").alias("report_at"))


def record_cleanup(registry: DataFrame, reports: DataFrame) -> DataFrame:
    """The next registry with staging deletion reports applied to terminal rows.

    Deletion: DELETED, no code, ``staging_deleted_at`` from the report.
    Failure: PENDING with the report's code. Both stamp the update time.
    Every other row and column is unchanged.
    """
    latest = latest_cleanup_reports(reports)
    joined = registry.join(latest, KEY, "left")
    applies = F.col("capture_status").isin(*TERMINAL_STATUSES) & F.col("report_at").isNotNull()
    deleted = applies & F.col("report_deleted_at").isNotNull()
    failed = applies & F.col("report_deleted_at").isNull()
    changed = {
        "staging_cleanup_status": F.when(deleted, F.lit("DELETED"))
        .when(failed, F.lit("PENDING")).otherwise(F.col("staging_cleanup_status")),
        "staging_cleanup_error_code": F.when(deleted, F.lit(None).cast("string"))
        .when(failed, F.col("report_code")).otherwise(F.col("staging_cleanup_error_code")),
        "staging_deleted_at": F.when(deleted, F.col("report_deleted_at"))
        .otherwise(F.col("staging_deleted_at")),
        "staging_cleanup_updated_at": F.when(applies, F.col("report_at"))
        .otherwise(F.col("staging_cleanup_updated_at")),
    }
    return joined.select(*[changed.get(c, F.col(c)).alias(c) for c in registry.columns])


def rejected_cleanup_reports(reports: DataFrame) -> DataFrame:
    """Reports that cannot be applied, with their KEY and the reason."""
    return classify_cleanup_reports(reports).filter(F.col("rejection").isNotNull()).select(
        *KEY, "staging_deleted_at", "cleanup_error_code", "reported_at", "rejection")
