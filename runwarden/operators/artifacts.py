"""Validation and flattening of build artifacts (manifest and run results JSON).

Artifacts are parsed once into Spark's ``VARIANT`` type and every rule runs as
a column expression, so an attempt's validation is a projection and the one
rule that spans results (duplicate node ids) is a window over small groups.
Results are exploded into rows; the first failing rule in document order is
the attempt's error code, and one bad result rejects the whole attempt.

Rule order (first failure wins):

1. manifest, then run results: not JSON (ARTIFACT_JSON_INVALID) or not an
   object (ARTIFACT_STRUCTURE_INVALID);
2. either ``metadata`` not an object (ARTIFACT_METADATA_MISSING);
3. either ``dbt_schema_version`` not text of 1-200 characters
   (ARTIFACT_FIELD_INVALID), then not the accepted version
   (UNSUPPORTED_ARTIFACT_SCHEMA);
4. either ``invocation_id`` not text of 1-128 (ARTIFACT_FIELD_INVALID), then
   different (INVOCATION_ID_MISMATCH);
5. ``nodes`` not an object or ``results`` not a list (ARTIFACT_STRUCTURE_INVALID);
6. per result in order: not an object (ARTIFACT_STRUCTURE_INVALID);
   ``unique_id`` not text of 1-1024 (ARTIFACT_FIELD_INVALID), then repeated
   (DUPLICATE_NODE_RESULT); ``status`` not text of 1-64
   (ARTIFACT_FIELD_INVALID), then unknown once lowercased
   (UNSUPPORTED_NODE_STATUS); a chosen compile or execute timing entry with
   two texts of which one does not parse (ARTIFACT_TIMESTAMP_INVALID);
7. results ``generated_at`` not text of 1-64 (ARTIFACT_FIELD_INVALID), then
   unparseable (ARTIFACT_TIMESTAMP_INVALID);
8. results ``dbt_version`` not text of 1-64 (ARTIFACT_FIELD_INVALID).

JSON dialect: a UTF-8 byte-order mark is skipped, bare ``NaN`` and
``Infinity`` values are accepted and read as null (every field that could hold
one treats it like a missing value), a repeated key keeps its last value, and
text after the top-level value is rejected. A file may hold strings of any length:
those that Spark's parser has no room for are read in Python, which drops
everything the rules don't read as soon as it has been parsed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runwarden.functions.barrier import BARRIER_COLUMN, optimizer_barrier
from runwarden.functions.text import parse_iso_utc, seconds_between
from runwarden.schemas import (
    FAILED_STATUSES, KEY, KNOWN_NODE_STATUSES, PARSER_VERSION, SKIPPED_STATUSES,
    SUCCESS_STATUSES, WARNING_STATUSES,
)
from runwarden.session import ensure_session_settings, work_root

MAX_MEMBER_BYTES = 50 * 1024 * 1024
COMMANDS = ["build", "run", "seed", "test", "snapshot", "source"]
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_TYPES = INTEGER_TYPES + ["FLOAT", "DOUBLE"]

#: Files from this size on can hold a string or a document too large for Spark's parser.
LARGE_FILE_BYTES = 8 * 1024 * 1024
#: Fields that the rules and the fact tables read, at any depth. Node ids are keys of objects.
_READ_FIELDS = {
    "metadata", "dbt_schema_version", "invocation_id", "generated_at", "dbt_version", "adapter_type", "nodes", "results",
    "args", "which", "elapsed_time", "unique_id", "status", "execution_time", "failures", "adapter_response",
    "rows_affected", "timing", "name", "started_at", "completed_at", "resource_type"}
#: Longer texts are invalid or cut wherever they are read, so no more of them is kept.
_TEXT_KEPT = 2_000


def _read_fields(pairs: list[tuple[str, object]]) -> dict[str, object]:
    """A parsed object without what nobody reads; objects stay, as their keys may be node ids."""
    return {key[:_TEXT_KEPT]: value[:_TEXT_KEPT] if isinstance(value, str) else value
            for key, value in pairs if key in _READ_FIELDS or isinstance(value, dict)}


def reduce_json(content: bytes | None) -> str | None:
    """The document as JSON that holds only what is read; null if it isn't valid JSON."""
    if content is None:
        return None
    try:
        document = json.loads(bytes(content).decode("utf-8-sig"), object_pairs_hook=_read_fields, parse_constant=lambda _: None)
    except (ValueError, RecursionError):
        return None
    return json.dumps(document)


@F.pandas_udf(T.StringType())
def reduced_json(contents: pd.Series) -> pd.Series:
    return contents.map(reduce_json)


# ---------------------------------------------------------------- variant helpers

def vget(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (a single field lookup, not a full walk)."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<__probe:variant>").isNotNull(),
                      F.lit(False))


def text_at(v: Column, path: str) -> Column:
    """The JSON string at ``path``; null when absent or of another type."""
    value = vget(v, path)
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def safe_text(value: Column, default: Column, max_length: int) -> Column:
    """Non-empty text cut to ``max_length``; otherwise ``default`` cut likewise."""
    chosen = F.when(F.length(value) >= 1, value).otherwise(default)
    return F.substring(chosen, 1, max_length)


_BOM = "EFBBBF"


def _text_of(raw: Column) -> Column:
    has_bom = F.hex(F.substring(raw, 1, 3)) == _BOM
    body = F.when(has_bom, F.substring(raw, 4, 2147483647)).otherwise(raw)
    return body.cast("string")


def _parsed(text: Column) -> tuple[Column, Column, Column]:
    """(variant, json_ok, root_is_object) for decoded text."""
    first = F.substring(F.trim(text, F.lit(" \t\n\r")), 1, 1)
    # The parser ignores what follows a value. Inside an array that ends with the text's own
    # digest nothing can, as no text holds its digest.
    digest = F.sha2(text, 256)
    enclosed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    alone = ((F.try_variant_get(enclosed, "$[1]", "string") == digest)
             & F.try_variant_get(enclosed, "$[2]", "variant").isNull())
    variant = vget(enclosed, "$[0]")
    ok = (text.isNotNull() & F.coalesce(F.is_valid_utf8(text), F.lit(False))
          & F.coalesce(alone, F.lit(False)))
    return F.when(ok, variant), ok, ok & (first == "{")


@dataclass
class ParsedArtifacts:
    """One parse of each attempt's artifact pair, shared by the derived jobs.

    ``attempts``: KEY, ``error_code`` (first failing rule, or the input's own
    code) and the invocation fields. ``results``: one row per run-results
    element of attempts without an earlier input error, in array order.
    ``definitions``: manifest node names and types per (KEY, unique_id).
    """

    attempts: DataFrame
    results: DataFrame
    definitions: DataFrame
    keys: list[str] = field(default_factory=lambda: list(KEY))


def member_codes(manifest: Column, run_results: Column) -> Column:
    """Archive-level codes for a pair packed as the two members of one archive."""
    return (F.when(F.octet_length(manifest) > MAX_MEMBER_BYTES,
                   F.lit("ARCHIVE_MEMBER_SIZE_EXCEEDED"))
            .when(F.octet_length(run_results) > MAX_MEMBER_BYTES,
                  F.lit("ARCHIVE_MEMBER_SIZE_EXCEEDED"))
            .when(manifest.isNull() | run_results.isNull(), F.lit("MISSING_REQUIRED_ARTIFACT")))


def _typed_text(value: Column) -> Column:
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _bounded(text: Column, max_length: int) -> Column:
    return F.when((F.length(text) >= 1) & (F.length(text) <= max_length), text)


def _number(value: Column) -> Column:
    kind = json_type(value)
    number = F.when(kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL"),
                    F.try_variant_get(value, "$", "double"))
    ok = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != float("inf")) & (number >= 0)
    return F.when(ok, number).otherwise(F.lit(0.0))


def _integer(value: Column) -> Column:
    return F.when(json_type(value).isin(*INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))


# Document fields read by validation and flattening: name -> (document, path).
_DOCUMENT_FIELDS = {
    "m_metadata": ("m", "$.metadata"),
    "r_metadata": ("r", "$.metadata"),
    "m_schema": ("m", "$.metadata.dbt_schema_version"),
    "r_schema": ("r", "$.metadata.dbt_schema_version"),
    "m_invocation": ("m", "$.metadata.invocation_id"),
    "r_invocation": ("r", "$.metadata.invocation_id"),
    "m_nodes": ("m", "$.nodes"),
    "generated": ("r", "$.metadata.generated_at"),
    "version": ("r", "$.metadata.dbt_version"),
    "adapter": ("m", "$.metadata.adapter_type"),
    "which": ("r", "$.args.which"),
    "elapsed": ("r", "$.elapsed_time"),
}


def parse_artifacts(pairs: DataFrame, manifest_schema: str,
                    run_results_schema: str, materialize: bool = True,
                    keys: Sequence[str] = tuple(KEY)) -> ParsedArtifacts:
    """Parse and validate artifact pairs.

    ``pairs`` has ``keys`` (KEY unless one attempt has several pairs), ``manifest`` and ``run_results`` (bytes) and
    ``error_code``, a code found before parsing (such as a missing member);
    rows carrying one keep it and are not parsed further. The work is split
    into successive projections so each value is extracted once.

    With ``materialize`` the parsed documents are checkpointed to the
    session's checkpoint folder: attempts, result rows and node definitions
    all derive from them, so each file is read and parsed once, and a lost
    executor recomputes from the checkpoint instead of from the raw files.
    """
    ensure_session_settings(pairs.sparkSession)
    base = pairs.select(*keys, "manifest", "run_results", F.col("error_code").alias("input_code"),
                        F.when(F.col("error_code").isNull(), _text_of(F.col("manifest")))
                        .alias("m_text"),
                        F.when(F.col("error_code").isNull(), _text_of(F.col("run_results")))
                        .alias("r_text"))
    base = optimizer_barrier(base)
    # Bare non-finite numbers and very large files are rare: only their rows go through Python.
    unusual = F.lit(False)
    for text in ("m_text", "r_text"):
        unusual |= F.coalesce(F.col(text).rlike("NaN|Infinity") | (F.octet_length(text) >= LARGE_FILE_BYTES), F.lit(False))
    base = base.filter(~unusual).unionByName(
        base.filter(unusual).withColumn("m_text", reduced_json("manifest")).withColumn("r_text", reduced_json("run_results")))

    m, m_ok, m_obj = _parsed(F.col("m_text"))
    r, r_ok, r_obj = _parsed(F.col("r_text"))
    docs = base.drop(BARRIER_COLUMN).select(
                       *keys, "input_code", "manifest", m.alias("m"), r.alias("r"),
                       m_ok.alias("m_ok"), m_obj.alias("m_obj"),
                       r_ok.alias("r_ok"), r_obj.alias("r_obj"))
    docs = docs.select("*", *[vget(F.col(doc), path).alias(name)
                              for name, (doc, path) in _DOCUMENT_FIELDS.items()],
                       F.try_variant_get(F.col("r"), "$.results", "array<variant>")
                       .alias("results"))
    texts = ["m_schema", "r_schema", "m_invocation", "r_invocation", "generated", "version",
             "adapter", "which"]
    docs = docs.select(
        *keys, "input_code", "manifest", "m", "m_ok", "m_obj", "r_ok", "r_obj", "results",
        is_object(F.col("m_metadata")).alias("m_metadata_obj"),
        is_object(F.col("r_metadata")).alias("r_metadata_obj"),
        is_object(F.col("m_nodes")).alias("m_nodes_obj"),
        _number(F.col("elapsed")).alias("elapsed_seconds"),
        *[_typed_text(F.col(c)).alias(c) for c in texts])
    limits = {"m_schema": 200, "r_schema": 200, "m_invocation": 128, "r_invocation": 128,
              "generated": 64, "version": 64}
    docs = docs.select("*", *[_bounded(F.col(c), n).alias(f"{c}_ok") for c, n in limits.items()],
                       parse_iso_utc(_bounded(F.col("generated"), 64)).alias("generated_at"))
    c = F.col
    document_code = (
        F.when(c("input_code").isNotNull(), c("input_code"))
        .when(~c("m_ok"), "ARTIFACT_JSON_INVALID")
        .when(~c("m_obj"), "ARTIFACT_STRUCTURE_INVALID")
        .when(~c("r_ok"), "ARTIFACT_JSON_INVALID")
        .when(~c("r_obj"), "ARTIFACT_STRUCTURE_INVALID")
        .when(~c("m_metadata_obj") | ~c("r_metadata_obj"), "ARTIFACT_METADATA_MISSING")
        .when(c("m_schema_ok").isNull() | c("r_schema_ok").isNull(), "ARTIFACT_FIELD_INVALID")
        .when((c("m_schema_ok") != manifest_schema) | (c("r_schema_ok") != run_results_schema),
              "UNSUPPORTED_ARTIFACT_SCHEMA")
        .when(c("m_invocation_ok").isNull() | c("r_invocation_ok").isNull(),
              "ARTIFACT_FIELD_INVALID")
        .when(c("m_invocation_ok") != c("r_invocation_ok"), "INVOCATION_ID_MISMATCH")
        .when(~c("m_nodes_obj") | c("results").isNull(), "ARTIFACT_STRUCTURE_INVALID")
    )
    trailing_code = (F.when(c("generated_ok").isNull(), "ARTIFACT_FIELD_INVALID")
                     .when(c("generated_at").isNull(), "ARTIFACT_TIMESTAMP_INVALID")
                     .when(c("version_ok").isNull(), "ARTIFACT_FIELD_INVALID"))
    which = safe_text(c("which"), F.lit("unknown"), 64)
    docs = docs.select(
        *keys, "m", "results", document_code.alias("document_code"),
        trailing_code.alias("trailing_code"), c("r_invocation_ok").alias("invocation_id"),
        "generated_at", c("version_ok").alias("dbt_version"),
        safe_text(c("adapter"), F.lit("unknown"), 64).alias("adapter_type"),
        F.when(F.lower(which).isin(*COMMANDS), F.lower(which)).otherwise("unknown")
        .alias("command"),
        "elapsed_seconds", F.sha2(c("manifest"), 256).alias("manifest_sha256"),
        c("m_schema_ok").alias("manifest_schema_version"),
        c("r_schema_ok").alias("run_results_schema_version"))
    docs = optimizer_barrier(docs)
    if materialize:
        work_root(docs.sparkSession)
        docs = docs.checkpoint(eager=True)

    # Explode only documents that passed, by nulling the others' arrays. A
    # filter here would be pushed below the projections above and inline
    # every extracted field into one enormous predicate.
    passed = c("document_code").isNull()
    exploded = docs.select(*keys, F.posexplode(F.when(passed, c("results")))
                           .alias("pos", "res"))
    results_df = _result_rows(exploded, keys)
    first_error = results_df.groupBy(*keys).agg(
        F.min_by("result_code", F.when(c("result_code").isNotNull(), c("pos")))
        .alias("result_code"),
        F.count(F.lit(1)).alias("total_nodes"),
        *[F.count_if(c("status").isin(*statuses)).alias(name) for name, statuses in [
            ("success_nodes", SUCCESS_STATUSES), ("warning_nodes", WARNING_STATUSES),
            ("failed_nodes", FAILED_STATUSES), ("skipped_nodes", SKIPPED_STATUSES)]])
    counts = ["total_nodes", "success_nodes", "warning_nodes", "failed_nodes", "skipped_nodes"]
    attempts = docs.drop("m", "results", BARRIER_COLUMN).join(first_error, list(keys), "left").select(
        *keys,
        F.coalesce("document_code", "result_code", "trailing_code").alias("error_code"),
        "invocation_id", "generated_at", "dbt_version", "adapter_type", "command",
        "elapsed_seconds", *[F.coalesce(c(n), F.lit(0)).cast("int").alias(n) for n in counts],
        "manifest_sha256", "manifest_schema_version", "run_results_schema_version")
    attempts = attempts.withColumn(
        "invocation_status",
        F.when(c("failed_nodes") > 0, "failed").when(c("warning_nodes") > 0, "warning")
        .otherwise("success"))

    definitions = docs.select(
        *keys, F.explode(F.when(passed, F.try_variant_get(c("m"), "$.nodes",
                                                          "map<string,variant>")))
        .alias("unique_id", "definition"))
    definitions = definitions.select(
        *keys, "unique_id", vget(c("definition"), "$.resource_type").alias("rt"),
        vget(c("definition"), "$.name").alias("nm"))
    definitions = definitions.select(*keys, "unique_id",
                                     _typed_text(c("rt")).alias("resource_type_raw"),
                                     _typed_text(c("nm")).alias("name_raw"))
    return ParsedArtifacts(attempts, results_df, definitions, list(keys))


_TIMING_FIELDS = "struct<name:variant,started_at:variant,completed_at:variant>"


def _first_timing(timing: Column, name: str) -> Column:
    """The first timing entry (an object) whose ``name`` is exactly ``name``, as a struct."""
    entries = F.transform(F.try_variant_get(timing, "$", "array<variant>"),
                          lambda x: F.try_variant_get(x, "$", _TIMING_FIELDS))
    chosen = F.filter(entries, lambda e: _typed_text(e["name"]) == name)
    return F.try_element_at(chosen, F.lit(1))


def _timing_columns(entry: str) -> tuple[Column, Column]:
    """(seconds, parse_error) of a chosen timing entry's started/completed texts."""
    started, completed = F.col(f"{entry}_start"), F.col(f"{entry}_end")
    both = started.isNotNull() & completed.isNotNull()
    s, e = F.col(f"{entry}_start_ts"), F.col(f"{entry}_end_ts")
    error = both & (s.isNull() | e.isNull())
    seconds = F.when(both & ~error, F.greatest(seconds_between(s, e), F.lit(0.0)))
    return seconds, F.coalesce(error, F.lit(False))


_RESULT_FIELDS = ("struct<unique_id:variant,status:variant,execution_time:variant,"
                  "failures:variant,adapter_response:variant,timing:variant>")


def _result_rows(exploded: DataFrame, keys: Sequence[str]) -> DataFrame:
    # One cast reads every field a result needs; it is null when the element
    # is not an object.
    rows = exploded.select(*keys, "pos", F.try_variant_get(F.col("res"), "$", _RESULT_FIELDS)
                           .alias("r"))
    rows = rows.select(
        *keys, "pos", F.col("r").isNotNull().alias("is_object"),
        F.col("r.unique_id").alias("uid_v"), F.col("r.status").alias("status_v"),
        F.col("r.execution_time").alias("exec_v"), F.col("r.failures").alias("fail_v"),
        vget(F.col("r.adapter_response"), "$.rows_affected").alias("rows_v"),
        _first_timing(F.col("r.timing"), "compile").alias("compile_entry"),
        _first_timing(F.col("r.timing"), "execute").alias("execute_entry"))
    rows = rows.select(
        *keys, "pos", "is_object",
        _bounded(_typed_text(F.col("uid_v")), 1024).alias("unique_id"),
        _bounded(_typed_text(F.col("status_v")), 64).alias("status_text"),
        _number(F.col("exec_v")).alias("execution_seconds"),
        _integer(F.col("fail_v")).alias("failures"),
        _integer(F.col("rows_v")).alias("rows_affected"),
        *[_typed_text(F.col(f"{e}_entry.{p}_at")).alias(f"{e}_{a}")
          for e in ["compile", "execute"] for p, a in [("started", "start"),
                                                       ("completed", "end")]])
    rows = optimizer_barrier(rows).select(
        *keys, "pos", "is_object", "unique_id", "status_text", "execution_seconds", "failures",
        "rows_affected", "compile_start", "compile_end", "execute_start", "execute_end",
        *[parse_iso_utc(F.col(f"{e}_{a}")).alias(f"{e}_{a}_ts")
          for e in ["compile", "execute"] for a in ["start", "end"]])
    compile_s, compile_err = _timing_columns("compile")
    execute_s, execute_err = _timing_columns("execute")
    rows = rows.select(
        *keys, "pos", "is_object", "unique_id", F.lower("status_text").alias("status"),
        F.col("status_text").isNull().alias("status_invalid"), "execution_seconds",
        compile_s.alias("compile_seconds"), execute_s.alias("execute_seconds"),
        compile_err.alias("compile_error"), execute_err.alias("execute_error"),
        "failures", "rows_affected")
    first_pos = F.min("pos").over(Window.partitionBy(*keys, "unique_id"))
    code = (F.when(~F.col("is_object"), "ARTIFACT_STRUCTURE_INVALID")
            .when(F.col("unique_id").isNull(), "ARTIFACT_FIELD_INVALID")
            .when(first_pos < F.col("pos"), "DUPLICATE_NODE_RESULT")
            .when(F.col("status_invalid"), "ARTIFACT_FIELD_INVALID")
            .when(~F.col("status").isin(*KNOWN_NODE_STATUSES), "UNSUPPORTED_NODE_STATUS")
            .when(F.col("compile_error") | F.col("execute_error"), "ARTIFACT_TIMESTAMP_INVALID"))
    return rows.withColumn("result_code", code).drop("status_invalid", "compile_error",
                                                     "execute_error", "is_object")


def validation_codes(parsed: ParsedArtifacts) -> DataFrame:
    """KEY and the first failing rule's code (null when the attempt passes)."""
    return parsed.attempts.select(*KEY, "error_code")


def invocation_rows(parsed: ParsedArtifacts, now: datetime) -> DataFrame:
    """One invocation fact row per attempt that passes validation."""
    ok = parsed.attempts.filter(F.col("error_code").isNull())
    return ok.select(
        *parsed.keys, "invocation_id", "generated_at", "dbt_version", "adapter_type", "command",
        "invocation_status", "elapsed_seconds", "total_nodes", "success_nodes", "warning_nodes",
        "failed_nodes", "skipped_nodes", "manifest_sha256",
        F.lit(PARSER_VERSION).alias("parser_version"), F.lit(now).cast("timestamp")
        .alias("ingested_at"))


def node_rows(parsed: ParsedArtifacts, now: datetime) -> DataFrame:
    """One node fact row per result of every attempt that passes validation."""
    ok = parsed.attempts.filter(F.col("error_code").isNull()).select(*parsed.keys, "invocation_id")
    rows = (parsed.results.join(ok, parsed.keys, "inner")
            .join(parsed.definitions, [*parsed.keys, "unique_id"], "left"))
    return rows.select(
        *parsed.keys, "invocation_id", "unique_id",
        safe_text(F.col("resource_type_raw"), F.lit("unknown"), 64).alias("resource_type"),
        safe_text(F.col("name_raw"), F.col("unique_id"), 512).alias("node_name"),
        "status", "execution_seconds", "compile_seconds", "execute_seconds", "failures",
        "rows_affected", F.lit(now).cast("timestamp").alias("ingested_at"))


def phase_seconds(parsed: ParsedArtifacts) -> DataFrame:
    """Compile and execute seconds of each node result of a passing attempt."""
    ok = parsed.attempts.filter(F.col("error_code").isNull()).select(*KEY)
    return parsed.results.join(ok, KEY, "left_semi").select(
        *KEY, "unique_id", "compile_seconds", "execute_seconds")
