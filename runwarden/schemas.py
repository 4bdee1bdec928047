"""Fixed schemas of the seeds, fact tables and run history.

The fact tables have fixed columns and no schema evolution: a job that finds a
required column missing fails instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The identity of one task attempt, in key order.
KEY = ["workspace_id", "job_id", "job_run_id", "repair_count", "task_run_id", "execution_count"]
# The identity of one job run.
RUN = ["workspace_id", "job_id", "job_run_id"]
# The identity of one task run (any repair or execution count).
TASK_RUN = ["workspace_id", "job_id", "job_run_id", "task_run_id"]

KEY_FIELDS = [
    T.StructField("workspace_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("job_run_id", T.LongType()),
    T.StructField("repair_count", T.IntegerType()),
    T.StructField("task_run_id", T.LongType()),
    T.StructField("execution_count", T.IntegerType()),
]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


def _keyed(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(KEY_FIELDS + [T.StructField(n, d) for n, d in fields])


S, L, I, D, B, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())

TAXI_SEED = _schema(
    ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS), ("trip_distance", D),
    ("fare_amount", D), ("pickup_zip", I), ("dropoff_zip", I),
)

WEATHER_SEED = _schema(
    ("station_id", S), ("station_name", S), ("observation_date", T.DateType()),
    ("min_temp_c", D), ("max_temp_c", D), ("precipitation_mm", D),
)

REGISTRY = _keyed(
    ("task_key", S), ("upstream_result_state", S), ("capture_status", S),
    ("capture_error_code", S), ("captured_at", TS), ("staging_cleanup_status", S),
    ("staging_cleanup_error_code", S), ("staging_cleanup_updated_at", TS),
    ("staging_deleted_at", TS), ("archive_path", S), ("archive_sha256", S),
    ("archive_bytes", L), ("file_count", I), ("total_uncompressed_bytes", L),
    ("invocation_id", S), ("dbt_version", S), ("adapter_type", S),
    ("manifest_schema_version", S), ("run_results_schema_version", S), ("parser_version", S),
)

INVOCATIONS = _keyed(
    ("invocation_id", S), ("generated_at", TS), ("dbt_version", S), ("adapter_type", S),
    ("command", S), ("invocation_status", S), ("elapsed_seconds", D), ("total_nodes", I),
    ("success_nodes", I), ("warning_nodes", I), ("failed_nodes", I), ("skipped_nodes", I),
    ("manifest_sha256", S), ("parser_version", S), ("ingested_at", TS),
)

NODE_RESULTS = _keyed(
    ("invocation_id", S), ("unique_id", S), ("resource_type", S), ("node_name", S),
    ("status", S), ("execution_seconds", D), ("compile_seconds", D), ("execute_seconds", D),
    ("failures", L), ("rows_affected", L), ("ingested_at", TS),
)

# Columns each fact table must hold non-null in every row.
REQUIRED_COLUMNS = {
    "capture_registry": KEY + [
        "task_key", "upstream_result_state", "capture_status", "captured_at",
        "staging_cleanup_status", "staging_cleanup_updated_at", "parser_version",
    ],
    "invocation_facts": [f.name for f in INVOCATIONS.fields],
    "node_result_facts": KEY + [
        "invocation_id", "unique_id", "resource_type", "node_name", "status",
        "execution_seconds", "ingested_at",
    ],
}

FACT_SCHEMAS = {
    "capture_registry": REGISTRY,
    "invocation_facts": INVOCATIONS,
    "node_result_facts": NODE_RESULTS,
}

TASK = T.StructType([
    T.StructField("task_key", S), T.StructField("run_id", L),
    T.StructField("attempt_number", I), T.StructField("result_state", S),
    T.StructField("termination_code", S), T.StructField("commands", T.ArrayType(S)),
    T.StructField("start_time", TS), T.StructField("end_time", TS),
])

JOB_RUNS = _schema(
    ("run_id", L), ("workspace_id", L), ("job_id", L), ("start_time", TS), ("end_time", TS),
    ("completed", B), ("tasks", T.ArrayType(TASK)),
    ("repair_history", T.ArrayType(T.StructType([
        T.StructField("task_run_ids", T.ArrayType(L))]))),
    ("observed_at", TS),
)

JOB_TIMELINE = _schema(
    ("workspace_id", S), ("job_id", S), ("run_id", S), ("period_start_time", TS),
    ("period_end_time", TS), ("result_state", S), ("termination_code", S),
    ("trigger_type", S), ("run_type", S),
)

TASK_TIMELINE = _schema(
    ("workspace_id", S), ("job_id", S), ("job_run_id", S), ("run_id", S), ("task_key", S),
    ("period_start_time", TS), ("period_end_time", TS), ("result_state", S),
    ("termination_code", S), ("termination_type", S),
)

STAGED_FILES = _schema(
    ("path", S), ("is_dir", B), ("length", L), ("modified_at", TS), ("content", T.BinaryType()),
)

STORE_INDEX = T.StructType([
    T.StructField("archive_path", T.StringType()), T.StructField("stored_sha256", T.StringType()),
    T.StructField("stored_bytes", T.LongType())])
ARCHIVE_STORE = _schema(("archive_path", S), ("content", T.BinaryType()), ("stored_at", TS))

CLEANUP_RESULTS = _keyed(
    ("staging_deleted_at", TS), ("cleanup_error_code", S), ("reported_at", TS),
)

COMPARISON_PHASES = T.StructType(
    [T.StructField("phase_order", I), T.StructField("phase", S)] + KEY_FIELDS
)

# Capture statuses. Terminal ones are never captured again.
TERMINAL_STATUSES = ["COMPLETE", "QUARANTINED", "NOT_PRODUCED"]
RETRYABLE_STATUSES = ["RETRYABLE_ERROR", "UPLOAD_FAILED"]
CAPTURE_STATUSES = TERMINAL_STATUSES + RETRYABLE_STATUSES
CLEANUP_STATUSES = ["PENDING", "DELETED"]

# Node status classes of run results, lowercase.
SUCCESS_STATUSES = ["success", "pass", "no-op"]
WARNING_STATUSES = ["warn", "partial success"]
FAILED_STATUSES = ["error", "fail", "runtime error"]
SKIPPED_STATUSES = ["skipped"]
KNOWN_NODE_STATUSES = SUCCESS_STATUSES + WARNING_STATUSES + FAILED_STATUSES + SKIPPED_STATUSES

PARSER_VERSION = "1.0.0"
