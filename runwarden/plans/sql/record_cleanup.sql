-- The registry with the latest valid staging deletion report applied to terminal rows.
WITH valid AS (
    SELECT * FROM cleanup_results
    WHERE (staging_deleted_at IS NULL) <> (cleanup_error_code IS NULL)
      AND (cleanup_error_code IS NULL OR regexp_full_match(cleanup_error_code, '[A-Z][A-Z0-9_]*'))
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count
                                     ORDER BY reported_at DESC, staging_deleted_at IS NOT NULL DESC,
                                              staging_deleted_at DESC NULLS LAST,
                                              coalesce(cleanup_error_code, '') DESC) AS n
        FROM valid)
    WHERE n = 1
)
SELECT r.workspace_id, r.job_id, r.job_run_id, r.repair_count, r.task_run_id, r.execution_count,
       r.task_key, r.upstream_result_state, r.capture_status, r.capture_error_code, r.captured_at,
       CASE WHEN a.applies AND l.staging_deleted_at IS NOT NULL THEN 'DELETED'
            WHEN a.applies THEN 'PENDING' ELSE r.staging_cleanup_status END
         AS staging_cleanup_status,
       CASE WHEN a.applies AND l.staging_deleted_at IS NOT NULL THEN NULL
            WHEN a.applies THEN l.cleanup_error_code ELSE r.staging_cleanup_error_code END
         AS staging_cleanup_error_code,
       CASE WHEN a.applies THEN l.reported_at ELSE r.staging_cleanup_updated_at END
         AS staging_cleanup_updated_at,
       CASE WHEN a.applies AND l.staging_deleted_at IS NOT NULL THEN l.staging_deleted_at
            ELSE r.staging_deleted_at END AS staging_deleted_at,
       r.archive_path, r.archive_sha256, r.archive_bytes, r.file_count,
       r.total_uncompressed_bytes, r.invocation_id, r.dbt_version, r.adapter_type,
       r.manifest_schema_version, r.run_results_schema_version, r.parser_version
FROM capture_registry r
LEFT JOIN latest l ON l.workspace_id = r.workspace_id AND l.job_id = r.job_id
 AND l.job_run_id = r.job_run_id AND l.repair_count = r.repair_count
 AND l.task_run_id = r.task_run_id AND l.execution_count = r.execution_count,
LATERAL (SELECT r.capture_status IN ('COMPLETE', 'QUARANTINED', 'NOT_PRODUCED')
                AND l.reported_at IS NOT NULL AS applies) a
