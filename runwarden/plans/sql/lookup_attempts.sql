-- Registry rows recording the job-run and task-run ids of the comparison phases.
SELECT r.workspace_id, r.job_id, r.job_run_id, r.repair_count, r.task_run_id, r.execution_count, r.upstream_result_state, r.capture_status, r.capture_error_code,
       r.staging_cleanup_status, r.archive_path IS NOT NULL AS archive_path_recorded,
       r.archive_sha256, r.archive_bytes, r.file_count, r.invocation_id, r.parser_version
FROM capture_registry r
WHERE EXISTS (SELECT 1 FROM comparison_phases p
              WHERE p.job_run_id = r.job_run_id AND p.task_run_id = r.task_run_id)
