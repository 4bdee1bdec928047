-- Expected content address and staging path of each recorded archive.
WITH checked AS (
    SELECT *,
           CASE WHEN workspace_id < 1 OR job_id < 1 OR job_run_id < 1 OR task_run_id < 1
                  OR repair_count < 0 OR execution_count < 0 THEN 'RUN_IDENTIFIER_INVALID'
                WHEN NOT regexp_full_match(archive_sha256, '[0-9a-f]{64}')
                  THEN 'ARCHIVE_HASH_INVALID' END AS error_code,
           'workspace_id=' || workspace_id || '/job_id=' || job_id || '/job_run_id=' || job_run_id || '/repair_count=' || repair_count || '/task_run_id=' || task_run_id || '/execution_count=' || execution_count AS labels
    FROM capture_registry WHERE archive_sha256 IS NOT NULL
), addressed AS (
    SELECT *,
           CASE WHEN error_code IS NULL THEN '/mnt/evidence/transform-runs/'
                || CASE WHEN capture_status = 'COMPLETE' THEN 'raw' ELSE 'quarantine' END
                || '/' || labels || '/sha256=' || archive_sha256 || '/dbt-output.tar.gz'
           END AS expected_path,
           CASE WHEN error_code IS NULL THEN '/mnt/staging/transform-runs/' || labels
           END AS staging_path
    FROM checked
)
SELECT workspace_id, job_id, job_run_id, repair_count, task_run_id, execution_count, expected_path, staging_path,
       coalesce(expected_path = archive_path, false) AS matches, error_code
FROM addressed
