-- Per build task run, the latest slice carrying a result.
WITH slices AS (SELECT CAST(workspace_id AS BIGINT) AS workspace_id, CAST(job_id AS BIGINT) AS job_id,
       CAST(job_run_id AS BIGINT) AS job_run_id, CAST(run_id AS BIGINT) AS task_run_id,
       task_key, period_start_time, period_end_time, result_state, termination_code,
       termination_type
FROM task_timeline
WHERE task_key = 'dbt_build'
  AND period_start_time >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 365 DAY
  AND regexp_full_match(workspace_id, '-?[0-9]+') AND TRY_CAST(workspace_id AS BIGINT) IS NOT NULL
  AND regexp_full_match(job_id, '-?[0-9]+') AND TRY_CAST(job_id AS BIGINT) IS NOT NULL
  AND regexp_full_match(job_run_id, '-?[0-9]+') AND TRY_CAST(job_run_id AS BIGINT) IS NOT NULL
  AND regexp_full_match(run_id, '-?[0-9]+') AND TRY_CAST(run_id AS BIGINT) IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY workspace_id, job_id, job_run_id, task_run_id
        ORDER BY period_end_time DESC, period_start_time DESC, result_state NULLS LAST,
                 termination_code NULLS LAST, termination_type NULLS LAST) AS n
    FROM slices WHERE result_state IS NOT NULL
)
SELECT workspace_id, job_id, job_run_id, task_run_id, period_end_time, result_state,
       termination_code, termination_type
FROM ranked WHERE n = 1
