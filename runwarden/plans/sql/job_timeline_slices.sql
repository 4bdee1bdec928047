-- Job-run slices of the last 365 days with plain integer ids.
SELECT CAST(workspace_id AS BIGINT) AS workspace_id, CAST(job_id AS BIGINT) AS job_id,
       CAST(run_id AS BIGINT) AS run_id, period_start_time, period_end_time, result_state,
       termination_code, trigger_type, run_type
FROM job_timeline
WHERE period_start_time >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 365 DAY
  AND regexp_full_match(workspace_id, '-?[0-9]+') AND TRY_CAST(workspace_id AS BIGINT) IS NOT NULL
  AND regexp_full_match(job_id, '-?[0-9]+') AND TRY_CAST(job_id AS BIGINT) IS NOT NULL
  AND regexp_full_match(run_id, '-?[0-9]+') AND TRY_CAST(run_id AS BIGINT) IS NOT NULL
