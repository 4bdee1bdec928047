-- One health row per job run from its slices.
WITH slices AS (SELECT CAST(workspace_id AS BIGINT) AS workspace_id, CAST(job_id AS BIGINT) AS job_id,
       CAST(run_id AS BIGINT) AS run_id, period_start_time, period_end_time, result_state,
       termination_code, trigger_type, run_type
FROM job_timeline
WHERE period_start_time >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 365 DAY
  AND regexp_full_match(workspace_id, '-?[0-9]+') AND TRY_CAST(workspace_id AS BIGINT) IS NOT NULL
  AND regexp_full_match(job_id, '-?[0-9]+') AND TRY_CAST(job_id AS BIGINT) IS NOT NULL
  AND regexp_full_match(run_id, '-?[0-9]+') AND TRY_CAST(run_id AS BIGINT) IS NOT NULL
), spans AS (
    SELECT workspace_id, job_id, run_id, min(period_start_time) AS started_at,
           max(period_end_time) AS ended_at,
           sum(epoch(date_trunc('second', period_end_time))
               - epoch(date_trunc('second', period_start_time)))::BIGINT AS active_seconds
    FROM slices GROUP BY ALL
), final AS (WITH slices AS (SELECT CAST(workspace_id AS BIGINT) AS workspace_id, CAST(job_id AS BIGINT) AS job_id,
       CAST(run_id AS BIGINT) AS run_id, period_start_time, period_end_time, result_state,
       termination_code, trigger_type, run_type
FROM job_timeline
WHERE period_start_time >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 365 DAY
  AND regexp_full_match(workspace_id, '-?[0-9]+') AND TRY_CAST(workspace_id AS BIGINT) IS NOT NULL
  AND regexp_full_match(job_id, '-?[0-9]+') AND TRY_CAST(job_id AS BIGINT) IS NOT NULL
  AND regexp_full_match(run_id, '-?[0-9]+') AND TRY_CAST(run_id AS BIGINT) IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY workspace_id, job_id, run_id
        ORDER BY period_end_time DESC, period_start_time DESC, result_state NULLS LAST,
                 termination_code NULLS LAST, trigger_type NULLS LAST, run_type NULLS LAST) AS n
    FROM slices WHERE result_state IS NOT NULL
)
SELECT workspace_id, job_id, run_id, period_end_time, result_state, termination_code,
       trigger_type, run_type
FROM ranked WHERE n = 1
)
SELECT s.*, f.result_state, f.termination_code, f.trigger_type, f.run_type
FROM spans s LEFT JOIN final f USING (workspace_id, job_id, run_id)
