-- Build tasks of the latest completed snapshot of runs within 59 days.
SELECT workspace_id, job_id, job_run_id, run_start_time, t.run_id AS task_run_id,
           t.task_key, coalesce(t.attempt_number, 0) AS attempt_number, t.result_state,
           t.termination_code, t.commands,
           CASE WHEN coalesce(t.attempt_number, 0) < 0 THEN 'RUN_IDENTIFIER_INVALID'
           END AS error_code
    FROM (SELECT workspace_id, job_id, run_id AS job_run_id, start_time AS run_start_time,
                 unnest(tasks) AS t
          FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id, run_id
                                     ORDER BY observed_at DESC) AS n
        FROM job_runs WHERE completed)
    WHERE n = 1 AND start_time >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 59 DAY))
    WHERE t.task_key = 'dbt_build' AND t.run_id IS NOT NULL
