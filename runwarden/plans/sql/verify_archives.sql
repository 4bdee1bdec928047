-- Stored evidence re-hashed against the registry.
SELECT r.workspace_id, r.job_id, r.job_run_id, r.repair_count, r.task_run_id, r.execution_count, r.archive_path, r.archive_sha256, sha256(s.content) AS stored_sha256,
       CASE WHEN s.archive_path IS NULL THEN 'MISSING'
            WHEN octet_length(s.content) > 104857600 THEN 'OVERSIZED'
            WHEN sha256(s.content) IS DISTINCT FROM r.archive_sha256
              OR octet_length(s.content) IS DISTINCT FROM r.archive_bytes THEN 'ALTERED'
            ELSE 'VERIFIED' END AS verification
FROM capture_registry r
LEFT JOIN archive_store s ON s.archive_path = r.archive_path
WHERE r.archive_path IS NOT NULL
