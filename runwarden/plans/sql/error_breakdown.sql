-- Registry rows per capture and cleanup status and code.
SELECT capture_status, capture_error_code, staging_cleanup_status, staging_cleanup_error_code,
       count(*) AS attempts
FROM capture_registry GROUP BY ALL
