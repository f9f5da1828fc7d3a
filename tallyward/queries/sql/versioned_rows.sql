-- The staged rows once as a whole, with a null run_id, and once for each successful run that saw them.
WITH flagged AS (
    SELECT *,
        coalesce(workflow_status IN ('pending', 'received', 'in_review', 'onboarding'), false) AS is_open,
        coalesce(workflow_status IN ('completed', 'ready_for_directory', 'published'), false) AS is_complete
    FROM staged_records
)
SELECT NULL::BIGINT AS run_id, * FROM flagged
UNION ALL
SELECT run_id, flagged.*
FROM flagged JOIN refresh_runs USING (reporting_period)
WHERE run_status = 'success' AND landed_at <= run_started_at
