SELECT draft_id, run_id, reporting_period, 'monthly_ops_commentary' AS draft_type, model_provider, model_name,
    review_status, reviewer_name, review_notes, created_at, reviewed_at,
    draft_id = max(draft_id) OVER (PARTITION BY run_id) AS is_newest
FROM draft_review JOIN draft_responses USING (draft_id, run_id)
WHERE run_id IN (SELECT run_id FROM refresh_runs WHERE run_status = 'success')
