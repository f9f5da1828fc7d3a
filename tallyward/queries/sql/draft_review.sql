WITH last_requests AS (
    SELECT *, count(*) OVER (PARTITION BY draft_id) AS requests
    FROM (SELECT DISTINCT * FROM draft_reviews WHERE review_status IN ('approved', 'rejected'))
    QUALIFY row_number() OVER (PARTITION BY draft_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT draft_id, run_id, reporting_period, coalesce(r.review_status, d.review_status) AS review_status,
    reviewer_name, review_notes, reviewed_at, coalesce(requests, 0) AS review_count
FROM draft_log d LEFT JOIN last_requests r USING (draft_id)
WHERE outcome = 'stored'
