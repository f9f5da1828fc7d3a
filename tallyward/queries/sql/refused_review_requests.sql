SELECT DISTINCT *, CASE
    WHEN review_status IS NULL OR review_status NOT IN ('approved', 'rejected') THEN 'bad_status'
    WHEN draft_id NOT IN (SELECT draft_id FROM draft_log WHERE outcome = 'stored') THEN 'unknown_draft'
END AS reason
FROM draft_reviews
WHERE reason IS NOT NULL
