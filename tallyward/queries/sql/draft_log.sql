WITH parsed AS (
    SELECT draft_id, run_id, reporting_period, try_cast(response_json AS JSON) AS reply,
        json_extract(reply, ['$.positive_callouts', '$.risks', '$.actions', '$.review_cautions']) AS sections
    FROM draft_responses LEFT JOIN refresh_runs USING (run_id)
), judged AS (
    SELECT *, CASE
        WHEN reporting_period IS NULL THEN 'unknown_run'
        WHEN json_type(reply, '$.executive_summary') = 'VARCHAR' AND len(list_filter(sections, lambda section:
            json_type(section) <> 'ARRAY' OR NOT list_has_all(['VARCHAR'], json_type(section, '$[*]')))) = 0
            THEN 'stored'
        ELSE 'invalid_response'
    END AS outcome
    FROM parsed
)
SELECT draft_id, run_id, reporting_period, outcome,
    if(outcome = 'stored', 'monthly_ops_commentary', NULL) AS draft_type,
    if(outcome = 'stored', 'pending_review', NULL) AS review_status,
    if(outcome = 'stored', (reply ->> 'executive_summary') || array_to_string(list_transform(sections,
        lambda section, place: if(json_array_length(section) > 0,
            chr(10) || chr(10) || ['Positive callouts:', 'Risks:', 'Actions:', 'Review cautions:'][place]
                || chr(10) || '- ' || array_to_string(json_extract_string(section, '$[*]'), chr(10) || '- '),
            '')), ''), NULL) AS draft_text
FROM judged
