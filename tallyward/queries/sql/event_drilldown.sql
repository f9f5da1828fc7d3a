WITH titled AS (
    SELECT *, if(event_status = '', '', array_to_string(list_transform(
        regexp_extract_all(translate(event_status, '_-', '  '), '\pL+|\PL+'),
        lambda word: upper(word[1]) || lower(word[2:])), '')) AS title
    FROM event_fact
)
SELECT reporting_period, provider_npi, market_name, provider_name, team_code,
    replace(replace(replace(title, 'Npi', 'NPI'), 'Qa', 'QA'), 'Sla', 'SLA') AS status_label,
    if(completion_flag, 'Yes', 'No') AS completed, if(backlog_flag, 'Yes', 'No') AS open_backlog,
    if(qa_issue_flag, 'Yes', 'No') AS qa_flag
FROM titled
