WITH cards AS (
    SELECT *
    FROM (SELECT DISTINCT reporting_period FROM kpi_snapshot), (SELECT DISTINCT cut_type, cut_name FROM kpi_snapshot),
        (VALUES ('total_records_received', 1), ('completion_rate', 2), ('open_backlog_count', 3), ('qa_issue_rate', 4))
            headlines (kpi_code, card_num)
)
SELECT cards.*, coalesce(current_text, 'Unavailable') AS current_text, prior_text, change_text, variance_state
FROM cards
LEFT JOIN kpi_scorecard USING (reporting_period, cut_type, cut_name, kpi_code)
LEFT JOIN kpi_variance USING (reporting_period, cut_type, cut_name, kpi_code)
