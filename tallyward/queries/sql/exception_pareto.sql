SELECT reporting_period, issue_type, severity, source_file_name, count(*) AS occurrence_count,
    row_number() OVER ranking AS pareto_rank,
    round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY reporting_period)) / 100 AS pct_of_total_exceptions,
    (sum(count(*)) OVER ranking)::BIGINT AS cumulative_exception_volume
FROM validation_issue_log
GROUP BY reporting_period, issue_type, severity, source_file_name
WINDOW ranking AS (
    PARTITION BY reporting_period ORDER BY count(*) DESC, issue_type, severity, source_file_name NULLS FIRST)
