SELECT * FROM (VALUES
    (1, 'total_records_received', 'Total Records Received', 'integer', 'higher_is_better'),
    (2, 'completed_records', 'Completed Records', 'integer', 'higher_is_better'),
    (3, 'completion_rate', 'Completion Rate', 'percent', 'higher_is_better'),
    (4, 'avg_turnaround_days', 'Average Turnaround Days', 'days', 'lower_is_better'),
    (5, 'open_backlog_count', 'Open Backlog Count', 'integer', 'lower_is_better'),
    (6, 'backlog_over_sla_count', 'Backlog Over SLA Count', 'integer', 'lower_is_better'),
    (7, 'qa_issue_rate', 'QA Issue Rate', 'percent', 'lower_is_better'),
    (8, 'required_field_completeness_rate', 'Required Field Completeness Rate', 'percent', 'higher_is_better'),
    (9, 'unique_npi_rate', 'Unique NPI Rate', 'percent', 'higher_is_better')
) definitions (kpi_order, kpi_code, kpi_name, display_format, target_direction)
