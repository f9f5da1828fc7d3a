SELECT * FROM row_issues WHERE issue_type IN ('invalid_npi_format', 'invalid_npi_checksum')
