SELECT * EXCLUDE (dataset) FROM evidence_records WHERE dataset = 'forecast'
