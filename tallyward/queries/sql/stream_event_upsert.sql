SELECT * EXCLUDE (event_type, source_system) FROM event_fact
