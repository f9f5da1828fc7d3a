SELECT * EXCLUDE (prior_period, variance_state) FROM kpi_variance
