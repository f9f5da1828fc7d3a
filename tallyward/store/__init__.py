"""The reporting store: Parquet tables whose rows are versioned by refresh run."""
