"""Readers for feed files in the landing zone and for the Parquet input tables."""
