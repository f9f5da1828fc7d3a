"""Structured Streaming jobs that incrementally update staging, issues, events, KPIs and reviews."""
