"""Parquet tables with idempotent writes, so a failed job can be retried without losing or duplicating rows."""
