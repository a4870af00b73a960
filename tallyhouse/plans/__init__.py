"""Warehouse orchestration: job and report registries, and restart recovery drills."""
