"""Structured Streaming job definitions, execution and state management."""
