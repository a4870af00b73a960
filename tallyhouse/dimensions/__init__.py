"""Dimension tables and the code dictionary."""
