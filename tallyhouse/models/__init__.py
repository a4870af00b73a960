"""Scoring, segmentation and recommendation models built on warehouse data."""
