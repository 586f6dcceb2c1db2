"""Batch jobs that move landed data through the raw and curated layers to the dashboard."""
