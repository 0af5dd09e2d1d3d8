"""Composite jobs: whole portal runs, the daily run with its dated reports, and restarts."""
