"""Structured Streaming jobs over landing folders of offer cards and result pages."""
