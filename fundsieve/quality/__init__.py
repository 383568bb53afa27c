"""Data-quality checks between pipeline layers, check result history, and data profiling."""
