"""Data sources and sinks: source tables, landed files, the warehouse and scratch space."""
