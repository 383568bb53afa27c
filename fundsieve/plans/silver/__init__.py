"""The silver layer: typed, standardized and enriched copies of the bronze tables."""
