"""Column expressions for parsing, standardization, time arithmetic and rounded ratios."""
