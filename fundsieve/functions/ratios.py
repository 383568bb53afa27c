"""SQL expressions for reporting ratios. They use decimal division, so ties always round away from zero."""


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for `numerator / denominator` rounded to `scale` decimal places; null if the denominator is 0."""
    quotient = f"CAST({numerator} AS DECIMAL(22, 2)) / nullif({denominator}, 0)"
    return f"CAST({quotient} AS DECIMAL(18, {scale}))"


def percent(part: str, total: str) -> str:
    """Return SQL for `part` as a percentage of `total`, rounded to two decimal places; null if the total is 0."""
    return ratio(f"100 * ({part})", total, 2)


def mean(expr: str, scale: int) -> str:
    """Return a SQL aggregate for the mean of the non-null values."""
    return ratio(f"sum({expr})", f"count({expr})", scale)
