"""Strict parsers for raw string columns. Each takes a column name and returns null for malformed values.

Spark's built-in casts are lenient (they accept '2026' as a date and '1e3' as an amount), so a regex validates
the format first and the cast validates the value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundsieve.functions.literals import sql_list

# Accepted formats. Year 0000 is invalid.
ISO_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
US_DATE = r"(\d\d)/(\d\d)/((?!0000)\d\d\d\d)"
TIME_OF_DAY = r"\d\d:\d\d:\d\d"
PLAIN_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
TAX_NUMBER = r"\d{3}-\d{2}-\d{4}"

# Accepted boolean strings.
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")


def matches_pattern(expr: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether `expr` fully matches `pattern`."""
    return rf"{expr} RLIKE r'^{pattern}\z'"


def is_tax_number(expr: str) -> str:
    """Return a SQL predicate that checks for the format ddd-dd-dddd. Null evaluates to false."""
    return f"coalesce({matches_pattern(expr, TAX_NUMBER)}, false)"


def is_unparseable(raw_column: str, parsed_column: str) -> str:
    """Return a SQL predicate that is true when a non-null raw value was parsed to null."""
    return f"({raw_column} IS NOT NULL AND {parsed_column} IS NULL)"


def parse_date(column: str) -> Column:
    """Parse a valid date in YYYY-MM-DD or MM/DD/YYYY format."""
    trimmed = f"trim({column})"
    return F.expr(f"""
        try_cast(CASE
            WHEN {matches_pattern(trimmed, ISO_DATE)} THEN {trimmed}
            WHEN {matches_pattern(trimmed, US_DATE)} THEN regexp_replace({trimmed}, r'{US_DATE}', '$3-$1-$2')
        END AS DATE)""")


def parse_timestamp(column: str) -> Column:
    """Parse a valid YYYY-MM-DD HH:MM:SS timestamp (space or T separator) without time zone conversion."""
    return _cast_if_matches(column, f"{ISO_DATE}[ T]{TIME_OF_DAY}", "TIMESTAMP_NTZ")


def parse_amount(column: str) -> Column:
    """Parse a number with an optional sign and decimal point, rounding half away from zero to cents."""
    return _cast_if_matches(column, PLAIN_NUMBER, "DECIMAL(18, 2)")


def parse_yes_no(column: str) -> Column:
    """Parse common boolean strings, ignoring case."""
    normalized = f"lower(trim({column}))"
    return F.expr(
        f"CASE WHEN {normalized} IN {sql_list(TRUE_VALUES)} THEN true WHEN {normalized} IN {sql_list(FALSE_VALUES)} THEN false END"
    )


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    trimmed = f"trim({column})"
    return F.expr(
        f"CASE WHEN {matches_pattern(trimmed, pattern)} THEN try_cast({trimmed} AS {data_type}) END"
    )
