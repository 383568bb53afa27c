"""Render internal constants as Spark SQL literals."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_list(values: Iterable[str]) -> str:
    """Format string constants as a list for IN or LIKE ANY. Values must not contain quotes or backslashes."""
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; `lit` would shift the value by the system and session time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")
