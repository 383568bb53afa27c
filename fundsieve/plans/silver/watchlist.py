"""The sanctions watchlist and the high-risk countries derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.parsing import parse_date
from fundsieve.functions.standardize import standard_country


def standardize_watchlist(raw_watchlist: DataFrame) -> DataFrame:
    """Return one standardized row per watchlist entry."""
    return raw_watchlist.select(
        "watchlist_id",
        F.expr("upper(trim(entity_name)) AS entity_name_standardized"),
        F.expr("lower(trim(entity_type)) AS entity_type"),
        standard_country("country").alias("country_standardized"),
        F.expr("trim(program) AS program"),
        parse_date("list_date").alias("list_date"),
    )


def get_watchlist_countries(watchlist: DataFrame) -> DataFrame:
    """Return the distinct countries on the watchlist. Entries without a country produce a single null row."""
    return watchlist.selectExpr("country_standardized AS country").distinct()
