"""Watchlist screening of customer and counterparty names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.edit_distance_join import join_within_edit_distance

MAX_EDIT_DISTANCE = 2


def find_exact_watchlist_matches(
    transactions: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return transactions with a watchlisted counterparty name, flagging if it was listed by the transaction date."""
    named_entries = watchlist.filter("entity_name_standardized != ''")
    return (
        transactions.join(
            named_entries, F.expr("upper(counterparty_name) = entity_name_standardized")
        )
        .groupBy("account_id", "transaction_id", "watchlist_id")
        .agg(
            F.expr(
                "coalesce(bool_or(list_date <= transaction_date), false) AS already_listed"
            )
        )
    )


def find_fuzzy_watchlist_matches(
    customers: DataFrame,
    transactions: DataFrame,
    watchlist: DataFrame,
    max_edits: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Return customer and counterparty names within `max_edits` edits of a watchlist name, ignoring case."""
    parties = customers.selectExpr(
        "'customer' AS party_kind", "upper(full_name) AS party_name"
    ).unionByName(
        transactions.selectExpr(
            "'counterparty' AS party_kind", "upper(counterparty_name) AS party_name"
        )
    )
    listed_names = watchlist.selectExpr(
        "entity_name_standardized AS listed_name"
    ).filter("listed_name != ''")
    return join_within_edit_distance(
        parties.filter("party_name != ''").distinct(),
        "party_name",
        listed_names.distinct(),
        "listed_name",
        max_edits,
    )
