"""Detection of duplicate customer ids that exact matching misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.parsing import is_tax_number
from fundsieve.operators.graphs import connected_components, build_group_edges
from fundsieve.operators.joins import tiled_join, skew_aware_join
from fundsieve.operators.similarity_join import TILE_ROWS, find_similar_names
from fundsieve.plans.silver.customers import extract_match_keys
from fundsieve.sources.scratch import materialize

MIN_SIMILARITY = 0.9

# Default value that source systems use for an unknown tax number.
PLACEHOLDER_TAX_NUMBER = "000-00-0000"


def find_likely_duplicates(
    customers: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return id pairs with the same birth date and similar name keys, along with their highest Jaro-Winkler score."""
    customer_names = _complete_identities(customers).selectExpr(
        "customer_id", "dob", "name_key AS name"
    )
    customer_names = materialize(customer_names.distinct(), "name-bearers")
    name_counts = customer_names.groupBy("dob", "name").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "dob", "name", "name AS other_name", "1D AS similarity"
    )
    name_pairs = find_similar_names(
        name_counts.drop("count"), ["dob"], min_similarity
    ).unionByName(exact_matches)
    candidates = name_pairs.join(customer_names, ["dob", "name"])
    other_customers = customer_names.selectExpr(
        "customer_id AS other_id", "dob", "name AS other_name"
    )
    return (
        tiled_join(candidates, other_customers, ["dob", "other_name"], TILE_ROWS)
        .filter("customer_id != other_id")
        .groupBy(
            F.expr("least(customer_id, other_id) AS customer_id_a"),
            F.expr("greatest(customer_id, other_id) AS customer_id_b"),
        )
        .agg(F.expr("max(similarity) AS similarity"))
    )


def cluster_identities(customers: DataFrame) -> DataFrame:
    """Cluster ids that are transitively linked by a shared name and birth date, or by a shared tax number."""
    by_name = _complete_identities(customers).selectExpr(
        "customer_id AS node", "concat(dob, name_key) AS group"
    )
    by_tax_number = customers.filter(
        f"{is_tax_number('ssn_id_number')} AND ssn_id_number != '{PLACEHOLDER_TAX_NUMBER}'"
    ).selectExpr("customer_id AS node", "ssn_id_number AS group")
    edges = build_group_edges(by_name.unionByName(by_tax_number))

    clustered = connected_components(
        customers.select("customer_id").distinct(), "customer_id", edges
    )
    cluster_sizes = clustered.groupBy("component").count().filter("count > 1")
    return skew_aware_join(clustered, cluster_sizes, ["component"], "left").selectExpr(
        "customer_id", "component AS cluster_id", "coalesce(count, 1) AS cluster_size"
    )


def _complete_identities(customers: DataFrame) -> DataFrame:
    return extract_match_keys(customers).filter("name_key != '' AND dob IS NOT NULL")
