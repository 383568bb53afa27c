"""An inverted index from trigrams to documents, built and queried with built-in SQL functions alone."""

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.llm.trigram_queries import AllOf, Query, trigrams_in


def build_trigram_postings(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One (trigram, id) for each distinct three bytes of a lower-cased text. Short and null texts have none.

    Store it sorted by trigram to serve many scans. Used as it is, a scan's choice of trigrams is pushed below the
    shuffle, so that only their postings are ever built.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), F.lower(text_column).cast("binary").alias("bytes")
    )
    places = texts.selectExpr(
        "*", "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS place"
    )
    postings = places.selectExpr(
        "string(substring(bytes, place, 3)) AS trigram", "id"
    ).distinct()
    return postings.filter("octet_length(trigram) = 3")


def find_candidates(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """The `id` of each document that satisfies any of `queries`, with the names of those in `satisfied`.

    The posting lists of all queries are intersected in one pass, by gathering each document's hits. That is keyed by
    document, so a trigram that is in every text makes no hot key.
    """
    wanted = sorted(set().union(*map(trigrams_in, queries.values())))
    hits = (
        postings.filter(F.col("trigram").isin(wanted))
        .groupBy("id")
        .agg(F.collect_list("trigram").alias("hits"))
    )
    satisfied = F.array_compact(
        F.array(
            *(
                F.when(_query_to_predicate(query), name)
                for name, query in queries.items()
            )
        )
    )
    return hits.select("id", satisfied.cast("array<string>").alias("satisfied")).filter(
        "size(satisfied) > 0"
    )


def _query_to_predicate(query: Query) -> Column:
    if isinstance(query, str):
        return F.array_contains("hits", query)
    return reduce(
        and_ if isinstance(query, AllOf) else or_, map(_query_to_predicate, query.parts)
    )
