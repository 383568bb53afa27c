"""Mix sources to target weights using hierarchical token budget allocation.

The token budget is allocated top-down by domain, language and source. Siblings split their parent's budget by
weight. A node's shortfall is redistributed to its siblings first, and only their combined shortfall is redistributed
to the parent's siblings. Each leaf then samples its documents epoch by epoch, with a separate seeded order per
epoch, until its budget is met.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundsieve.llm.frames import (
    INPUT_STRUCT,
    bucket_offsets,
    restore_input_columns,
    nest_input_columns,
    store,
    workspace,
)
from fundsieve.operators.joins import skew_aware_join

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Mixture:
    """Configuration for a training data mixture.

    `domains` maps sources to domains; unmapped sources use `default_domain`. `weights` holds relative weights among
    siblings, by level and name; missing weights default to 1, and a weight of 0 excludes the node. The budget is
    `tokens` if set, otherwise `corpus_share` times the corpus token count. No source is read more than `max_epochs`
    times, even if the mixture then falls short of the budget.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    default_domain: str = "web"
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.weights.keys() <= set(LEVELS):
            raise ValueError(f"Weights belong to the levels {', '.join(LEVELS)}.")
        if any(
            weight < 0 for level in self.weights.values() for weight in level.values()
        ):
            raise ValueError("Weights cannot be negative.")


def mix(
    docs: DataFrame, mixture: Mixture, *, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with its `domain`, `epoch` (zero-based) and `n_tokens`.

    `docs` must have doc_id, lang and source. `tokens` is the token count per document and defaults to the word count
    of `text`. Each leaf includes the document that reaches its budget, so it overshoots by less than one document.

    A null language or source is treated as "unknown". Documents without tokens, such as null or empty texts, use no
    budget and are never selected. Rows in a leaf with the same id, or a null id, count as one document and are
    selected together. Texts are never truncated. Other columns pass through unless their names collide with an output
    column. Empty input produces an empty result.
    """
    return restore_input_columns(
        _sample_epochs(docs, mixture, tokens), "domain", "epoch", "n_tokens"
    )


def mixed_documents(
    docs: DataFrame, mixture: Mixture, *, tokens: Column | None = None
) -> DataFrame:
    """Return the same rows as `mix`, with exactly the columns of `docs`."""
    return restore_input_columns(_sample_epochs(docs, mixture, tokens))


def leaf_budgets(
    docs: DataFrame, mixture: Mixture, *, tokens: Column | None = None
) -> DataFrame:
    """Return the allocation `mix` would use for each leaf: `documents`, `tokens`, `budget` and `full_epochs`."""
    return _allocate_budgets(
        _described(docs, mixture, tokens).drop(INPUT_STRUCT), mixture
    )


def _sample_epochs(
    docs: DataFrame, mixture: Mixture, tokens: Column | None
) -> DataFrame:
    """Explode each document into one row per epoch in which it is sampled.

    The sampling plan has one row per leaf, so the join avoids shuffling texts as long as there are few leaves.
    """
    annotated_df = _described(docs, mixture, tokens)
    with workspace(docs.sparkSession, "mixture") as store_result:
        token_counts_df = store(annotated_df.drop(INPUT_STRUCT), "token-counts")
        budgets_df = store(_allocate_budgets(token_counts_df, mixture), "leaf-budgets")
        cutoffs_df = _sampling_cutoffs(token_counts_df, budgets_df, mixture.seed)
        plan_df = store_result(
            budgets_df.join(cutoffs_df, list(LEVELS), "left").select(
                *LEVELS, "full_epochs", "last_draw"
            )
        )
    in_partial_epoch = F.coalesce(
        _sampling_key(mixture.seed) <= F.col("last_draw"), F.lit(False)
    )
    num_epochs = F.when(
        F.col("n_tokens") > 0, F.col("full_epochs") + in_partial_epoch.cast("int")
    )
    epochs = F.when(num_epochs > 0, F.sequence(F.lit(0), num_epochs - 1))
    return skew_aware_join(annotated_df, plan_df, LEVELS).withColumn(
        "epoch", F.explode(epochs)
    )


def _described(docs: DataFrame, mixture: Mixture, tokens: Column | None) -> DataFrame:
    source = F.coalesce("source", F.lit(UNKNOWN))
    tokens = F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens
    return nest_input_columns(
        docs,
        id=F.col("doc_id"),
        domain=_lookup_or_default(mixture.domains, source, mixture.default_domain),
        lang=F.coalesce("lang", F.lit(UNKNOWN)),
        source=source,
        n_tokens=F.greatest(tokens, F.lit(0)).cast("long"),
    )


def _lookup_or_default(
    mapping: Mapping[str, object], key: Column, default: object
) -> Column:
    if not mapping:
        return F.lit(default)
    return F.coalesce(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))[key],
        F.lit(default),
    )


def _allocate_budgets(token_counts_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate the token budget top-down, one level at a time."""
    weights = {
        level: _lookup_or_default(mixture.weights.get(level, {}), F.col(level), 1).cast(
            "double"
        )
        for level in LEVELS
    }
    capacity = F.when(
        F.least(*weights.values()) > 0, F.col("tokens") * mixture.max_epochs
    ).otherwise(0)
    leaves_df = token_counts_df.groupBy(*LEVELS).agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    leaves_df = store(leaves_df.withColumn("capacity", capacity), "leaves")
    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = mixture.corpus_share * (
            leaves_df.agg(F.sum("tokens")).first()[0] or 0
        )

    budgets_df = None
    for depth, level in enumerate(LEVELS):
        parent_keys = list(LEVELS[:depth])
        nodes_df = (
            leaves_df.filter("capacity > 0")
            .groupBy(*parent_keys, level)
            .agg(F.sum("capacity").alias("capacity"))
        )
        nodes_df = (
            nodes_df.join(budgets_df, parent_keys)
            if parent_keys
            else nodes_df.withColumn("budget", F.lit(float(total_budget)))
        )
        budgets_df = nodes_df.select(
            *parent_keys,
            level,
            _allocate_among_siblings(parent_keys, level, weights[level]).alias(
                "budget"
            ),
        )
    return leaves_df.join(budgets_df, list(LEVELS), "left").selectExpr(
        *LEVELS,
        "documents",
        "tokens",
        "coalesce(bigint(round(budget)), 0) AS budget",
        "coalesce(int(bigint(round(budget)) div greatest(tokens, 1)), 0) AS full_epochs",
    )


def _allocate_among_siblings(
    parent_keys: list[str], level: str, weight: Column
) -> Column:
    """Split the parent's budget by water-filling: equal tokens per unit weight, capped at each sibling's capacity.

    Siblings saturate in ascending order of capacity per weight. For each sibling, assuming that all earlier ones are
    saturated gives a candidate rate for the rest. The maximum candidate is the correct rate.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    saturation_window = sibling_window.orderBy(F.col("capacity") / weight, level)
    preceding_capacity = F.sum("capacity").over(saturation_window) - F.col("capacity")
    remaining_weight = F.sum(weight).over(
        sibling_window.orderBy((F.col("capacity") / weight).desc(), F.desc(level))
    )
    return F.least(
        "capacity",
        weight
        * F.max((F.col("budget") - preceding_capacity) / remaining_weight).over(
            sibling_window
        ),
    )


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within their leaf's final, partial epoch."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "full_epochs", "id"), 1)


def _sampling_cutoffs(
    token_counts_df: DataFrame, budgets_df: DataFrame, seed: int
) -> DataFrame:
    """Find the sampling key at which each leaf's partial epoch ends.

    The keys of a leaf's n documents are split into sqrt(n) range buckets. Only the bucket totals and the bucket that
    exhausts the budget are sorted. Rows with the same key are pre-aggregated, however many there are.
    """
    partial_leaves_df = budgets_df.selectExpr(
        "*", "budget - full_epochs * tokens AS rest"
    ).filter("rest > 0")
    keyed_df = skew_aware_join(token_counts_df, partial_leaves_df, LEVELS).withColumn(
        "draw", _sampling_key(seed)
    )
    keyed_df = keyed_df.withColumn(
        "bucket", F.floor(F.col("draw") / 2.0**63 * F.ceil(F.sqrt("documents")))
    )
    cutoff_buckets_df = bucket_offsets(keyed_df, [*LEVELS, "rest"], F.col("n_tokens"))
    cutoff_buckets_df = cutoff_buckets_df.filter(
        "bucket_offset < rest AND rest <= bucket_offset + bucket_total"
    ).drop("rest")
    running_total = F.col("bucket_offset") + F.sum("n_tokens").over(
        Window.partitionBy(*LEVELS).orderBy("draw")
    )
    grouped = skew_aware_join(keyed_df, cutoff_buckets_df, [*LEVELS, "bucket"]).groupBy(
        *LEVELS, "rest", "bucket_offset", "draw"
    )
    budget_met_df = (
        grouped.agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("read", running_total)
        .filter("read >= rest")
    )
    return budget_met_df.groupBy(*LEVELS).agg(F.min("draw").alias("last_draw"))
