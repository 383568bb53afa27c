"""Merge a run's source rows into a target table: inserts, upserts and SCD Type 2 history.

`target_df` is None if the table does not exist yet. Business keys use null-safe equality, so merges are
idempotent. New surrogate keys are stable only once the result is written, so write it before using
them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.joins import null_safe_equal, null_safe_anti_join

AUDIT_COLUMNS = ("inserted_on", "updated_on")


def get_new_rows(
    target_df: DataFrame | None,
    source_df: DataFrame,
    on: Sequence[str],
    as_of: date,
    key: str | None = None,
) -> DataFrame:
    """Return source rows with a new business key, adding `inserted_on` and an optional surrogate `key`."""
    new_rows = (
        source_df
        if target_df is None
        else null_safe_anti_join(source_df, target_df, on)
    )
    inserts = new_rows.selectExpr("*", f"DATE '{as_of}' AS inserted_on")
    return (
        inserts.select(_new_surrogate_key(target_df, key).alias(key), "*")
        if key
        else inserts
    )


def upsert(
    target_df: DataFrame | None,
    source_df: DataFrame,
    on: Sequence[str],
    update_cols: Sequence[str],
    as_of: date,
    key: str | None = None,
    changes_only: bool = False,
) -> DataFrame:
    """Insert rows with new business keys, and update `update_cols` for existing ones.

    `source_df` must have one row per business key. Rows are never deleted. `inserted_on` and `updated_on` record
    the as-of dates on which a row was inserted and on which its values last changed.

    `changes_only` is intended for large tables with non-null business keys. It omits unchanged rows and
    reuses the existing partitioning of `source_df` for the join.
    """
    if target_df is None:
        return get_new_rows(None, source_df, on, as_of, key).selectExpr(
            "*", "CAST(NULL AS DATE) AS updated_on"
        )

    staged_df = source_df.selectExpr("*", f"DATE '{as_of}' AS inserted_on")
    old = target_df.alias("old")
    new = staged_df.alias("new")
    is_new = "old.inserted_on IS NULL"
    has_changed = " OR ".join(
        f"old.{name} IS DISTINCT FROM new.{name}" for name in update_cols
    )
    is_updated = f"(NOT {is_new} AND new.inserted_on IS NOT NULL AND ({has_changed}))"
    if changes_only:
        join_condition = F.expr(" AND ".join(f"old.{name} = new.{name}" for name in on))
        joined = new.join(old, join_condition, "left").filter(
            f"{is_new} OR {is_updated}"
        )
    else:
        joined = old.join(new, null_safe_equal("old", "new", on), "full")

    def build_merge_expr(name: str) -> str:
        use_new_value = f"{is_new} OR {is_updated}" if name in update_cols else is_new
        return f"if({use_new_value}, new.{name}, old.{name}) AS {name}"

    merged = joined.selectExpr(
        *([f"old.{key}"] if key else []),
        *map(build_merge_expr, staged_df.columns),
        f"if({is_updated}, DATE '{as_of}', old.updated_on) AS updated_on",
    )
    return _fill_surrogate_keys(merged, target_df, key) if key else merged


@dataclass(frozen=True)
class Scd2Policy:
    """Change detection rules for a Type 2 slowly changing dimension.

    A change in a `tracked` column creates a new version; changes to or from null count only if `null_is_a_value`.
    Columns in `overwritten` are updated in place on the current version, without history (Type 1).
    """

    tracked: tuple[str, ...]
    null_is_a_value: bool
    overwritten: tuple[str, ...] = ()


def merge_scd2(
    target_df: DataFrame | None,
    source_df: DataFrame,
    on: Sequence[str],
    policy: Scd2Policy,
    as_of: date,
    key: str,
) -> DataFrame:
    """Merge `source_df`, with one row per business key, into an SCD Type 2 dimension and return all versions.

    When a member changes, its current version expires on `as_of` and a new one takes effect that day. A version that
    took effect on `as_of` is corrected in place instead. Members missing from the source remain current.
    """
    new_versions = source_df.selectExpr(
        f"CAST(NULL AS BIGINT) AS {key}",
        "*",
        f"DATE '{as_of}' AS effective_date",
        "CAST(NULL AS DATE) AS end_date",
        "true AS is_current",
    )
    if target_df is None:
        return _fill_surrogate_keys(new_versions, None, key)

    def build_version_expr(alias: str, **overrides: str) -> str:
        fields = (
            f"{overrides.get(name, f'{alias}.{name}')} AS {name}"
            for name in new_versions.columns
        )
        return f"struct({', '.join(fields)})"

    not_equal_op = "IS DISTINCT FROM" if policy.null_is_a_value else "!="
    has_changed = " OR ".join(
        f"old.{name} {not_equal_op} new.{name}" for name in policy.tracked
    )
    expired = build_version_expr(
        "old", end_date="new.effective_date", is_current="false"
    )
    corrected = build_version_expr("new", **{key: f"old.{key}"})
    refreshed = build_version_expr(
        "old", **{name: f"new.{name}" for name in policy.overwritten}
    )
    merged = (
        target_df.filter("is_current")
        .alias("old")
        .join(new_versions.alias("new"), null_safe_equal("old", "new", on), "full")
        .selectExpr(f"""
            inline(CASE
                WHEN old.is_current IS NULL THEN array({build_version_expr("new")})
                WHEN new.is_current IS NULL THEN array({build_version_expr("old")})
                WHEN ({has_changed}) AND old.effective_date = new.effective_date THEN array({corrected})
                WHEN {has_changed} THEN array({expired}, {build_version_expr("new")})
                ELSE array({refreshed})
            END)""")
    )
    return _fill_surrogate_keys(
        merged.unionByName(target_df.filter("NOT is_current")), target_df, key
    )


def _fill_surrogate_keys(
    df: DataFrame, target_df: DataFrame | None, key: str
) -> DataFrame:
    return df.withColumn(key, F.coalesce(key, _new_surrogate_key(target_df, key)))


def _new_surrogate_key(target_df: DataFrame | None, key: str) -> Column:
    """Generate surrogate keys above the current maximum. Each partition uses its own range, so keys have gaps."""
    max_key = 0 if target_df is None else target_df.agg(F.max(key)).first()[0] or 0
    return F.expr(f"monotonically_increasing_id() + {max_key + 1}")
