"""Join helpers shared by the plans.

None of them forces a broadcast. Spark broadcasts a side only if it is small enough, and otherwise shuffles
and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.sources.scratch import materialize


def null_safe_equal(
    left_alias: str, right_alias: str, columns: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on `columns` between two aliased DataFrames."""
    return F.expr(
        " AND ".join(
            f"{left_alias}.{name} <=> {right_alias}.{name}" for name in columns
        )
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join on `df` broadcasts neither side.

    When both sides grow at the same rate, such as accounts and their owners, a broadcast saves little and collects
    an entire table on the driver.
    """
    return df.hint("merge")


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` with no match in `right_df`, using null-safe equality on the join keys."""
    return left_df.alias("own").join(
        right_df.select(*on).alias("other"),
        null_safe_equal("own", "other", on),
        "left_anti",
    )


def flag_members(
    df: DataFrame, column: str, members: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true if `column` appears in the single-column `members`. Nulls never match."""
    lookup_df = members.toDF(column).distinct().selectExpr("*", "true AS _is_listed")
    joined = skew_aware_join(df, lookup_df, [column], "left")
    return joined.selectExpr(
        "* EXCEPT (_is_listed)", f"_is_listed IS NOT NULL AS {flag_col}"
    )


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on potentially skewed keys in a way that lets Spark apply its skew join optimization.

    Spark splits a skewed partition only if both sides were shuffled for the join and nothing downstream
    relies on its partitioning. An upstream or downstream aggregation on the same keys would prevent that, so
    the join adds a key, derived from the first join key, that no such aggregation shares.
    """
    derived_key_condition = f"hash(string(own.{on[0]})) = hash(string(other.{on[0]}))"
    join_condition = " AND ".join(
        [*(f"own.{name} = other.{name}" for name in on), derived_key_condition]
    )
    joined = left_df.alias("own").join(
        right_df.alias("other"), F.expr(join_condition), how
    )
    right_cols = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in right_df.columns if name not in on]
    )
    return joined.selectExpr("own.*", *(f"other.{name}" for name in right_cols))


def tiled_join(
    probes: DataFrame, index: DataFrame, on: Sequence[str], tile_rows: int
) -> DataFrame:
    """Run a salted equi-join for keys that are skewed on both sides, where cost is the product of the row counts.

    Each key's `index` rows are hashed into tiles of about `tile_rows` rows, and its probes are replicated to every
    tile. All matches are preserved, and each copy of a probe is compared with only one tile.
    """
    hot_keys = index.groupBy(*on).agg(
        F.expr(f"CAST(ceil(count(*) / {tile_rows}) AS INT) AS _tiles")
    )
    hot_keys = materialize(hot_keys.filter("_tiles > 1"), "crowded-keys")

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys, list(on), "left")
            .fillna({"_tiles": 1})
            .selectExpr(*df.columns, f"{salt_expr} AS _tile")
        )

    salted_index = add_salt(index, f"pmod(hash({', '.join(index.columns)}), _tiles)")
    replicated_probes = add_salt(probes, "explode(sequence(0, _tiles - 1))")
    return replicated_probes.join(salted_index.hint("merge"), [*on, "_tile"]).drop(
        "_tile"
    )
