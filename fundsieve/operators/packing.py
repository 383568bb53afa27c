"""Pack short string columns into one value to avoid per-column offset and padding overhead in a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

_SEPARATOR = r"'\u001F'"
_NULL_MARKER = r"'\u001E'"


def with_packed_strings(
    df: DataFrame,
    string_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pack `string_cols`, apply a `transform` that adds columns without reading the packed ones, then unpack.

    Packing prevents column pruning, so use this only when all result columns are read. Values that would not
    survive the concatenate/split round trip are stored in an array instead.
    """
    concat_expr = f"concat_ws({_SEPARATOR}, {', '.join(f'coalesce({name}, {_NULL_MARKER})' for name in string_cols)})"
    has_collision = " OR ".join(
        f"contains({name}, {_SEPARATOR}) OR {name} = {_NULL_MARKER}"
        for name in string_cols
    )
    packed = (
        df.selectExpr("*", f"{concat_expr} AS _joined")
        .selectExpr(
            "*",
            f"if({has_collision} OR NOT is_valid_utf8(_joined), array({', '.join(string_cols)}), NULL) AS _listed",
        )
        .drop(*string_cols)
    )
    result = transform(packed)
    unpack_exprs = (
        f"if(_listed IS NULL, nullif(_parts[{index}], {_NULL_MARKER}), _listed[{index}]) AS {name}"
        for index, name in enumerate(string_cols)
    )
    return (
        result.selectExpr("*", f"split(_joined, {_SEPARATOR}) AS _parts")
        .selectExpr("*", *unpack_exprs)
        .select(
            *df.columns,
            *(name for name in result.columns if name not in packed.columns),
        )
    )
