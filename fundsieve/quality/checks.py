"""Define data-quality checks and evaluate them in a batch with one scan per table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from fundsieve.functions.ratios import percent
from fundsieve.sources.tables import Tables

VERDICTS = ("PASS", "WARN", "FAIL")

Source = str | Callable[[Tables], DataFrame]


@dataclass(frozen=True)
class Measure:
    """A scalar metric: a SQL aggregate over a named table or a DataFrame that a function derives from the tables."""

    source: Source
    aggregate: str


@dataclass(frozen=True)
class Check:
    """A data-quality check on one or more measures.

    `passes`, `warns` and `actual` are SQL templates that reference `measures` by name in braces. The check
    fails if neither `passes` nor `warns` is true. `expected` is a human-readable description of a passing result.
    """

    name: str
    expected: str
    measures: Mapping[str, Measure]
    passes: str
    warns: str = "false"
    actual: str = "{value}"


def rows(source: Source, condition: str | None = None) -> Measure:
    """Measure the row count, optionally filtered by a condition."""
    return Measure(source, f"count_if({condition})" if condition else "count(*)")


def distinct(source: Source, column: str) -> Measure:
    """Measure the exact count of distinct non-null values."""
    return Measure(source, f"count(DISTINCT {column})")


def row_percentage(source: Source, condition: str, among: str = "true") -> Measure:
    """Measure the rows matching `condition` as a percentage of those matching `among`; null if the denominator is 0."""
    return Measure(source, percent(f"count_if({condition})", f"count_if({among})"))


def expect_positive(name: str, measure: Measure) -> Check:
    return Check(name, "more than 0", {"value": measure}, passes="{value} > 0")


def expect_zero(name: str, measure: Measure, only_warn: bool = False) -> Check:
    return Check(
        name, "0", {"value": measure}, passes="{value} = 0", warns=str(only_warn)
    )


def expect_equal(name: str, measure: Measure, other: Measure, expected: str) -> Check:
    return Check(
        name, expected, {"value": measure, "other": other}, passes="{value} = {other}"
    )


def expect_at_most(
    name: str, measure: Measure, pass_limit: float, warn_limit: float | None = None
) -> Check:
    """Build a check that a percentage is at most `pass_limit`. Without `warn_limit`, it can warn but never fails."""
    warn_sql = "true" if warn_limit is None else f"{{value}} <= {warn_limit}"
    return Check(
        name,
        f"at most {pass_limit}%",
        {"value": measure},
        f"{{value}} <= {pass_limit}",
        warn_sql,
    )


def warn_outside_range(name: str, measure: Measure, low: float, high: float) -> Check:
    """Build a check that warns when a percentage is outside its expected range."""
    return Check(
        name,
        f"{low}% to {high}%",
        {"value": measure},
        f"{{value}} BETWEEN {low} AND {high}",
        "true",
    )


def expect_non_empty(tables_by_label: Mapping[str, str]) -> tuple[Check, ...]:
    """Build a `<label>_not_empty` check for each table, since other checks can pass trivially on empty input."""
    return tuple(
        expect_positive(f"{label}_not_empty", rows(table))
        for label, table in tables_by_label.items()
    )


def verdict_sql(pass_sql: str, warn_sql: str) -> str:
    """Return a SQL expression that yields PASS or WARN for the first true condition, and FAIL otherwise."""
    return (
        f"CASE WHEN {pass_sql} THEN 'PASS' WHEN {warn_sql} THEN 'WARN' ELSE 'FAIL' END"
    )


def referenced_tables(checks: Sequence[Check]) -> list[str]:
    """Return the names of the tables that the checks reference directly."""
    sources = (
        measure.source for check in checks for measure in check.measures.values()
    )
    return [source for source in dict.fromkeys(sources) if isinstance(source, str)]


def evaluate(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return one row per check with check_name, check_result, expected_value and actual_value.

    Measures on the same table, even under different names, share one aggregation. All checks run as one Spark query.
    """
    measures = dict.fromkeys(
        measure for check in checks for measure in check.measures.values()
    )
    aliases = {measure: f"m{index}" for index, measure in enumerate(measures)}
    sources = dict.fromkeys(measure.source for measure in measures)
    df_by_source = {
        source: tables[source] if isinstance(source, str) else source(tables)
        for source in sources
    }

    def aggregate_measures(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"{m.aggregate} AS {aliases[m]}"
                for m in measures
                if df_by_source[m.source] is df
            )
        )

    def build_result_sql(check: Check) -> str:
        columns = {name: aliases[measure] for name, measure in check.measures.items()}
        pass_sql, warn_sql, actual_sql = (
            sql.format(**columns) for sql in (check.passes, check.warns, check.actual)
        )
        return f"'{check.name}', {verdict_sql(pass_sql, warn_sql)}, '{check.expected}', CAST({actual_sql} AS DOUBLE)"

    per_source = map(aggregate_measures, dict.fromkeys(df_by_source.values()))
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            per_source,
        )
        .selectExpr(*(f"max({column}) AS {column}" for column in aliases.values()))
        .selectExpr(f"""
            stack({len(checks)}, {", ".join(map(build_result_sql, checks))})
            AS (check_name, check_result, expected_value, actual_value)""")
    )
