"""Build boolean trigram queries that prefilter texts for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A query may produce false positives, but
never false negatives. Trigrams are normalized to lowercase ASCII, so queries are case-insensitive.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser

# A subpattern is expanded into its exact set of matching strings only up to this size.
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = str | AllOf | AnyOf

ANY_TEXT = AllOf(frozenset())

# Summary of a subpattern: either the set of strings it can match, or a query that all its matches satisfy.
_Summary = set[str] | Query


def trigram_query(pattern: str) -> Query:
    """Build the query for a Java regex. Return `ANY_TEXT` if no trigram is required or the syntax is Java-specific."""
    # Nested classes, class intersections, \v and free-spacing mode also parse in Python, but with different semantics.
    if re.search(
        r"\[\^?\]|\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-zA-Z]*[xu]", pattern
    ):
        return ANY_TEXT
    try:
        with warnings.catch_warnings(action="ignore"):
            return _as_query(_summarize_sequence(_parser.parse(pattern)))
    except re.error:
        return ANY_TEXT


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _summarize_sequence(items: Iterable[tuple]) -> _Summary:
    """Concatenate the exact sets of adjacent subpatterns up to the size limit, so trigrams span their boundaries."""
    finalized: list[_Summary] = []
    exact_strings = {""}
    for opcode, argument in items:
        item_summary = _summarize_item(opcode, argument)
        if not isinstance(item_summary, set):
            finalized += [exact_strings, item_summary]
            exact_strings = {""}
            continue
        if len(exact_strings) * len(item_summary) > _MAX_EXACT_STRINGS:
            finalized.append(exact_strings)
            suffixes = {string[-2:] for string in exact_strings}
            exact_strings = (
                suffixes
                if len(suffixes) * len(item_summary) <= _MAX_EXACT_STRINGS
                else {""}
            )
        exact_strings = {
            prefix + suffix for prefix in exact_strings for suffix in item_summary
        }
    return (
        _all_of(map(_as_query, [*finalized, exact_strings]))
        if finalized
        else exact_strings
    )


def _summarize_item(opcode: int, argument: object) -> _Summary:
    match opcode:
        case _parser.LITERAL:
            return _summarize_char_class([(opcode, argument)])
        case _parser.IN:
            return _summarize_char_class(argument)
        case _parser.AT | _parser.ASSERT | _parser.ASSERT_NOT:
            return {""}
        case _parser.SUBPATTERN:
            return _summarize_sequence(argument[-1])
        case _parser.ATOMIC_GROUP:
            return _summarize_sequence(argument)
        case _parser.BRANCH:
            return _summarize_alternation(
                [_summarize_sequence(branch) for branch in argument[1]]
            )
        case _parser.MAX_REPEAT | _parser.MIN_REPEAT | _parser.POSSESSIVE_REPEAT:
            return _summarize_repeat(*argument)
    return ANY_TEXT


def _summarize_char_class(members: list[tuple]) -> _Summary:
    if any(opcode not in (_parser.LITERAL, _parser.RANGE) for opcode, _ in members):
        return ANY_TEXT
    ranges = [
        value if opcode == _parser.RANGE else (value, value)
        for opcode, value in members
    ]
    if any(last > 127 for _, last in ranges):
        return ANY_TEXT
    characters = {
        chr(code).lower() for first, last in ranges for code in range(first, last + 1)
    }
    return characters if len(characters) <= _MAX_EXACT_STRINGS else ANY_TEXT


def _summarize_alternation(branches: list[_Summary]) -> _Summary:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _summarize_repeat(
    min_repeats: int, max_repeats: int, body: Iterable[tuple]
) -> _Summary:
    if (min_repeats, max_repeats) == (0, 1):
        return _summarize_alternation([_summarize_sequence(body), {""}])
    # Repetitions beyond the third add no new trigrams.
    required = _summarize_sequence(list(body) * min(min_repeats, 3))
    return required if min_repeats == max_repeats <= 3 else _as_query(required)


def _as_query(summary: _Summary) -> Query:
    if not isinstance(summary, set):
        return summary
    return _any_of(
        _all_of(string[start : start + 3] for start in range(len(string) - 2))
        for string in summary
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, AllOf) else [query])
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if ANY_TEXT in parts:
        return ANY_TEXT
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
