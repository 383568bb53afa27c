"""Detect and redact credentials using only built-in Spark SQL functions.

Each rule's pattern is compiled to a trigram query. The trigram index selects the candidate documents that satisfy
the query, and the regex runs only on those. A rule with no required trigrams runs on every document.

Null text contains no secrets and stays null. Texts are scanned in full. Rows with a null id cannot be looked up in
the index, so they are scanned with every rule. Duplicate rows each get a result. Other columns pass through unless
their names collide with an output column. Empty input produces empty output.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.llm.frames import (
    INPUT_STRUCT,
    restore_input_columns,
    nest_input_columns,
    store,
)
from fundsieve.llm.trigram_index import find_candidates, build_trigram_postings
from fundsieve.llm.trigram_queries import ANY_TEXT, trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Matches are found left to right and do not overlap. Matches whose capture `group` is shorter than `min_length`
    characters are then dropped.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials that can be identified by their documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=]*(?:-----END [A-Z ]{1,32}-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{32,}=*"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    postings: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a `secrets` column with the (kind, start, end) of each match, sorted by start and then by rule order.

    Offsets are zero-based code points, and the end is exclusive. `postings` is a prebuilt trigram index of `docs`.
    """
    candidates = _with_candidate_rules(docs, rules, postings, id_column, text_column)
    spans = _spans(F.col(INPUT_STRUCT)[text_column], rules, F.char_length)
    secrets = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return restore_input_columns(candidates.withColumn("secrets", secrets), "secrets")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    mask: str = "[SECRET]",
    postings: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each match in the text column with `mask`. Overlapping matches are merged into a single mask."""
    candidates = _with_candidate_rules(docs, rules, postings, id_column, text_column)
    text = F.col(INPUT_STRUCT)[text_column]
    # Byte offsets locate each slice in constant time; code point offsets would rescan the text for every slice.
    redacted = _let(
        _spans(text, rules, F.octet_length),
        lambda spans: _mask_spans(text, spans, mask),
    )
    return restore_input_columns(
        candidates.withColumn(
            INPUT_STRUCT, F.col(INPUT_STRUCT).withField(text_column, redacted)
        )
    )


def _with_candidate_rules(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    postings: DataFrame | None,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Nest the input columns and add `kinds`, the rule kinds that may match each document."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError(
            "At least one rule is needed, and each needs a kind of its own."
        )
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != ANY_TEXT
    }
    unindexed_kinds = F.lit(
        [kind for kind in queries if kind not in indexed_queries]
    ).cast("array<string>")
    postings = (
        build_trigram_postings(docs, id_column, text_column)
        if postings is None
        else postings
    )
    candidates = store(find_candidates(postings, indexed_queries), "secret-candidates")
    joined = nest_input_columns(docs, id=F.col(id_column)).join(
        candidates, "id", "left"
    )
    kinds = F.concat(F.coalesce("satisfied", F.array()), unindexed_kinds)
    return joined.withColumn(
        "kinds", F.when(F.isnull("id"), F.lit(list(queries))).otherwise(kinds)
    )


def _spans(
    text: Column, rules: Sequence[SecretRule], length_fn: Callable[[Column], Column]
) -> Column:
    """Return the sorted (start, rank, end, kind) spans of all matches, with offsets in the units of `length_fn`."""

    def match_rule(rank: int, rule: SecretRule) -> Column:
        has_match = F.array_contains("kinds", rule.kind) & text.rlike(rule.pattern)
        return F.when(has_match, _rule_spans(text, rank, rule, length_fn)).otherwise(
            F.array()
        )

    return F.sort_array(
        F.concat(*(match_rule(rank, rule) for rank, rule in enumerate(rules)))
    )


def _rule_spans(
    text: Column, rank: int, rule: SecretRule, length_fn: Callable[[Column], Column]
) -> Column:
    """Return one rule's match spans. Spark reports no offsets, so they are prefix sums of gap and match lengths."""

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - length_fn(match),
            "rank": F.lit(rank),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
            ),
            lambda a, b: a + b,
        )
        return F.zip_with(matches, ends, build_span)

    spans = _let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)
    if not rule.min_length:
        return spans
    captures = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    valid_spans = F.zip_with(
        spans,
        captures,
        lambda span, capture: F.when(F.length(capture) >= rule.min_length, span),
    )
    return F.array_compact(valid_spans)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def apply_masks(data: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            unmasked = F.substring(
                data, max_ends[index] + 1, span["start"] - max_ends[index]
            ).cast("string")
            return F.when(
                span["start"] >= max_ends[index], F.concat(unmasked, F.lit(mask))
            )

        tail = F.substr(data, F.array_max(max_ends) + 1).cast("string")
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    max_ends = F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0)
    redacted = _let(
        text.cast("binary"),
        lambda data: _let(max_ends, lambda ends: apply_masks(data, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling. Appending one element at a time would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc, lambda x, index: F.coalesce(combine(x, F.get(acc, index - stride)), x)
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return _let(values.cast("array<int>"), scan)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]
