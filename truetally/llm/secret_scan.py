"""Detect credentials in text using only Spark built-in functions.

A trigram index selects the candidate documents for each rule, and the rule's regular expression
runs only on those. A rule with no required trigrams runs on every document.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.llm import trigrams
from truetally.llm.columns import broadcast_if_small, let
from truetally.sources.scratch import materialize

_PREFIX_SUM_BLOCK_SIZE = 128


class Rule(NamedTuple):
    """A secret detection rule. `pattern` is a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. A match whose capture `group` is shorter than
    `min_length` is dropped, but still consumes its text.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a recognisable, publicly documented format.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each document's `doc_id` and `spans` (the `start`, `end` and `kind` of each match).

    Offsets are in code points, end exclusive. Spans are sorted by start, then by the order of
    `rules`, and spans of different kinds may overlap. A null or empty text has no spans. Null and
    duplicate ids are preserved, and each row gets the spans of its own text.

    Args:
        index: precomputed `build_trigram_index` output for these documents; built if omitted.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each kind once")
    texts = documents.select("doc_id", "text")
    queries = {rule.kind: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    index_queries = {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }
    if index_queries:
        postings = trigrams.build_trigram_index(texts) if index is None else index
        candidates = materialize(trigrams.candidates(postings, index_queries)).toDF(
            "candidate", "meets"
        )
        candidates = broadcast_if_small(candidates, 64 + 24 * F.size("meets"))
        texts = texts.join(
            candidates, F.col("doc_id").eqNullSafe(F.col("candidate")), "left"
        )

    def apply_rule(order: int, rule: Rule) -> Column:
        is_candidate = (
            F.array_contains("meets", rule.kind)
            if rule.kind in index_queries
            else F.lit(True)
        )
        return F.coalesce(F.when(is_candidate, _match_spans(rule, order)), F.array())

    sorted_spans = F.sort_array(
        F.concat(*[apply_rule(order, rule) for order, rule in enumerate(rules)])
    )
    spans = F.transform(sorted_spans, lambda span: span.dropFields("order"))
    return texts.select("doc_id", spans.alias("spans"))


def _match_spans(rule: Rule, order: int) -> Column:
    """Return a rule's spans in `text`, or null if its pattern does not match.

    End offsets are the prefix sums of the lengths of each match and its preceding gap.
    """

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def get_capture_lengths(group: int) -> Column:
        return get_lengths(F.regexp_extract_all("text", F.lit(rule.pattern), group))

    def build_span(end: Column, length: Column) -> Column:
        fields = {"start": end - length, "order": order, "end": end, "kind": rule.kind}
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    def build_spans(lengths: Column) -> Column:
        gaps = F.slice(get_lengths(F.split("text", rule.pattern)), 1, F.size(lengths))
        ends = let(
            F.zip_with(gaps, lengths, lambda gap, length: gap + length), _prefix_sums
        )
        nullable_spans = F.zip_with(
            F.zip_with(ends, lengths, build_span),
            get_capture_lengths(rule.group) if rule.group else lengths,
            lambda span, length: F.when(length >= rule.min_length, span),
        )
        return F.when(
            F.size(lengths) > 0, F.filter(nullable_spans, lambda span: span.isNotNull())
        )

    return let(get_capture_lengths(0), build_spans)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array in blocks, to avoid re-summing each full prefix."""

    def sum_slice(numbers: Column, start: Column | int, count: Column | int) -> Column:
        return F.aggregate(
            F.slice(numbers, start, count), F.lit(0), lambda acc, x: acc + x
        )

    def scan_block(start: Column, offset: Column) -> Column:
        block = F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE)
        return F.transform(block, lambda _, i: offset + sum_slice(values, start, i + 1))

    def scan_blocks(totals: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: let(
                sum_slice(totals, 1, i), lambda offset: scan_block(start, offset)
            ),
        )

    starts = F.sequence(F.lit(1), F.size(values), F.lit(_PREFIX_SUM_BLOCK_SIZE))
    block_totals = F.transform(
        starts, lambda start: sum_slice(values, start, _PREFIX_SUM_BLOCK_SIZE)
    )
    return F.flatten(let(block_totals, scan_blocks))
