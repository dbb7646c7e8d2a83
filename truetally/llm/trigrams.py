"""An inverted trigram index and Boolean index queries derived from regular expressions.

Based on Russ Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries
are case-insensitive, so one index serves all patterns. A query is only a prefilter: it may produce
false positives, but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A subpattern that can match more strings than this is treated as matching anything.
_MAX_STRINGS = 12


class Query(NamedTuple):
    """A Boolean query over trigrams and subqueries: AND if `needs_all`, otherwise OR."""

    needs_all: bool
    terms: tuple["str | Query", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        trigram_sets = [
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        ]
        return set().union(*trigram_sets)

    def holds_for(self, trigrams: Column) -> Column:
        """Return a predicate that evaluates the query against a document's trigram array."""
        predicates = [
            (
                F.array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds_for(trigrams)
            )
            for term in self.terms
        ]
        return reduce(
            and_ if self.needs_all else or_, predicates, F.lit(self.needs_all)
        )


MATCH_ALL = Query(True, ())


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build (`trigram`, `doc_id`) postings, where a trigram is three bytes of lowercased UTF-8.

    Write the index sorted by trigram to reuse it across scans. If it is not materialized, Spark
    pushes a scan's filter below the shuffle and builds only the requested postings.
    """
    lowercased = documents.select(
        "doc_id", F.lower("text").cast("binary").alias("bytes")
    )
    starts = F.when(F.length("bytes") >= 3, F.sequence(F.lit(1), F.length("bytes") - 2))
    exploded = lowercased.select("doc_id", "bytes", F.explode(starts).alias("start"))
    trigram = F.substring("bytes", F.col("start"), 3)
    return exploded.select(trigram.alias("trigram"), "doc_id").distinct()


def candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `doc_id` that matches any query, with the matching query names in `meets`."""
    trigram = F.col("trigram").cast("string")
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    # Compare as strings so Spark can use a hash set; binary values would need a tree set.
    postings = index.filter(trigram.isin(query_trigrams))
    doc_trigrams = postings.groupBy("doc_id").agg(
        F.collect_set(trigram).alias("present")
    )
    matches = [
        F.when(query.holds_for(F.col("present")), name)
        for name, query in queries.items()
    ]
    doc_matches = doc_trigrams.select(
        "doc_id", F.array_compact(F.array(*matches)).alias("meets")
    )
    return doc_matches.filter(F.size("meets") > 0)


def build_trigram_query(pattern: str) -> Query:
    """Convert a regex to a query; return `MATCH_ALL` if unconstrained or in Java-only syntax."""
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        try:
            return _as_query(_analyze_sequence(_parser.parse(pattern)))
        except (re.error, FutureWarning):
            return MATCH_ALL


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Return the strings a node sequence can match if few, otherwise a query they all satisfy."""
    conjuncts, strings = [], {""}
    for part in (_analyze_node(*node) for node in nodes):
        if isinstance(part, Query):
            conjuncts, strings = [*conjuncts, strings, part], {""}
        elif len(strings) * len(part) > _MAX_STRINGS:
            conjuncts, strings = [*conjuncts, strings], part
        else:
            strings = {prefix + suffix for prefix in strings for suffix in part}
    return _all_of([*conjuncts, strings]) if conjuncts else strings


def _analyze_node(opcode: object, value: object) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, value)])
        case syntax.IN:
            if (syntax.LITERAL, ord("[")) in value:
                raise re.error("Java reads a bracket inside a class as a nested class")
            return _analyze_char_class(value)
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives([{""}, _analyze_sequence(body)])
            prefix = _analyze_sequence(list(body) * min(min_repeats, 3))
            return prefix if min_repeats == max_repeats <= 3 else _as_query(prefix)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _analyze_char_class(members: Iterable[tuple]) -> set[str] | Query:
    """Expand a small printable ASCII class to lowercase characters, or return `MATCH_ALL`."""
    chars = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = (value, value) if opcode == syntax.LITERAL else value
        if first < ord(" ") or last > ord("~"):
            return MATCH_ALL
        chars |= {chr(code_point).lower() for code_point in range(first, last + 1)}
    return chars if len(chars) <= _MAX_STRINGS else MATCH_ALL


def _merge_alternatives(parts: list[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(part, set) for part in parts)
        and sum(map(len, parts)) <= _MAX_STRINGS
    ):
        return set().union(*parts)
    return _any_of(map(_as_query, parts))


def _as_query(part: set[str] | Query) -> Query:
    if isinstance(part, Query):
        return part
    return _any_of(
        Query(True, tuple(string[i : i + 3] for i in range(len(string) - 2)))
        for string in sorted(part)
    )


def _all_of(parts: Iterable[set[str] | Query]) -> Query:
    return Query(
        True, tuple(query for query in map(_as_query, parts) if query != MATCH_ALL)
    )


def _any_of(queries: Iterable[Query]) -> Query:
    terms = tuple(queries)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)
