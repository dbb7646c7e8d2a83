"""Test secret scanning against Python's `re` module. All credentials in this file are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import LARGE_SCALE_CONF, documents, random_text
from tests.support import rows, settings
from truetally.llm import queries
from truetally.llm.secret_scan import RULES, Rule, find_secrets
from truetally.llm.trigrams import (
    MATCH_ALL,
    Query,
    candidates,
    build_trigram_index,
    build_trigram_query,
)

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "EXAMPLE0" * 2
TEXTS = [
    (1, None),
    (2, ""),
    (3, "ab"),
    (4, f'é😀 Token = "{HEX}" and {ACCESS}, {ACCESS[:-1]} {HEX[:-1]}'),
    (5, "token: token: hunter22 API_KEY=short apikey:'longer'"),
    (6, f"toKen=abcdefgh paſsword=abcdefgh İİ PassWD={ACCESS}"),
    (7, "-----BEGIN RSA PRIVATE KEY----- ghp_" + "x" * 36 + " xoxb-0000000000"),
    (8, "tok oke ken, but never the word"),
    (None, "secret=123456"),
    (9, "secret=123456"),
    (9, "secret=123456"),
    (9, random_text(1, 20)),
    (
        10,
        " ".join(
            f"{random_text(seed, 9)} secret={seed:x}{HEX}" for seed in range(3000)
        ),
    ),
]


def reference_spans(text: str | None, rules=RULES) -> tuple:
    matches = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((start, end, kind) for start, _, end, kind in sorted(matches))


def collect_spans(df) -> Counter:
    return Counter((doc_id, tuple(map(tuple, spans))) for doc_id, spans in rows(df))


def holds(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(holds(term, text) for term in query.terms)


@pytest.mark.parametrize("plans", [{}, LARGE_SCALE_CONF])
def test_spans_match_full_regex_scan(spark, plans, capsys):
    with settings(spark, plans):
        result = find_secrets(documents(spark, TEXTS))
        assert collect_spans(result) == Counter(
            (doc_id, reference_spans(text)) for doc_id, text in TEXTS
        )
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_only_rules_without_trigrams_bypass_index(spark):
    docs_df = documents(spark, [(1, f"token={HEX}"), (2, f"token={HEX}")])
    result = find_secrets(
        docs_df, index=build_trigram_index(docs_df.where("doc_id = 1"))
    )
    kinds = {doc_id: [span.kind for span in spans] for doc_id, spans in rows(result)}
    assert kinds == {1: ["assign", "hex"], 2: ["hex"]}


def test_candidate_lookup_intersects_posting_lists(spark):
    index = build_trigram_index(
        documents(spark, [(1, "a TOKEN"), (2, "toke"), (3, "akia passwd")])
    )
    queries_by_kind = {
        rule.kind: build_trigram_query(rule.pattern) for rule in RULES[:2]
    }
    assert dict(rows(candidates(index, queries_by_kind))) == {
        1: ["assign"],
        3: ["assign", "access"],
    }


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "ab", "abc|d", "(abc)?", r"\p{L}abc", "[a[b]]cd", "[a&&b]cd"],
)
def test_patterns_without_required_trigram_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)
    atoms = [
        "a",
        "b",
        "C",
        "abc",
        "[ab]",
        "[^a]",
        ".",
        "(ab|ca)",
        "(a|bcc|)",
        "(?=a)a",
        "(ab+c)",
    ]
    quantifiers = ["", "", "", "?", "*", "+", "{2}", "{2,4}", "{4}"]
    texts = ["".join(rng.choices("abcC", k=12)) for _ in range(300)]
    num_pruned = 0
    for _ in range(400):
        pattern = "".join(rng.choice(atoms) + rng.choice(quantifiers) for _ in range(4))
        query = build_trigram_query(pattern)
        pruned_texts = [text for text in texts if not holds(query, text)]
        assert not any(re.search(pattern, text) for text in pruned_texts), pattern
        num_pruned += len(pruned_texts)
    assert num_pruned > 10_000


def test_handles_empty_table_and_rules_without_trigrams(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
    result = find_secrets(documents(spark, [(1, "pin 1234")]), [Rule("pin", r"\d{4}")])
    assert collect_spans(result) == {(1, ((4, 8, "pin"),)): 1}


def test_secret_scan_digest_includes_only_base_kinds(spark, tmp_path):
    text = f"token={HEX} xoxb-0000000000"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:0:30,hex:6:30"
    expected = (
        1,
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},slack_token:31:46",
    )
    assert rows(queries.secret_scan(spark, str(tmp_path))) == [expected]
