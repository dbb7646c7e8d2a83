"""Tests for winnowing-based decontamination against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_matches_sql, row_multiset, create_df, rows, settings
from truetally.llm import queries
from truetally.llm.decontamination import drop_contaminated, find_contamination

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PASSAGE = random_text(0, 30).split()


def random_two_word_text(seed: int, num_words: int) -> str:
    """Generate text from a two-word vocabulary, so n-gram ties and duplicates are frequent."""
    return " ".join(random.Random(seed).choices("xy", k=num_words))


BENCHMARK_ITEMS = [
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[5:20])),
    (9, " ".join(PASSAGE[5:20])),
    (1, "Café"),
    (2, "one two three four five six seven"),
    (3, None),
    (4, "?!"),
    (None, "without an id"),
    (5, random_two_word_text(0, 40)),
    (6, "z " * 12),
]
TEXTS = [
    (1, None),
    (2, ""),
    (3, "_".join(PASSAGE[3:13]).upper()),
    (4, " ".join(PASSAGE[3:12])),
    (5, "CAFé, CAFÉ and cafés"),
    (6, "one two three four five six"),
    (7, "seven; one two three four five six seven"),
    (None, "without an id"),
    *[(8, "z " * 25)] * 2,
    (8, "z " * 9),
    (
        9,
        f"{random_text(1, 100_000)} {' '.join(PASSAGE[:10])} - gap - {' '.join(PASSAGE[8:])}",
    ),
    *[(seed, random_two_word_text(seed, 60)) for seed in range(20, 60)],
]


def benchmark(spark, data):
    return with_conflicting_columns(create_df(spark, "item_id long, text string", data))


def reference_hits(text: str | None) -> tuple:
    words = words_of(text, WORD_PATTERN)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = words_of(item_text, WORD_PATTERN)
        size = min(len(item_words), 10)
        windows = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(item_ids - {None})),
    )


@pytest.mark.parametrize(("gram", "plans"), [(6, {}), (2, LARGE_SCALE_CONF), (12, {})])
def test_finds_all_matching_windows_for_any_ngram_size(spark, gram, plans):
    tables = documents(spark, TEXTS), benchmark(spark, BENCHMARK_ITEMS)
    with settings(spark, plans):
        result = rows(find_contamination(*tables, gram=gram))
    actual = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            tuple(i for span in spans for i in range(*span)),
            tuple(item_ids),
        )
        for doc_id, n_words, n_hit, spans, item_ids in result
    )
    assert actual == Counter((doc_id, *reference_hits(text)) for doc_id, text in TEXTS)


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_rows = [row for row in TEXTS if not reference_hits(row[1])[1]]
    result_df = drop_contaminated(
        documents(spark, TEXTS), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert (8, "z " * 9) in clean_rows and row_multiset(result_df) == row_multiset(
        documents(spark, clean_rows)
    )


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert rows(result_df) == [(1, 2, 0, [], [])]


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.decontamination(spark, sample_dir)
    assert not result_df.filter("contaminated").isEmpty()
    assert_matches_sql(result_df, queries.DECONTAMINATION_SQL, sample_dir)
