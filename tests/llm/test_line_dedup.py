"""Tests for line deduplication against a brute-force pairwise reference."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    classes,
    documents,
    replace_random_words,
    jaccard,
    random_text,
)
from tests.support import row_multiset, rows, settings
from truetally.llm import line_dedup
from truetally.llm.line_dedup import LineSimilarity, dedup_lines, drop_repeated_lines


def shingles(line: str) -> set[str]:
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def reference_dedup(docs: list[tuple]) -> Counter:
    first_occurrence = {}
    for doc_id, text in sorted(set(docs), key=lambda row: (row[0] is None, row[0])):
        for index, line in enumerate((text or "").split("\n")):
            first_occurrence.setdefault(
                line.strip(" \t\r"), (doc_id is None, doc_id, index)
            )
    shingle_sets = {line: shingles(line) for line in first_occurrence if line}
    components = classes(
        shingle_sets,
        lambda left, right: jaccard(shingle_sets[left], shingle_sets[right]) >= 0.8,
    )
    retained_positions = {
        min(map(first_occurrence.get, lines)) for lines in components.values()
    }

    result = Counter()
    for doc_id, text in docs:
        lines = dict(enumerate((text or "").split("\n")))
        non_blank = [index for index, line in lines.items() if line.strip(" \t\r")]
        removed = [
            index
            for index in non_blank
            if (doc_id is None, doc_id, index) not in retained_positions
        ]
        deduped_text = "\n".join(
            line for index, line in lines.items() if index not in removed
        )
        result[doc_id, text and deduped_text, tuple(removed)] += 1
    return result


def test_keeps_one_line_per_connected_component(spark):
    bases = [random_text(0, 60), random_text(1, 40, "aé語😀bc"), random_text(2, 15)]
    lines = [
        replace_random_words(base, seed, seed % 7)
        for base in bases
        for seed in range(35)
    ]
    lines += [random_text(seed, 8) for seed in range(100, 140)]
    lines += ["ok", " ok\r", "OK", "é", "é", "", " "] * 2
    random.Random(0).shuffle(lines)
    long_line = random_text(3, 30_000, "abcdé")
    docs = [(doc_id, "\n".join(lines[doc_id::30])) for doc_id in range(30)]
    docs += [(40, None), (41, ""), (42, "\n\n"), (None, f"{bases[0]}\nno id")]
    docs += [(43, "same\nsame\n"), *[(44, "a repeated row")] * 2]
    docs += [(46, long_line), (45, replace_random_words(long_line, 0, 50))]
    with settings(spark, LARGE_SCALE_CONF):
        actual = rows(
            dedup_lines(documents(spark, docs), LineSimilarity(bands=24, band_size=3))
        )
    assert Counter(
        (doc_id, text, tuple(removed)) for doc_id, text, removed in actual
    ) == reference_dedup(docs)


def shortened(seed: int) -> tuple[str, str]:
    line = random_text(seed, 4 + seed % 80)
    return line, line[: len(line) * 5 // 6 + 2]


def stuttering(seed: int) -> tuple[str, str]:
    """Return two deliberately corrupted lines with the same words but different repeat counts."""
    words = random_text(seed, 2 + seed % 5, "aéiou語").split()
    return tuple(
        "".join(f"{word} " * repeats for word in words).strip() for repeats in (9, 200)
    )


@pytest.mark.parametrize("make_pair", [shortened, stuttering])
def test_default_lsh_bands_have_high_recall(spark, make_pair):
    pairs = list(map(make_pair, range(600)))
    assert all(0.8 <= jaccard(*map(shingles, pair)) for pair in pairs)
    lines_df = line_dedup._lines(
        documents(spark, list(enumerate(map("\n".join, pairs))))
    )
    tagged_df = lines_df.selectExpr("node", "line", "place.document.doc_id AS repeats")
    signatures_df = line_dedup._compute_signatures(tagged_df, LineSimilarity())
    collisions_df = (
        signatures_df.groupBy("repeats", "bucket").count().filter("count > 1")
    )
    num_unequal_pairs = sum(left != right for left, right in pairs)
    assert (
        collisions_df.select("repeats").distinct().count() >= 0.985 * num_unequal_pairs
    )


def test_deduplicates_lines_when_probes_miss_repetition(spark):
    def make_padded_line(seed: int, length: int) -> str:
        # Synthetic line: a long run of dashes with its only two words at the probe positions.
        line = ["-"] * length
        for index, fraction in enumerate(line_dedup._PROBE_POSITIONS):
            offset = round(length * fraction)
            line[offset : offset + 4] = random.Random(2 * seed + index).choices(
                "abcdefghijklmnop", k=4
            )
        return "".join(line)

    lines = [
        make_padded_line(seed, length)
        for seed in range(12)
        for length in (20_000, 20_000, 900)
    ]
    result_df = dedup_lines(documents(spark, list(enumerate(lines))))
    expected = [(doc_id, [0] if doc_id % 3 else []) for doc_id in range(len(lines))]
    assert (
        sorted(map(tuple, result_df.select("doc_id", "removed").collect())) == expected
    )


def test_lsh_band_aggregation_avoids_sort_fallback(spark):
    def get_fallback_counts(plan) -> list[int]:
        metric = plan.metrics().get("numTasksFallBacked")
        children = plan.children()
        child_counts = [
            n
            for i in range(children.size())
            for n in get_fallback_counts(children.apply(i))
        ]
        return (
            [metric.get().value(), *child_counts]
            if metric.isDefined()
            else child_counts
        )

    lines_df = spark.range(0, 1000, 1, 1).selectExpr(
        "id node", "md5(string(id)) line", "true repeats"
    )
    with settings(
        spark, line_dedup._FAST_HASH_MAP_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        buckets_df = line_dedup._assign_lsh_buckets(lines_df, LineSimilarity())
        assert len(buckets_df.collect()) == 1000
    assert set(
        get_fallback_counts(buckets_df._jdf.queryExecution().executedPlan())
    ) == {0}


def test_drops_emptied_documents_and_preserves_other_columns(spark):
    docs = [
        (1, "first\nsecond"),
        (2, "second\n\nfirst"),
        (3, "first\nthird"),
        (4, None),
        (5, ""),
    ]
    expected = [(1, "first\nsecond"), (3, "third"), (4, None), (5, "")]
    result_df = drop_repeated_lines(documents(spark, docs), keep_emptied=False)
    assert row_multiset(result_df) == row_multiset(documents(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
