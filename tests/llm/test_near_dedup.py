"""Test near-duplicate clustering against a brute-force reference, and HyperMinHash accuracy."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    classes,
    documents,
    replace_random_words,
    jaccard,
    random_text,
    words_of,
)
from tests.support import assert_matches_sql, row_multiset, settings
from truetally.llm import arrays, hyperminhash, queries
from truetally.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates

BASE = random_text(0, 100)
BOILERPLATE = random_text(1, 40)
LONG = random_text(2, 60_000)
EDGE_CASE_DOCS = [
    (1000, None),
    (1001, None),
    (1002, ""),
    (1003, " \n"),
    (1004, "Two Words"),
    (1005, "two\twords "),
    (1006, "É"),
    (1007, "é"),
    (1008, "a b c d e f g"),
    (1009, "a b c d e f g h"),
    (1010, "a b c d e f"),
    (None, "two words"),
    (None, "no id at all"),
    *[(1011, "a repeated row")] * 3,
    (1011, "one id, another text"),
    (1013, LONG),
    (1012, replace_random_words(LONG, 0, 100)),
    (1014, LONG[:20_000] + random_text(3, 50_000)),
]


def shingles(text: str | None) -> set:
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def build_sketches(*hash_sets: np.ndarray) -> np.ndarray:
    offsets = arrays.lengths_to_offsets(np.array([len(hashes) for hashes in hash_sets]))
    return hyperminhash.sketch(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]), offsets
    )


def test_clusters_match_brute_force_reference(spark):
    near_dupes = [replace_random_words(BASE, seed, seed % 6) for seed in range(90)]
    near_dupes += [
        replace_random_words(text, seed, 2)
        for seed, text in enumerate(near_dupes[:40], 100)
    ]
    boilerplate_texts = [
        f"{BOILERPLATE} {random_text(seed, seed % 20)}" for seed in range(200, 240)
    ]
    docs = [*enumerate(near_dupes + boilerplate_texts), *EDGE_CASE_DOCS]
    shingle_sets = {row: shingles(row[1]) for row in docs}
    clusters = classes(
        shingle_sets, lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.75
    )

    expected = Counter()
    for row in docs:
        min_id = min(
            (doc_id for doc_id, _ in clusters[row] if doc_id is not None), default=None
        )
        expected[
            row[0],
            len(shingle_sets[row]),
            min_id,
            min_id is not None and row[0] == min_id,
        ] += 1
    assert expected[1009, 4, 1008, False] and expected[1010, 2, 1010, True]
    with settings(spark, LARGE_SCALE_CONF):
        assert row_multiset(cluster_near_duplicates(documents(spark, docs))) == expected


def test_keeps_exactly_one_row_per_cluster(spark):
    duplicates = {
        (1005, "two\twords "),
        (None, "two words"),
        (1009, "a b c d e f g h"),
        (1013, LONG),
    }
    deduped_df = drop_near_duplicates(documents(spark, EDGE_CASE_DOCS))
    assert row_multiset(deduped_df) == row_multiset(
        documents(spark, list(set(EDGE_CASE_DOCS) - duplicates))
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_minhash_dedup_matches_reference_sql(spark, sample_dir):
    result = queries.minhash_dedup(spark, sample_dir)
    assert_matches_sql(result, queries.MINHASH_DEDUP_SQL, sample_dir)


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 7 << 56 | 0b0001_1000000001 << 42
    (registers,) = build_sketches(np.array([min_hash, 7 << 56 | 1 << 55], np.uint64))
    assert (
        registers[7] == (3 + 1) << 10 | 0b1000000001
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("union", [8, 200, 8000])
def test_pairs_at_threshold_have_accurate_estimates_and_share_lsh_band(union):
    hashes = np.random.default_rng(0).integers(0, 2**64, (300, union), np.uint64)
    left = build_sketches(*hashes[:, union // 8 :])
    right = build_sketches(*hashes[:, : -(union // 8)])
    sizes = np.full(300, union * 7 // 8)
    estimates, _ = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert (
        (hyperminhash.band_keys(left, 5) == hyperminhash.band_keys(right, 5))
        .any(axis=1)
        .all()
    )
    disjoint_estimates = hyperminhash.estimate_jaccard(
        left, np.roll(right, 1, axis=0), sizes, sizes
    )[0]
    assert abs(disjoint_estimates.mean()) < 2e-4
