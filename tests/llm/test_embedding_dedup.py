"""Tests for embedding clustering against a brute-force reference, and binary code error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import LARGE_SCALE_CONF, classes, with_conflicting_columns
from tests.support import row_multiset, create_df, settings
from truetally.llm import binary_codes
from truetally.llm.embedding_dedup import choose_lsh_params, cluster_embeddings
from truetally.llm.tiles import link_groups


def embeddings(spark, data):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>", data)
    )


def test_inner_product_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(0)
    base, orthogonal = np.linalg.qr(rng.standard_normal((48, 2)))[0].T
    pair = np.array([base, 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal])
    codes = [binary_codes.encode(pair, seed) for seed in range(500)]
    errors = np.array(
        [
            binary_codes.estimate_inner_products(code, code)[0, 1] - 0.95
            for code in codes
        ]
    )
    std_errors = np.array(
        [binary_codes.standard_errors(code, code, 0.95)[0, 1] for code in codes]
    )
    assert abs(errors.mean()) < 0.004 and errors.std() < std_errors.mean() < 0.05
    assert (abs(errors) < 4 * std_errors).all()


@pytest.mark.parametrize("vectors", [0, 10**4, 10**10])
def test_lsh_params_bound_bucket_size_and_false_negative_rate(vectors):
    bands, bits = choose_lsh_params(vectors, 0.95, 1e-4)
    assert vectors / 2**bits <= 256 and (1 - 0.899**bits) ** bands <= 1e-4


def test_clusters_match_brute_force_across_multiple_tiles(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((150, 64))
    neighbours = centres[[0] * 120 + list(range(1, 41)) * 2]
    neighbours = neighbours + rng.standard_normal(neighbours.shape) * rng.uniform(
        0.1, 0.35, (len(neighbours), 1)
    )
    vectors = np.vstack([centres, neighbours, neighbours[:10]])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = classes(
        range(len(vectors)), lambda left, right: adjacency[left, right]
    )
    roots = {vec_id: min(members) for vec_id, members in components.items()}
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, roots[vec_id], vec_id == roots[vec_id])
        for vec_id in roots
    ]
    input_df = embeddings(spark, list(enumerate(vectors.tolist())))
    with settings(spark, LARGE_SCALE_CONF):
        assert row_multiset(cluster_embeddings(input_df, tile_vectors=40)) == Counter(
            expected
        )


def test_links_large_near_duplicate_group_without_pairwise_comparison(spark):
    def assert_no_near_pairs(left, right):
        assert not (any(left["near"].to_pylist()) and any(right["near"].to_pylist()))
        return np.zeros((len(left), len(right)), bool)

    members_df = spark.range(3000).selectExpr(
        "binary(string(id)) AS node", "2L AS copies", "7L AS group", "id >= 50 AS near"
    )
    result_df = link_groups(
        members_df, assert_no_near_pairs, lambda rows, _: rows["near"].to_numpy(), 20
    )
    assert row_multiset(
        result_df.select(result_df.partner.cast("string"), "links")
    ) == {("100", 2 * 2949): 2950}


def test_clusters_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    duplicates = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1e-310, 2e-310]),
    ]
    singletons = [(22, [1.0, 2.0, 0.0]), (23, [-1.0, -2.0]), (24, [3.0])]
    input_df = embeddings(
        spark,
        [*enumerate(invalid_vectors), *duplicates, *singletons, (None, [5.0, 0.0])],
    )
    assert row_multiset(cluster_embeddings(input_df)) == {
        **{(vec_id, 0, vec_id, True): 1 for vec_id in [*range(12), 22, 23, 24]},
        (20, 3, 20, True): 2,
        (21, 3, 20, False): 1,
        (None, 3, 20, False): 1,
        (None, 0, None, False): 1,
    }


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(embeddings(spark, [])).isEmpty()
