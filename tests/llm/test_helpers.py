"""Tests for the helpers shared by the corpus operators."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import classes, jaccard, words_of
from tests.support import create_df, rows
from truetally.llm import buckets, tasks, union_find
from truetally.llm.words import split_words
from truetally.sources.scratch import materialize

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB \t\n\x0b\x00é語\xa0", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_long_word_hashes_use_all_bytes():
    texts = ["x" * 5000 + suffix for suffix in "ab"] + ["a" * 8 + "b" * 8 + "c" * 8]
    texts.append("a" * 8 + "c" * 8 + "b" * 8)
    assert len(set(split_words(pa.array(texts)).hashes())) == 4


def test_slices_cover_every_row_once_without_splitting_long_texts():
    texts = pa.array(["x" * 9000, None, "", "y" * 600, "z"])
    chunks = [
        texts[row_slice].to_pylist() for row_slice in tasks.iter_slices(texts, 1024)
    ]
    assert chunks[0] == ["x" * 9000] and sum(chunks, []) == texts.to_pylist()


def test_combine_counts_preserves_totals_when_flushed_early(monkeypatch):
    monkeypatch.setattr(tasks, "_MAX_HELD_COUNTS", 6)
    key_batches = [list(range(start, start + 5)) for start in range(0, 40, 2)]
    totals = Counter()
    for batch in tasks.combine_counts(
        pa.table({"key": keys, "n": [1] * 5}) for keys in key_batches
    ):
        totals.update(dict(zip(*batch.to_pydict().values())))
    assert totals == Counter(sum(key_batches, []))


def test_sums_partial_arrays_across_tasks(spark):
    def count_ids(batches):
        for batch in batches:
            counts = np.bincount(batch["id"].to_numpy() % 5000, minlength=9000)
            yield from tasks.serialize_array_parts({"ids": counts})

    parts_df = spark.range(0, 15_000, numPartitions=4).mapInArrow(
        count_ids, tasks.ARRAY_PARTS
    )
    assert tasks.sum_array_parts(parts_df)["ids"].tolist() == [3] * 5000 + [0] * 4000


@pytest.mark.parametrize(("max_rows", "wanted"), [(5, 1), (4, 2), (2, 4), (0, 16)])
def test_min_count_threshold_respects_max_rows(spark, max_rows, wanted):
    counts_df = create_df(spark, "n long", [(1,), (1,), (2,), (3,), (9,)])
    assert tasks.find_min_count_threshold(counts_df, max_rows) == wanted


def test_union_find_handles_shuffled_chain_star_and_incremental_edges(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((199, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, None),
    ]
    forest_df = union_find.union(create_df(spark, "a long, b long", edges * 2))
    star_roots = dict.fromkeys([*range(101, 150), 199], 100)
    assert dict(rows(forest_df)) == dict.fromkeys(range(1, 40), 0) | star_roots
    merged_df = union_find.union(
        create_df(spark, "a long, b long", [(120, 30)]), forest_df
    )
    assert sorted(rows(merged_df)) == [
        (node, 0) for node in [*range(1, 40), 100, *star_roots]
    ]


def test_jaccard_clusters_match_brute_force_within_buckets(spark):
    rng = random.Random(1)
    bases = [range(start, start + 20) for start in (0, 6, 100)]
    shingle_sets = [
        {*rng.sample(rng.choice(bases), rng.randint(14, 20)), rng.randint(200, 230)}
        for _ in range(90)
    ]
    bucket_ids = [rng.sample(range(8), 2) for _ in shingle_sets]
    signatures_df = create_df(
        spark, "node long, buckets array<long>", list(enumerate(bucket_ids))
    )
    signatures_df = signatures_df.selectExpr("node", "explode(buckets) AS bucket")
    shingles_df = create_df(
        spark,
        "node long, shingles array<long>",
        list(enumerate(map(list, shingle_sets))),
    )
    candidates_df = materialize(
        buckets.find_candidate_nodes(signatures_df).join(shingles_df, "node")
    )
    roots = dict(rows(buckets.cluster_by_jaccard(candidates_df, 0.8)))

    def has_edge(left: int, right: int) -> bool:
        return (
            bool({*bucket_ids[left]} & {*bucket_ids[right]})
            and jaccard(shingle_sets[left], shingle_sets[right]) >= 0.8
        )

    expected = classes(range(90), has_edge)
    assert 5 < len({min(members) for members in expected.values()}) < 80
    assert (
        classes(range(90), lambda a, b: roots.get(a, a) == roots.get(b, b)) == expected
    )
