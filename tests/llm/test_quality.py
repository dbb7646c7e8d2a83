"""Test k-nearest-neighbour quality scores against a reference weighted vote and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, assign_fold, random_text, read_sample_rows
from tests.support import row_multiset, create_df, rows
from truetally.llm import queries
from truetally.llm.quality import (
    drop_low_quality,
    embed_texts,
    score_quality,
    train_quality_model,
)


def low_quality_text(seed: int, num_words: int = 80) -> str:
    """Generate corrupted text: uppercase with exclamation marks, or a single repeated word."""
    uppercase_text = random_text(seed, num_words).upper().replace(" ", "!! ")
    return uppercase_text if seed % 2 else f"{random_text(seed, 1)} " * num_words


EXAMPLES = [
    (seed, random_text(seed, 80) if seed < 60 else low_quality_text(seed))
    for seed in range(100)
]


def labels(spark, values):
    return create_df(spark, "doc_id long, quality int", values)


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id < 60)) for doc_id in range(100)] + [
        (0, 1),
        (None, 0),
        (1, None),
        (500, 0),
    ]
    return train_quality_model(
        documents(spark, EXAMPLES + EXAMPLES[:3]), labels(spark, label_rows)
    )


def test_scores_match_weighted_knn_vote(spark, model):
    texts = [
        f"{random_text(seed, seed % 60)} {low_quality_text(seed, 60 - seed % 60)}"
        for seed in range(200, 260)
    ]
    scored_df = score_quality(
        documents(spark, list(enumerate(texts))), model, neighbours=30
    )
    scores = dict(rows(scored_df.drop("predicted")))
    assert any(0.1 < score < 0.9 for score in scores.values())
    for doc_id, similarities in enumerate(
        embed_texts(pa.array(texts), model) @ model.examples.T
    ):
        nearest = np.argsort(-similarities)[:30]
        expected = np.average(
            model.labels[nearest], weights=similarities[nearest].clip(0) ** 4
        )
        assert scores[doc_id] == pytest.approx(expected, abs=1e-4)


def test_edge_cases_are_scored_and_retained_rows_are_unchanged(spark, model):
    long_text = random_text(1, 50) + " " + low_quality_text(1, 100_000)
    expected = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, random_text(300, 50)),
        *[(4, random_text(301, 50))] * 2,
    ]
    docs_df = documents(spark, [*expected, (5, long_text), (6, low_quality_text(302))])
    scores = {
        row.doc_id: round(row.score, 4)
        for row in score_quality(docs_df, model).collect()
    }
    assert scores == {1: 0.6, 2: 0.6, 3: 0.6, None: 1, 4: 1, 5: 0, 6: 0}
    assert row_multiset(drop_low_quality(docs_df, model)) == row_multiset(
        documents(spark, expected)
    )


def test_vote_includes_all_tied_neighbours(spark):
    docs_df = documents(spark, [(doc_id, "the same words") for doc_id in range(4)])
    tied_model = train_quality_model(
        docs_df, labels(spark, [(0, 1), (1, 0), (2, 0), (3, 0)])
    )
    assert row_multiset(
        score_quality(docs_df, tied_model, neighbours=1).drop("doc_id")
    ) == {(0.25, 0): 4}


def test_capped_training_sample_is_independent_of_row_order(spark):
    labels_df = labels(spark, [(doc_id, int(doc_id < 60)) for doc_id in range(100)])
    first = train_quality_model(documents(spark, EXAMPLES), labels_df, max_examples=20)
    second = train_quality_model(
        documents(spark, EXAMPLES[::-1], 5), labels_df, max_examples=20
    )
    assert len(first.labels) == 20 and np.array_equal(first.examples, second.examples)


def test_handles_empty_tables_and_null_training_text(spark, model):
    assert score_quality(documents(spark, []), model).isEmpty()
    single_doc_df = documents(spark, [(1, "a")])
    empty_model = train_quality_model(documents(spark, []), labels(spark, []))
    assert rows(score_quality(single_doc_df, empty_model)) == [(1, 0.5, 1)]
    null_text_model = train_quality_model(
        documents(spark, [(1, None)]), labels(spark, [(1, 0)])
    )
    assert rows(score_quality(single_doc_df, null_text_model)) == [(1, 0.0, 0)]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_accuracy_on_held_out_sample_labels(spark, sample_root, size):
    sample_dir = str(sample_root / size)
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    predictions = queries.quality_classifier(spark, sample_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in predictions)
    held_out = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) > 0.95
    )
