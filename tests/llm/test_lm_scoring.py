"""Tests for the unigram baseline against reference counts, and byte-level model probabilities."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    documents,
    assign_fold,
    random_text,
    read_sample_rows,
    words_of,
)
from tests.support import assert_same_rows, rows, settings
from truetally.llm import context_mixing, lm_scoring, queries
from truetally.llm.context_mixing import Predictor
from truetally.llm.lm_scoring import score_texts, tokenize, train_corpus_model

TRAINING_DOCS = [(seed, random_text(seed % 7, 300, "abcd")) for seed in range(20)] + [
    (None, None),
    (1, "É É"),
]
BASELINE_COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"


def reference_baseline_scores(train_texts: list, eval_docs: list[tuple]) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    total, result = counts.total(), []
    for doc_id, text in eval_docs:
        token_counts = [counts[token] for token in [*words_of(text), None]]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        result.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, score)
        )
    return result


def events(texts: list[str]) -> np.ndarray:
    return context_mixing.extract_events(tokenize(pa.array(texts)))


@pytest.fixture(scope="module")
def model(spark):
    return train_corpus_model(documents(spark, TRAINING_DOCS), shard_events=3000)


@pytest.fixture(scope="module")
def predictor(model):
    """Build an unsharded equivalent of `model`, with counts computed without Spark."""
    event_counts = np.unique(
        events([text for _, text in TRAINING_DOCS]), axis=0, return_counts=True
    )
    return Predictor(context_mixing.count_bits(*event_counts), model.parameters)


@pytest.mark.parametrize("max_broadcast", [0, 30, 2**20])
def test_scores_match_reference_for_any_broadcast_limit(
    spark, model, predictor, max_broadcast
):
    edge_cases = [
        (30, None),
        (31, ""),
        (32, " \t"),
        (None, "AB\x0bab é É"),
        *[(33, "ab zz")] * 2,
    ]
    eval_docs = [*edge_cases, (34, random_text(99, 60_000, "abcd"))]
    with settings(spark, LARGE_SCALE_CONF):
        actual = rows(
            score_texts(
                documents(spark, eval_docs), model, max_broadcast, max_broadcast
            )
        )
    assert_same_rows(
        [row[:5] for row in actual],
        reference_baseline_scores([text for _, text in TRAINING_DOCS], eval_docs),
    )
    for doc_id, text in eval_docs:
        bits = context_mixing.code_lengths(events([text or ""]), predictor)
        expected = pytest.approx((-bits.sum() * math.log10(2), bits.mean()), rel=1e-5)
        assert all(row[5:] == expected for row in actual if row[0] == doc_id)


def test_splitting_hot_shard_across_tasks_preserves_scores(spark, model, monkeypatch):
    docs_df = documents(
        spark, [(seed, random_text(seed, 200, "abcde")) for seed in range(4)]
    )
    expected = rows(score_texts(docs_df, model))
    monkeypatch.setattr(lm_scoring, "_LANE_BYTES", 4096)
    assert_same_rows(
        rows(score_texts(docs_df, model, max_broadcast_events=0)), expected
    )


def test_model_capacity_scales_with_vocabulary(spark):
    # Synthetic words of 15 random letters. Distinguishing them requires 1.04 bits per byte.
    letters = np.random.default_rng(0).integers(
        ord("a"), ord("z") + 1, (100, 16_000), np.uint8
    )
    letters[:, 15::16] = ord(" ")
    docs = [(doc_id, row.tobytes().decode()) for doc_id, row in enumerate(letters)]
    large_model = train_corpus_model(documents(spark, docs * 3))
    assert (
        score_texts(documents(spark, docs[:1]), large_model).first().bits_per_byte < 1.3
    )


def test_bit_counts_per_context_match_reference():
    def iter_context_bits(texts: list[str]):
        for text in texts:
            history = b""
            for byte in tokenize(pa.array([text])).data:
                contexts = [
                    (bytes(4) + history)[len(history) + 4 - order :]
                    for order in range(5)
                ]
                for context in enumerate([*contexts, history.rpartition(b" ")[2]]):
                    for bit_index, bit in enumerate(bits := f"{byte:08b}"):
                        yield (context, bits[:bit_index]), bit
                history += bytes([byte])

    train_texts = [random_text(seed, 300, "abé語") for seed in range(3)] + [
        "",
        "\0\0a \0",
        "ab" * 200,
    ]
    eval_texts = [*train_texts[2:], random_text(9, 100, "abcé"), "ab" * 199 + "c"]
    expected = Counter(iter_context_bits(train_texts))
    counts = context_mixing.count_bits(
        *np.unique(events(train_texts), axis=0, return_counts=True)
    )
    actual = (
        context_mixing._lookup_bit_counts(events(eval_texts), counts)
        .transpose(3, 1, 2, 0)
        .reshape(-1, 2)
    )
    assert actual.tolist() == [
        [expected[key, "0"], expected[key, "1"]]
        for key, _ in iter_context_bits(eval_texts)
    ]


def test_next_byte_probabilities_sum_to_one(predictor):
    for recent_bytes, word_context in events(["abca dd unseen"]):
        candidates = (
            recent_bytes & ~np.uint64(255 << 32) | np.arange(256, dtype=np.uint64) << 32
        )
        candidates = np.column_stack([candidates, np.full(256, word_context)])
        lengths = context_mixing.code_lengths(candidates, predictor)
        assert (2**-lengths).sum() == pytest.approx(1, abs=1e-4)


def test_events_are_independent_of_later_bytes_and_other_texts():
    assert (
        events(["x", "", "hello world"])[4:].tolist()
        == events(["hello world"]).tolist()
    )
    bit_diff = events(["hello world"]) ^ events(["hello woUld"])
    assert not bit_diff[:8].any() and bit_diff[8].tolist() == [
        (ord("r") ^ ord("u")) << 32,
        0,
    ]


def test_model_is_independent_of_row_order(spark, model):
    retrained_model = train_corpus_model(
        documents(spark, TRAINING_DOCS[::-1], 5), shard_events=3000
    )
    assert np.allclose(retrained_model.parameters, model.parameters, atol=1e-6)


def test_empty_tables(spark, model):
    assert score_texts(documents(spark, []), model).isEmpty()
    empty_model = train_corpus_model(documents(spark, []))
    row = score_texts(documents(spark, [(1, "a b")]), empty_model).first()
    assert row[:5] == (1, 3, 0, 0, 0.0) and row.bits_per_byte == pytest.approx(8)


def test_online_learning_reduces_code_length_on_held_out_text(sample_dir):
    texts = [row["text"] for row in read_sample_rows(sample_dir, "documents")]
    unique_events, occurrences = np.unique(
        events(texts[:200]), axis=0, return_counts=True
    )
    counts = context_mixing.count_bits(unique_events, occurrences)
    initial_loss, fitted_loss = (
        context_mixing.code_lengths(
            events(texts[200:230]), Predictor(counts, parameters)
        ).mean()
        for parameters in (
            context_mixing.initial_parameters(),
            context_mixing.fit_parameters(unique_events, occurrences, counts),
        )
    )
    assert fitted_loss < 0.97 * initial_loss and fitted_loss < 2.6


def test_query_fits_on_training_folds_only(spark, sample_root):
    sf_dir = str(sample_root / "sf0.001")
    docs = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(sf_dir, "documents")
    ]
    expected = reference_baseline_scores(
        [text for doc_id, text in docs if assign_fold(doc_id, 7) != 2], docs
    )
    assert_same_rows(
        rows(queries.lm_scoring(spark, sf_dir).select(*BASELINE_COLUMNS)), expected
    )
