"""Tests for language ID on synthetic languages, and Viterbi against the standard recurrence."""

from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import documents, assign_fold, random_text, read_sample_rows
from tests.support import row_multiset, create_df
from truetally.llm import queries
from truetally.llm.language_id import identify_languages, train_language_model
from truetally.llm.viterbi import viterbi_decode

ALPHABETS = {"aa": "aeiklmn", "bb": "aourstz", "el": "αβγδεζη", "ru": "абвгдеж"}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (lang, random_text(seed, 300, ALPHABETS[lang]))
        for lang in ALPHABETS
        for seed in range(3)
    ]
    edge_cases = [(None, "unlabelled words"), ("xx", None), ("yy", "123 !!")]
    return train_language_model(
        create_df(spark, "lang string, text string", texts + edge_cases)
    )


@pytest.mark.parametrize(("spread", "penalty"), [(20, 15), (2, 60), (1, 1)])
def test_viterbi_finds_highest_scoring_path(spread, penalty):
    bounds = np.array([0, 0, 1, 700, 700, 763, 1500])
    scores = np.random.default_rng(0).integers(-spread, 1, (1500, 3)).astype(np.int32)
    run_bounds, run_labels = viterbi_decode(scores, bounds, penalty)
    labels = np.repeat(run_labels, np.diff(run_bounds))
    assert set(bounds) <= set(run_bounds)
    for start, end in pairwise(bounds):
        best_scores = np.zeros(3)
        for step_scores in scores[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + step_scores
            )
        path = labels[start:end]
        switches = np.count_nonzero(np.diff(path))
        assert (
            scores[np.arange(start, end), path].sum() - penalty * switches
            == best_scores.max()
        )


def test_segments_multilingual_text_into_language_spans(spark, model):
    segments = [
        random_text(7, 30, ALPHABETS["aa"]),
        random_text(8, 12, ALPHABETS["bb"]),
        "ЖАБА",
    ]
    (row,) = identify_languages(
        documents(spark, [(1, "😀 " + ", ".join(segments))]), model
    ).collect()
    text = "😀 " + ", ".join(segments)
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == [
        *zip(["aa", "bb", "ru"], segments)
    ]
    assert row.lang_pred == "aa" and 0.5 < row.score < 0.8


def test_switches_language_on_script_change_but_not_on_loanword(spark, model):
    context = random_text(3, 10, ALPHABETS["aa"])
    texts = [
        (1, f"{context} rustorz {context}"),
        (2, f"{context} ψψ {context}"),
        (3, f"{context} 語 ka"),
    ]
    predictions = identify_languages(documents(spark, texts), model).collect()
    span_langs = {row.doc_id: [span.lang for span in row.spans] for row in predictions}
    assert span_langs == {1: ["aa"], 2: ["aa", "el", "aa"], 3: ["aa"]}


def test_labels_edge_case_rows(spark, model):
    long_text = (
        random_text(1, 100, ALPHABETS["aa"])
        + " "
        + random_text(2, 100_000, ALPHABETS["bb"])
    )
    texts = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (None, "αβγ"),
        (4, "жаб"),
        (4, "жаб"),
        (5, long_text),
    ]
    result_df = identify_languages(documents(spark, texts), model)
    assert model.languages == ["aa", "bb", "el", "ru"]
    assert row_multiset(
        result_df.select("doc_id", "lang_pred", result_df.score > 0.9)
    ) == {
        **dict.fromkeys([(1, "und", False), (2, "und", False), (3, "und", False)], 1),
        (None, "el", True): 1,
        (4, "ru", True): 2,
        (5, "bb", True): 1,
    }


def test_ties_resolve_to_first_model_language(spark, model):
    result_df = identify_languages(
        documents(spark, [(1, "жаба αβγδ"), (2, "語")]), model
    )
    assert {row.doc_id: row.lang_pred for row in result_df.collect()} == {
        1: "el",
        2: "aa",
    }


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = train_language_model(create_df(spark, "lang string, text string", []))
    assert identify_languages(documents(spark, [(1, "ab")]), empty_model).first() == (
        1,
        "und",
        0,
        [],
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    predictions = queries.language_id(spark, sample_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in predictions)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
