"""Span-level language identification for mixed-language text.

A word is a run of letters in one script. Languages that do not use that script are excluded, and
the rest are scored by naive Bayes over hashed character n-grams. Viterbi decoding then assigns a
language to every word, with a penalty for each language switch.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.llm import arrays, tasks
from truetally.llm.viterbi import viterbi_decode
from truetally.llm.words import Words, join_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Inclusive Unicode code point ranges by script. All other letters are treated as a single script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
_SMOOTHING_WEIGHT = 0.01
# Scores are fixed-point integers in units of 1/16 nat, so ties and sums are exact.
_SCORE_UNITS_PER_NAT = 16
# Maximum evidence, in nats, that one word (such as a name or loanword) counts against a language.
_MAX_WORD_EVIDENCE = 10
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"


class LanguageModel(NamedTuple):
    """Per-language feature log probabilities and script usage flags."""

    languages: list[str]
    log_likelihoods: np.ndarray
    uses_script: np.ndarray


class _Tokens(NamedTuple):
    """A tokenized batch: each word's code point offsets in its text and vocabulary id (`kinds`).

    `scripts` and `word_features` have one value per vocabulary entry. Each `letter_features` array
    has one value per letter of those entries.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    kinds: np.ndarray
    scripts: np.ndarray
    word_features: np.ndarray
    letter_features: list[np.ndarray]
    letter_bounds: np.ndarray


def train_language_model(
    documents: DataFrame, min_script_share: float = 0.01
) -> LanguageModel:
    """Train a naive Bayes model from the feature counts of `text`, grouped by `lang`.

    Rows with a null language or no letters are ignored, and duplicate rows are all counted. A
    language uses a script if at least `min_script_share` of its words are written in it.
    """
    labelled = documents.select("lang", "text").filter(F.col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    totals = tasks.sum_array_parts(
        labelled.mapInArrow(_count_by_language, tasks.ARRAY_PARTS)
    )

    languages = sorted(totals)
    counts = np.array([totals[language] for language in languages])
    feature_counts, script_counts = np.split(
        counts.reshape(-1, _NUM_FEATURES + _OTHER_SCRIPT + 1).T, [_NUM_FEATURES]
    )
    probs = (1 - _SMOOTHING_WEIGHT) * feature_counts / feature_counts.sum(
        axis=0
    ) + _SMOOTHING_WEIGHT / _NUM_FEATURES
    uses_script = script_counts >= min_script_share * script_counts.sum(axis=0)
    return LanguageModel(
        languages, np.ascontiguousarray(np.log(probs), np.float32), uses_script
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and language `spans` for each document.

    Spans are code point offsets, end exclusive. `lang_pred` is the language with the most letters,
    with ties broken alphabetically. `score` is its fraction of the letters times its probability
    over its spans. Null texts and texts without letters get `und`, 0 and no spans, as does every
    text if the model has no languages. Null and duplicate ids are preserved.

    Args:
        switch_penalty: the cost, in nats, of switching language between consecutive words.
    """
    if switch_penalty < 1 / _SCORE_UNITS_PER_NAT:
        raise ValueError("switch_penalty must be positive")
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    penalty = round(switch_penalty * _SCORE_UNITS_PER_NAT)
    predictions = tasks.map_slices(
        lambda texts: _predict_languages(
            texts, LanguageModel(*broadcast_model.value), penalty
        ),
        _RESULT_SCHEMA,
        max_bytes=4 * tasks.SLICE_BYTES // max(4, len(model.languages)),
    )
    return documents.select("doc_id", predictions.alias("labels")).select(
        "doc_id", "labels.*"
    )


def _script_id(code_point: int) -> int:
    """Return the script id of a letter or combining mark, or 0 for any other character."""
    if unicodedata.category(chr(code_point))[0] not in "LM":
        return 0
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        if any(first <= code_point <= last for first, last in ranges):
            return script_id
    return _OTHER_SCRIPT


def _tokenize(texts: pa.Array) -> _Tokens:
    code_points = np.frombuffer(
        join_texts(texts)[0].decode().encode("utf-32-le"), "<u4"
    )
    text_offsets = arrays.lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy() + 1
    )
    alphabet = np.flatnonzero(np.bincount(code_points)).tolist()

    def map_code_points(values: list[int], dtype: type) -> np.ndarray:
        lookup = np.zeros(alphabet[-1] + 1, dtype)
        lookup[alphabet] = values
        return lookup.take(code_points)

    scripts = map_code_points(
        [_script_id(code_point) for code_point in alphabet], np.uint8
    )
    lowercased = map_code_points(
        [ord(chr(code_point).lower()[0]) & 0xFFFF for code_point in alphabet], np.uint16
    )
    is_letter = map_code_points(
        [chr(code_point).isalpha() for code_point in alphabet], bool
    )
    run_starts = np.flatnonzero(scripts != np.roll(scripts, 1))
    word_runs = np.flatnonzero(np.logical_or.reduceat(is_letter, run_starts))
    starts = run_starts[word_runs]
    ends = run_starts[word_runs + 1]
    word_offsets = np.searchsorted(starts, text_offsets)

    hashes = Words(lowercased.tobytes(), 2 * starts, 2 * ends, word_offsets).hashes()
    unique_indices, vocab_ids = arrays.distinct(hashes)
    lengths = (ends - starts)[unique_indices]
    letters = lowercased[arrays.concat_ranges(starts[unique_indices], lengths)]
    letter_offsets = arrays.lengths_to_offsets(lengths)
    text_starts = np.repeat(text_offsets[:-1], np.diff(word_offsets))
    return _Tokens(
        starts - text_starts,
        ends - text_starts,
        word_offsets,
        vocab_ids,
        scripts[starts[unique_indices]],
        _hash_features(hashes[unique_indices]),
        _letter_features(letters.astype(np.uint64), letter_offsets),
        letter_offsets,
    )


def _letter_features(letters: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return hashed character unigrams, bigrams and trigrams, padding word boundaries with 1."""
    prev_letters = np.roll(letters, 1)
    next_letters = np.roll(letters, -1)
    prev_letters[offsets[:-1]], next_letters[offsets[1:] - 1] = 1, 1
    bigrams = letters | prev_letters << 16
    return [
        _hash_features(letters),
        _hash_features(bigrams),
        _hash_features(bigrams | next_letters << 32),
    ]


def _hash_features(values: np.ndarray) -> np.ndarray:
    return (arrays.mix64(values) >> (64 - _FEATURE_BITS)).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in tasks.iter_slices(texts):
                totals[language.as_py()] = totals.get(
                    language.as_py(), 0
                ) + _count_features(texts[row_slice])
    return tasks.serialize_array_parts(totals)


def _count_features(texts: pa.Array) -> np.ndarray:
    """Return the feature counts concatenated with the word counts per script."""
    tokens = _tokenize(texts)
    word_counts = np.bincount(tokens.kinds)
    letter_weights = np.repeat(word_counts, np.diff(tokens.letter_bounds))
    feature_counts = np.bincount(
        tokens.word_features, word_counts, _NUM_FEATURES
    ) + sum(
        np.bincount(ngrams, letter_weights, _NUM_FEATURES)
        for ngrams in tokens.letter_features
    )
    return np.concatenate(
        [feature_counts, np.bincount(tokens.scripts, word_counts, _OTHER_SCRIPT + 1)]
    )


def _word_scores(tokens: _Tokens, model: LanguageModel, penalty: int) -> np.ndarray:
    """Score each word in every language, relative to that word's best-scoring language."""
    letter_scores = sum(
        model.log_likelihoods.take(ngrams, axis=0) for ngrams in tokens.letter_features
    )
    scores = arrays.segment_sums(letter_scores, tokens.letter_bounds) / len(
        tokens.letter_features
    )
    scores += model.log_likelihoods[tokens.word_features]

    # If no language uses a script, all languages remain candidates.
    is_candidate = (model.uses_script | ~model.uses_script.any(axis=1, keepdims=True))[
        tokens.scripts
    ]
    scores -= np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
    quantized = np.rint(
        np.maximum(scores, -_MAX_WORD_EVIDENCE) * _SCORE_UNITS_PER_NAT
    ).astype(np.int32)
    excluded_score = -(2 * penalty + _MAX_WORD_EVIDENCE * _SCORE_UNITS_PER_NAT)
    return np.where(is_candidate, quantized, excluded_score).take(tokens.kinds, axis=0)


def _predict_languages(texts: pa.Array, model: LanguageModel, penalty: int) -> tuple:
    tokens, num_texts = _tokenize(texts), len(texts)
    if not (model.languages and len(tokens.kinds)):
        return [UNDETERMINED] * num_texts, np.zeros(num_texts), [[]] * num_texts
    scores = _word_scores(tokens, model, penalty)
    run_offsets, labels = viterbi_decode(scores, tokens.bounds, penalty)
    text_run_offsets = np.searchsorted(run_offsets[:-1], tokens.bounds)
    text_ids = arrays.segment_ids(np.diff(text_run_offsets))

    letter_counts = np.zeros((num_texts, len(model.languages)))
    np.add.at(
        letter_counts,
        (text_ids, labels),
        arrays.segment_sums(tokens.ends - tokens.starts, run_offsets),
    )
    top_language = letter_counts.argmax(axis=1)
    top_run_scores = (
        arrays.segment_sums(scores, run_offsets)
        * (labels == top_language[text_ids])[:, None]
    )
    logits = (
        arrays.segment_sums(top_run_scores, text_run_offsets) / _SCORE_UNITS_PER_NAT
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    probability = exp_logits[np.arange(num_texts), top_language] / exp_logits.sum(
        axis=1
    )
    letter_fraction = letter_counts.max(axis=1) / np.maximum(
        letter_counts.sum(axis=1), 1
    )

    label_names = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [
            tokens.starts[run_offsets[:-1]],
            tokens.ends[run_offsets[1:] - 1],
            label_names.take(labels),
        ],
        names=["start", "end", "lang"],
    )
    predicted = label_names.take(
        np.where(letter_fraction > 0, top_language, len(model.languages))
    )
    return (
        predicted,
        letter_fraction * probability,
        arrays.to_list_array(spans, text_run_offsets),
    )
