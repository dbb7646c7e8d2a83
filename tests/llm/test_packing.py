"""Test token IDs against the reference tokenizer, and sequence packing against its lower bound."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import LARGE_SCALE_CONF, documents, random_text, read_sample_rows
from tests.support import row_multiset, create_df, rows, settings
from truetally.llm import packing, packing_plan, queries, tokens

TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (None, "It's İstanbul, ΟΔΟΣ é ́x 日本語 😀 12<|endoftext|>3 a\x1cb\x0bc"),
    *[(4, "the same row, the same row")] * 2,
    (5, random_text(0, 6000) + " " + "z" * 3000),
]


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(docs: list[tuple], path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False))
        for doc_id, text in docs
    ]
    return [
        (doc_id, np.array([*encoding.ids, 1], "<u4")) for doc_id, encoding in encoded
    ]


def count_gapless_sequences(chunks: list, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return len(end_offsets)


@pytest.mark.parametrize(
    ("name", "known"),
    [
        (queries.TOKENIZER_FILE, 0),
        (queries.TOKENIZER_FILE, 99),
        ("byte_bpe_50k.json", 99),
    ],
)
def test_token_ids_match_reference_tokenizer(spark, name, known):
    result = tokens.tokenize(documents(spark, TEXTS), tokenizer_path(name), 1, known)
    expected = reference_token_ids(TEXTS, tokenizer_path(name))
    assert row_multiset(result) == Counter(
        (doc_id, ids.tobytes()) for doc_id, ids in expected
    )


def test_sample_and_edge_case_docs_pack_within_one_sequence_of_lower_bound(
    spark, sample_dir
):
    docs = TEXTS + [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    chunks = queries.packing_layout(documents(spark, docs)).collect()
    expected = Counter(
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start:][:4096]),
            zlib.crc32(ids[start:][:4096]),
        )
        for doc_id, ids in reference_token_ids(docs, tokenizer_path())
        for start in range(0, len(ids), 4096)
    )
    assert Counter(chunk[:5] for chunk in chunks) == expected
    lower_bound = math.ceil(sum(chunk.length for chunk in chunks) / 4096)
    assert count_gapless_sequences(chunks, 4096) <= lower_bound + 1


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    lengths = [16, 32, 17, 0, *[5] * 40, *range(1, 16)]
    values = [
        (doc_id, np.full(size, doc_id, "<u4").tobytes())
        for doc_id, size in enumerate(lengths)
    ]
    chunks_df = packing.split_into_chunks(
        create_df(spark, "doc_id long, token_ids binary", values), 16
    )
    with settings(spark, LARGE_SCALE_CONF):
        packed_df = packing.pack_chunks(
            chunks_df.withColumn("offset", chunks_df.piece), 16
        )
        packed_chunks = packed_df.collect()
    sequences = dict(
        rows(packing.assemble_sequences(packed_df).select("sequence_id", "token_ids"))
    )
    assert count_gapless_sequences(packed_chunks, 16) == len(sequences)
    assert sum(chunk.length for chunk in packed_chunks) == sum(lengths)
    for chunk in packed_chunks:
        assert sequences[chunk.sequence_id].startswith(
            chunk.token_ids, 4 * chunk.offset
        )
    assert row_multiset(packing.pack_chunks(chunks_df.repartition(5), 16)) == Counter(
        map(tuple, packed_chunks)
    )


def test_empty_input_returns_no_sequences_and_invalid_lengths_raise(spark):
    assert queries.packing_layout(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_chunks(
            create_df(spark, "length int", [(None,), (0,), (9,), (8,)]), 8
        )


def count_planned_sequences(histogram: np.ndarray) -> int:
    slots = packing_plan.plan_slots(histogram, 6, 8192)
    assigned_counts = Counter()
    for slot in slots:
        assert slot.first_rank == assigned_counts[slot.length]
        assigned_counts[slot.length] += slot.pieces
    assert [
        assigned_counts[length] for length in range(len(histogram))
    ] == histogram.tolist()
    return max(slot.first_sequence + slot.pieces // slot.per_sequence for slot in slots)


def test_pattern_packing_outperforms_best_fit_decreasing():
    # Best-fit decreasing needs 11,000 sequences; 51 + 26 + 23 and 27 + 27 + 23 + 23 need 9,000.
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert count_planned_sequences(histogram) <= 9100


@pytest.mark.parametrize("pieces", [10**5, 10**11])
def test_packing_plan_is_near_optimal_across_scales(pieces):
    lengths = np.arange(1, 4097)
    weights = np.exp(-np.log(lengths / 600) ** 2 / 2) / lengths
    histogram = np.append(
        0, np.random.default_rng(0).multinomial(pieces, weights / weights.sum())
    )
    assert count_planned_sequences(histogram) < 1.002 * (histogram[1:] @ lengths) / 4096
