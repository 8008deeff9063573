"""Tests for sequence packing: token coverage and order, padding overhead and cost balancing."""

from collections import Counter, defaultdict
from itertools import count
from random import Random
from statistics import pstdev
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    with_conflicting_columns,
)
from tillsight.llm import queries
from tillsight.llm.encoding import TextEncoder
from tillsight.llm.packing import (
    PackingPlan,
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return queries.tokenizer_file(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def contiguous_end_offsets(spans) -> dict:
    """Assert (key, start, length) spans are contiguous from 0 and return each key's end offset."""
    end_offsets = Counter()
    for key, start, length in sorted(spans):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return end_offsets


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_ids_match_reference_tokenizer(name):
    rng = Random(1)
    fragments = [
        *"aZ9.,'!é ",
        "'s",
        "  ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        " ",
        "́",
        "İ",
        "Σ",
        "🛒",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "\x00", "word", "日本"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    path = queries.tokenizer_file(name)
    tokenizer = Tokenizer.from_file(path)
    encoder = TextEncoder(path)
    for batch in (texts, texts[:50], [""], [" "]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        ids, counts = encoder.encode(pa.array(batch))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    lengths=st.lists(st.integers(1, 40), max_size=40),
    slack=st.sampled_from([0, 0.1, 0.9]),
)
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, slack):
    plan = PackingPlan(16, end_id=1, attention_span=4, max_padding=slack)
    placements = list(assign_to_sequences(lengths, plan))
    min_sequences = -(-sum(lengths) // 16)
    used_tokens = Counter(dict.fromkeys(range(min_sequences), 0))
    costs = Counter()
    for piece in placements:
        candidate_costs = [
            costs[sequence]
            for sequence in used_tokens
            if used_tokens[sequence] + piece.length <= 16
        ]
        assert costs[piece.sequence] == min(candidate_costs, default=0)
        used_tokens[piece.sequence] += piece.length
        costs[piece.sequence] += plan.cost(piece.length)
    assert dict(contiguous_end_offsets(piece[:3] for piece in placements)) == dict(
        enumerate(lengths)
    )
    sequence_lengths = contiguous_end_offsets(
        (piece.sequence, piece.offset, piece.length) for piece in placements
    )
    assert all(length <= 16 for length in sequence_lengths.values())
    assert len(sequence_lengths) <= max(min_sequences, sum(lengths) / 16 / (1 - slack))


def test_quadratic_attention_cost_determines_sequence_assignment():
    lengths = [12, 7, 6, 2]

    def get_last_piece_sequence(attention_span: float) -> int:
        return list(assign_to_sequences(lengths, PackingPlan(16, 1, attention_span)))[
            -1
        ].sequence

    assert (get_last_piece_sequence(1e9), get_last_piece_sequence(1)) == (0, 1)


def test_balances_costs_better_than_first_fit_decreasing():
    rng, plan = Random(2), PackingPlan(2048, 1)
    lengths = [min(1024, 1 + int(rng.lognormvariate(5, 1))) for _ in range(3000)]
    balanced_costs = Counter()
    first_fit_costs = Counter()
    used_tokens = Counter()
    for piece in assign_to_sequences(lengths, plan):
        balanced_costs[piece.sequence] += plan.cost(piece.length)
    for length in sorted(lengths, reverse=True):
        sequence = next(
            index for index in count() if used_tokens[index] + length <= 2048
        )
        used_tokens[sequence] += length
        first_fit_costs[sequence] += plan.cost(length)
    assert max(balanced_costs.values()) < max(first_fit_costs.values())
    assert (
        pstdev(balanced_costs.values())
        < pstdev(sorted(first_fit_costs.values())[1:]) / 2
    )


def test_query_packs_each_token_once_with_low_padding(spark, small_dir, ids_of):
    tokens_by_doc = {
        i: ids_of(text)
        for i, text in fetch_rows(small_dir, "SELECT doc_id, text FROM documents")
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert piece.ids_crc32 == crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids)
    assert contiguous_end_offsets(piece[:3] for piece in pieces) == {
        i: len(token_ids) for i, token_ids in tokens_by_doc.items()
    }
    sequence_lengths = contiguous_end_offsets(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer_file, ids_of
):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n)) for n in range(100, 140)]
    docs = with_conflicting_columns(create_corpus(spark, rows))
    plan = PackingPlan(96, 1, pool_bytes=50_000)
    packed_df = pack_documents(docs, tokenizer_file, plan)
    pieces = packed_df.collect()
    assert_rows_equal(pack_documents(docs.repartition(5), tokenizer_file, plan), pieces)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 96, 7).collect()
    }
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 96 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for piece in pieces:
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset :
        ][: piece.length]
        actual[piece.doc_id].update(enumerate(token_ids.tolist(), piece.start))
    for doc_id, text in rows:
        expected[doc_id].update(enumerate(ids_of(text)))
    assert actual == expected


def test_handles_empty_input_and_rejects_invalid_plan(spark, tokenizer_file):
    assert (
        pack_documents(
            create_corpus(spark, []), tokenizer_file, PackingPlan(8, 1)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="must be positive"):
        PackingPlan(0, 1)


def test_heavily_duplicated_row_does_not_skew_pools(spark, tokenizer_file, ids_of):
    rows = [(None, generate_text(0, 5))] * 1500 + [
        (n, generate_text(n, 5)) for n in range(1, 1500)
    ]
    plan = PackingPlan(64, end_id=1, pool_bytes=20_000)
    pieces = pack_documents(create_corpus(spark, rows), tokenizer_file, plan).collect()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        i: copies * len(ids_of(text)) for (i, text), copies in Counter(rows).items()
    }
    pool_sizes = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.start == 0
    )
    assert max(pool_sizes.values()) < 1.5 * len(rows) / len(pool_sizes)
