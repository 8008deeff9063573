"""Tests for token counts against brute-force segmentation and a reference unigram tokenizer."""

from collections.abc import Iterator

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.compare import assert_rows_equal, fetch_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_corpus,
    with_conflicting_columns,
)
from tillsight.llm import queries
from tillsight.llm.token_counts import ForwardTrie, count_tokens, load_piece_scores

# Integer-valued scores make ties exact: the score of "ab" equals the sum of "a" and "b".
PIECES = {
    "▁": -1.0,
    "a": -2.0,
    "b": -2.0,
    "ab": -4.0,
    "▁a": -2.0,
    "bab": -3.0,
    "éb": -5.0,
}


def segmentations(text: str) -> Iterator[tuple[float, int]]:
    """Yield the cost and token count of every possible segmentation of the text."""
    if not text:
        yield 0.0, 0
    for end in range(1, len(text) + 1):
        prefix = text[:end]
        if prefix in PIECES or end == 1:
            cost, n_tokens = (
                (-PIECES[prefix], 1)
                if prefix in PIECES
                else (15.0, len(prefix.encode()))
            )
            yield from ((cost + c, n_tokens + t) for c, t in segmentations(text[end:]))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text("aab é🛒\n", max_size=12)),
    max_nodes=st.sampled_from([3, 1000]),
)
def test_counts_match_optimal_segmentation_across_trie_resets(texts, max_nodes):
    expected = [
        (
            sum(min(segmentations(f"▁{word}"))[1] for word in text.split(" "))
            if text
            else 0
        )
        for text in texts
    ]
    actual = ForwardTrie(PIECES, max_nodes).count(pa.array(texts, pa.string()))
    assert actual.to_pylist() == expected


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie(PIECES)
    trie.count(pa.array(["abab aba abab", "abb ab"]))
    assert len(trie) == len({"▁", "▁a", "▁ab", "▁aba", "▁abab", "▁abb"})


def test_query_matches_hugging_face_unigram_tokenizer(spark, small_dir):
    piece_scores = load_piece_scores(queries.tokenizer_file(queries.COUNTING_TOKENIZER))
    fallback_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    fallback_vocab = dict.fromkeys(fallback_tokens, min(piece_scores.values())).items()
    reference = Tokenizer(
        models.Unigram([*fallback_vocab, *piece_scores.items()], 0, byte_fallback=True)
    )
    expected = [
        (
            doc_id,
            len(
                reference.encode(
                    [f"▁{word}" for word in text.split(" ")], is_pretokenized=True
                )
            ),
        )
        for doc_id, text in fetch_rows(small_dir, "SELECT doc_id, text FROM documents")
    ]
    assert_rows_equal(queries.document_token_counts(spark, small_dir), expected)


def test_counts_tokens_for_edge_case_rows(spark):
    actual = count_tokens(
        with_conflicting_columns(create_corpus(spark, EDGE_CASE_ROWS)), {"▁": -1.0}
    ).collect()
    expected = [
        (doc_id, len(text.encode()) + 1 if text else 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal([(row.doc_id, row.n_tokens) for row in actual], expected)
    assert_extra_columns_preserved(actual)
    assert count_tokens(create_corpus(spark, []), PIECES).collect() == []
