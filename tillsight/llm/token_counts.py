"""Token counting under a unigram model, using Viterbi scores memoized in a trie.

A unigram tokenizer segments each pre-token into the pieces with the highest total score. The best
score up to a position, its forward score, depends only on the preceding characters. Each task
therefore inserts its distinct pre-tokens into a trie and computes one forward score per node,
however many pre-tokens share that prefix. A pre-token's terminal node stores its token count.
"""

from array import array
from collections.abc import Mapping
from math import inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillsight.llm.tasks import apply_text_udf
from tillsight.llm.words import TokenizedTexts

# SentencePiece encodes a space as this character.
SPACE_MARK = "▁"
# An out-of-vocabulary character scores this much less than the lowest-scoring piece.
FALLBACK_PENALTY = 10.0
# The trie is cleared once it exceeds this many nodes (about 100 MB).
TRIE_NODES = 1_000_000
CODE_POINT_BITS = 21


def load_piece_scores(path: str) -> dict[str, float]:
    """Load the log-probability of each non-special piece from a SentencePiece model.

    Unigram models store log-probabilities directly. BPE models store only integer ranks, which are
    converted to probabilities using Zipf's law. No training is performed.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -log(rank * harmonic_sum) for rank, piece in enumerate(ranked_pieces, 1)
    }


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in each text's highest-scoring segmentation.

    As in SentencePiece, a leading space is assumed, every space starts a pre-token, and
    out-of-vocabulary characters fall back to one token per UTF-8 byte. Ties go to the shorter
    segmentation. Null and empty texts have zero tokens. Rows are counted independently regardless
    of id, and empty input returns an empty DataFrame. Only the vocabulary is broadcast, and no
    shuffle is needed.
    """
    spark = docs.sparkSession
    trie = spark.sparkContext.broadcast(ForwardTrie(piece_scores))
    return docs.withColumn(
        "n_tokens", apply_text_udf(spark, lambda texts: trie.value.count(texts), "long")
    )


class ForwardTrie:
    """Trie of pre-tokens that caches the best score and its token count for each prefix."""

    def __init__(self, piece_scores: Mapping[str, float], max_nodes: int = TRIE_NODES):
        # Index every suffix of every piece so that the backward scan can stop once none can match.
        self._endings = {
            piece[i:]: -inf for piece in piece_scores for i in range(1, len(piece))
        }
        self._endings.update(piece_scores)
        self._fallback = min(piece_scores.values(), default=0.0) - FALLBACK_PENALTY
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        """Return the number of cached forward scores."""
        return len(self._children)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        word_lists = pc.split_pattern(texts, " ")
        words = TokenizedTexts.from_flat(
            word_lists.flatten(), word_lists.offsets.to_numpy()
        )
        token_counts = [
            self.insert(SPACE_MARK + word) for word in words.distinct.to_pylist()
        ]
        totals = words.totals(np.array(token_counts, np.int64))
        return pc.if_else(pc.equal(texts, ""), 0, totals)

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token, scoring only uncached prefixes, and return its token count."""
        if len(self) > self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for character in pre_token:
            edge = node << CODE_POINT_BITS | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pre_token, path)
            path.append(node)
        return self._tokens[node]

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._tokens = array("d", [0.0]), array("q", [0])

    def _add_node(self, pre_token: str, path: list[int]) -> int:
        """Add and return the node that extends ``path``, scoring each piece that can end its prefix."""
        scores = self._scores
        token_counts = self._tokens
        suffix_scores = self._endings
        end = len(path)
        last_char = pre_token[end - 1]
        piece_score = suffix_scores.get(last_char, -inf)
        piece_tokens = 1
        if piece_score == -inf:
            piece_score = self._fallback
            piece_tokens = len(last_char.encode())
        best_score = scores[path[-1]] + piece_score
        best_count = token_counts[path[-1]] + piece_tokens
        for start in range(end - 2, -1, -1):
            piece_score = suffix_scores.get(pre_token[start:end])
            if piece_score is None:
                break
            prev_node = path[start]
            score = scores[prev_node] + piece_score
            if score > best_score or (
                score == best_score and token_counts[prev_node] < best_count
            ):
                best_score = score
                best_count = token_counts[prev_node] + 1
        scores.append(best_score)
        token_counts.append(best_count)
        return len(scores) - 1
