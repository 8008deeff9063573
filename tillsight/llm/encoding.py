"""Encode batches of text as token ids using a tokenizer file from the ``tokenizers`` library."""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillsight.llm.words import (
    TokenizedTexts,
    as_bytes,
    lengths_to_offsets,
    expand_ranges,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
# Limits for the per-process cache of token ids by word; about 150 MB when full.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 32

# A plain word consists of Latin-1 letters, optionally followed by this punctuation.
LETTERS = "".join(
    c for c in map(chr, [*range(128), *range(0xC0, 0x100)]) if c.isalpha()
)
PUNCTUATION = ".,;:!?"
PROBE_TEXT = f"{LETTERS}{PUNCTUATION}  It's\nA  test, of\tthe Shortcut... "

# The flattened token ids of a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]


class TextEncoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Tokenizers with an end-of-word suffix usually ignore case and whitespace and encode each word
    independently. If a probe text confirms this, a much faster path is used: each distinct word is
    encoded once and cached, and plain words are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Encoded:
        return (
            self._by_word(texts) if self._treats_words_alone else self._by_text(texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _treats_words_alone(self) -> bool:
        tokenizer = self._tokenizer
        probe = pa.array([PROBE_TEXT])
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if (
            not word_suffix
            or tokenizer.normalizer is None
            or tokenizer.pre_tokenizer is None
        ):
            return False
        return np.array_equal(self._by_word(probe)[0], self._by_text(probe)[0])

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from each letter to its normalized, pre-tokenized form."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(c): "".join(part for part, _ in pre_tokenize(normalize(c)))
            for c in LETTERS
        }

    def _by_text(self, texts: pa.Array) -> Encoded:
        return _concat_encoded([self._text_ids(text) for text in texts.to_pylist()])

    def _by_word(self, texts: pa.Array) -> Encoded:
        words = TokenizedTexts.split(texts)
        parts = TokenizedTexts.split(_normalize_words(words.distinct))
        encoded = [
            self._known.get(part) or self._learn(part)
            for part in as_bytes(parts.distinct)
        ]
        return _expand_word_ids(
            words, _expand_word_ids(parts, _concat_encoded(encoded))
        )

    def _text_ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        if text.strip(LETTERS):
            ids = self._text_ids(text)
        else:
            tokens = self._tokenizer.model.tokenize(text.translate(self._spelling))
            ids = np.array([token.id for token in tokens], TOKEN_ID_DTYPE).tobytes()
        if len(self._known) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and add a space before their punctuation; leave others unchanged."""
    letters = pc.ascii_rtrim(words, PUNCTUATION)
    is_plain = pc.match_substring_regex(letters, f"^[{LETTERS}]+$")
    space = pa.scalar(" ", words.type)
    punctuation = pc.utf8_ltrim(words, LETTERS)
    normalized = pc.binary_join_element_wise(pc.utf8_lower(letters), punctuation, space)
    return pc.if_else(is_plain, normalized, words)


def _concat_encoded(encoded: list[bytes]) -> Encoded:
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return (
        np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE),
        sizes // TOKEN_ID_DTYPE.itemsize,
    )


def _expand_word_ids(words: TokenizedTexts, encoded_words: Encoded) -> Encoded:
    """Assemble the token ids of each text from the ids of the distinct words."""
    ids, counts = encoded_words
    return ids[
        expand_ranges(lengths_to_offsets(counts)[words.codes], counts[words.codes])
    ], words.totals(counts)
