"""Text batches as flat, dictionary-encoded arrays, so that each distinct word is processed once."""

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 4 << 20

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII quotation marks, dashes and other punctuation to trim from both ends of a word.
_OUTER_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–—"


def split_into_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` bytes without splitting any text."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // slice_bytes
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    ):
        yield texts[start:end]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def as_bytes(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text i is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_flat(cls, words: pa.Array, offsets: np.ndarray) -> Self:
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        return cls.from_flat(
            words.filter(non_empty),
            lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
        )

    @classmethod
    def plain(cls, texts: pa.Array) -> Self:
        """Lowercase texts and tokenize them on whitespace and punctuation."""
        lowercased = pc.ascii_lower(texts)
        validity, offsets, data = lowercased.buffers()
        cleaned_data = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
        buffers = [validity, offsets, cleaned_data]
        words = cls.split(
            pa.Array.from_buffers(lowercased.type, len(lowercased), buffers)
        )
        normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), _OUTER_PUNCTUATION)
        return words._replace(distinct=normalized)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one integer per distinct word) over the words of each text."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.offsets])
