"""Word shingling, similarity sketching and exact Jaccard comparison.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017).
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillsight.llm.words import (
    TokenizedTexts,
    hash_strings,
    lengths_to_offsets,
    expand_ranges,
)

# The multipliers of the SplitMix64 generator's output function.
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# A sketch value packs the round number into its high bits, followed by this many hash bits.
VALUE_BITS = 48
EMPTY_BIN = np.iinfo(np.uint64).max


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudo-random permutation of the 64-bit integers."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes. Set i is ``members[offsets[i]:offsets[i + 1]]``."""

    members: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build each text's set of ``width``-word shingles after ASCII lowercasing.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        # Zero-pad each text so that shingles do not cross text boundaries.
        starts = words.offsets + (width - 1) * np.arange(len(words.offsets))
        word_hashes = np.zeros(starts[-1] + width, np.uint64)
        word_hashes[expand_ranges(starts[:-1], words.lengths)] = hash_strings(
            words.distinct
        )[words.codes]
        hashes = word_hashes[: starts[-1]]
        for step in range(1, width):
            hashes = (hashes ^ (hashes >> 29)) * MULTIPLIERS[0] + word_hashes[
                step : starts[-1] + step
            ]

        counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
        shingles = hashes[expand_ranges(starts[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = shingles != np.roll(shingles, 1)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return cls(shingles, offsets).where(is_first_occurrence)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the members of each set with a boolean mask."""
        return type(self)(self.members[mask], lengths_to_offsets(mask)[self.offsets])

    def take(self, indices: np.ndarray) -> Self:
        sizes = self.sizes[indices]
        return type(self)(
            self.members[expand_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint of each set."""
        return [
            xxh3_128_digest(self.members[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]


def compute_similarity_sketches(sets: ShingleSets, bins: int) -> np.ndarray:
    """Compute a sketch of ``bins`` values for each set.

    Two sketches match in a bin with probability equal to the Jaccard similarity of their sets.
    Each round rehashes every member into one bin, and a bin keeps the minimum value from the first
    round that hits it. A sketch is complete once all bins are filled, which takes
    O(size + bins * log(bins)) hashes. After ``bins`` rounds, round ``bins + i`` assigns all members
    to bin i, so every bin of a non-empty set is filled. The fraction of matching bins satisfies
    the same Chernoff bounds as it would for independent bins.
    """
    sketches = np.full((len(sets.sizes), bins), EMPTY_BIN)
    pending_rows = np.flatnonzero(sets.sizes)
    for round_number in range(2 * bins):
        if not len(pending_rows):
            break
        pending_sets = sets.take(pending_rows)
        hashes = mix64(
            pending_sets.members + np.uint64(xxh3_64_intdigest(b"", round_number))
        )
        if round_number < bins:
            target_bin = (((hashes & 0xFFFFFFFF) * bins) >> 32).astype(np.int64)
        else:
            target_bin = round_number - bins
        values = (hashes >> (64 - VALUE_BITS)) | (round_number << VALUE_BITS)
        np.minimum.at(
            sketches.ravel(),
            np.repeat(pending_rows * bins, pending_sets.sizes) + target_bin,
            values,
        )
        pending_rows = pending_rows[sketches[pending_rows].max(axis=1) == EMPTY_BIN]
    return sketches


def lsh_band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Hash the index and values of each band of each sketch into an LSH bucket key."""
    keys = np.arange(bands, dtype=np.uint64)
    for values in np.split(sketches, sketches.shape[1] // bands, axis=1):
        keys = mix64(keys + values)
    return keys.view(np.int64)


def find_spanning_edges(
    sets: ShingleSets, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between sets with Jaccard similarity >= ``threshold_pct`` percent.

    The traversal compares each set only with unvisited sets, so a cluster of n near-duplicates
    takes about n comparisons. Sets with too few shared members to meet the threshold are skipped.
    """
    sizes = sets.sizes
    _, codes, frequency = np.unique(
        sets.members, return_inverse=True, return_counts=True
    )
    shared = ShingleSets(codes, sets.offsets).where(frequency[codes] > 1)
    unvisited = np.flatnonzero(
        (sizes > 0) & (100 * shared.sizes >= threshold_pct * sizes)
    )
    in_current = np.zeros(len(frequency), bool)
    frontier = []
    while len(unvisited):
        if not frontier:
            frontier, unvisited = [unvisited[0]], unvisited[1:]
        current = frontier.pop()
        current_members = shared.members[
            shared.offsets[current] : shared.offsets[current + 1]
        ]
        candidates = shared.take(unvisited)
        in_current[current_members] = True
        overlap = np.diff(
            lengths_to_offsets(in_current[candidates.members])[candidates.offsets]
        )
        in_current[current_members] = False
        is_similar = 100 * overlap >= threshold_pct * (
            sizes[current] + sizes[unvisited] - overlap
        )
        frontier.extend(unvisited[is_similar])
        yield from ((current, neighbor) for neighbor in unvisited[is_similar])
        unvisited = unvisited[~is_similar]
