"""Word shingle sets, with similarity sketches and exact Jaccard comparison."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pulseloom.llm.texts import (
    is_run_start,
    lengths_to_offsets,
    mix64,
    offsets_to_doc_indices,
    concat_ranges,
    split_words,
)

# Number of shingles per block when computing intersection sizes.
_STRIP_SIZE = 2048


class ShingleSets(NamedTuple):
    """Sorted 64-bit hashes of the distinct shingles of each text in a batch."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ASCII-lowercased shingles of `width` words. A shorter text yields one shingle."""
        words = split_words(pc.ascii_lower(texts))
        n_words = np.diff(words.bounds)
        word_hashes = words.hashes()
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        starts = concat_ranges(words.bounds[:-1], n_shingles)
        doc_lengths = n_words.repeat(n_shingles)
        hashes = word_hashes[starts]
        for position in range(1, width):
            next_hashes = word_hashes.take(starts + position, mode="clip")
            hashes = np.where(
                position < doc_lengths, mix64(hashes) + next_hashes, hashes
            )
        offsets = lengths_to_offsets(n_shingles)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        distinct_indices = np.flatnonzero(
            is_run_start(offsets_to_doc_indices(offsets), hashes)
        )
        return cls(hashes[distinct_indices], distinct_indices.searchsorted(offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        spans = pairwise(self.bounds.tolist())
        return [
            xxhash.xxh3_128_digest(self.hashes[start:stop]) for start, stop in spans
        ]

    def sketches(self, n_bins: int) -> np.ndarray:
        """Return a similarity sketch of `n_bins` values for each set.

        Two sketches match in a bin with probability equal to the sets' Jaccard similarity. In each
        of the first `n_bins` rounds, every element is hashed to a random bin. In round `n_bins + i`
        all elements go to bin `i`, so no bin stays empty. Each bin keeps the minimum value from its
        earliest round, so a set is finished once all its bins are filled, after about
        `n + n_bins log n_bins` hashes. Bins sample without replacement, so the matching fraction is
        at least as concentrated as for independent MinHashes. See Dahlgaard, Knudsen and Thorup,
        "Fast similarity sketching" (FOCS 2017).
        """
        empty, sizes = np.iinfo(np.uint64).max, self.sizes
        sketches = np.full((len(sizes), n_bins), empty, dtype=np.uint64)
        active_sets = np.flatnonzero(sizes)
        rounds_done = 0
        while len(active_sets):
            # Only small sets reach later rounds, so process rounds in increasingly large batches.
            rounds = np.arange(
                rounds_done,
                min(rounds_done + 1 + rounds_done // 3, 2 * n_bins),
                dtype=np.uint64,
            )
            rounds_done = rounds_done + len(rounds)
            rounds = rounds[:, None]
            elements = self.hashes[
                concat_ranges(self.bounds[active_sets], sizes[active_sets])
            ]
            round_hashes = mix64(elements + mix64(rounds + 1))
            bin_indices = np.where(
                rounds < n_bins, (round_hashes >> 40) * n_bins >> 24, rounds - n_bins
            )
            flat_indices = active_sets.repeat(
                sizes[active_sets]
            ) * n_bins + bin_indices.view(np.int64)
            values = (rounds << 40) | (round_hashes & (2**40 - 1))
            np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
            active_sets = active_sets[sketches[active_sets].max(axis=1) == empty]
        return sketches

    def band_keys(self, n_bands: int, rows_per_band: int) -> np.ndarray:
        """Return `n_bands` LSH band keys per set, each a hash of `rows_per_band` sketch bins."""
        sketches = self.sketches(n_bands * rows_per_band).reshape(
            -1, n_bands, rows_per_band
        )
        keys = np.arange(n_bands, dtype=np.uint64)
        for row in range(rows_per_band):
            keys = mix64(mix64(keys) + sketches[:, :, row])
        return keys.view(np.int64)

    def groups(self, threshold: Fraction) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        Two sets are linked if their Jaccard similarity is at least `threshold`. All intersection
        sizes come from one matrix product. It excludes shingles unique to one set, and sets with
        too many unique shingles to reach the threshold.
        """
        sizes = self.sizes
        doc_indices = offsets_to_doc_indices(self.bounds)
        order = np.argsort(self.hashes)
        is_group_start = is_run_start(self.hashes[order])
        is_shared = ~(is_group_start & np.roll(is_group_start, -1))
        shingle_ids = np.cumsum(is_group_start)[is_shared]
        doc_indices = doc_indices[order[is_shared]]
        shared_counts = np.bincount(doc_indices, minlength=len(sizes))
        is_candidate = _meets_threshold(shared_counts, sizes, threshold)
        candidates = np.flatnonzero(is_candidate)
        in_candidate_set = is_candidate[doc_indices]
        rows = (np.cumsum(is_candidate) - 1)[doc_indices[in_candidate_set]]
        blocks, columns = np.divmod(
            np.cumsum(is_run_start(shingle_ids[in_candidate_set])) - 1, _STRIP_SIZE
        )
        intersections = np.zeros((len(candidates), len(candidates)))
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(blocks)), len(blocks)]
        ):
            incidence = np.zeros(
                (len(candidates), columns[stop - 1] + 1), dtype=np.float32
            )
            incidence[rows[start:stop], columns[start:stop]] = 1
            intersections += incidence @ incidence.T
        np.fill_diagonal(intersections, sizes[candidates])
        is_similar = _meets_threshold(
            intersections,
            sizes[candidates] + sizes[candidates, None] - intersections,
            threshold,
        )
        labels = np.arange(len(sizes))
        labels[candidates] = candidates[_label_components(is_similar)]
        return labels


def _meets_threshold(
    counts: np.ndarray, totals: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (counts > 0) & (
        counts * threshold.denominator >= totals * threshold.numerator
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    is_unvisited = adjacency.sum(axis=1) > 1
    while is_unvisited.any():
        root = is_unvisited.argmax()
        frontier = [root]
        while len(frontier):
            labels[frontier], is_unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return labels
