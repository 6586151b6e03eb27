"""A byte-level BPE vocabulary and the merge algorithm that encodes pieces as tokens.

Each step merges the adjacent pair that forms the lowest-ranked token, taking the leftmost on ties,
until no pair forms a token.
"""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from pulseloom.llm.texts import is_run_start, offsets_to_doc_indices, to_utf8_bytes

# Vectorized merging needs one pass per merge, so longer pieces are merged individually with a heap.
MAX_VECTORIZED_LENGTH = 64

_MERGED = -1


class Vocabulary:
    """BPE vocabulary whose `ranks` serve as both token IDs and merge priorities."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.ranks = ranks
        self.size = max(tokens_by_rank) + 1
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(self.size)), pa.large_binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merge_ranks = {
            ranks[token[:split]] * self.size + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        # Unknown pairs get index -1, which selects a sentinel rank greater than all real ranks.
        self._pairs, self._pair_ranks = pd.Index([*merge_ranks]), np.array(
            [*merge_ranks.values(), self.size]
        )

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a local `.tiktoken` file. Executors don't need it: ranks are serialized in tasks."""
        rows = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in rows})

    def merge_all(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token IDs. Each pass applies one merge to every unfinished piece."""
        data, offsets = to_utf8_bytes(pieces)
        token_ids = self._byte_ids[np.frombuffer(data, np.uint8)]
        piece_indices = offsets_to_doc_indices(offsets)
        is_long = np.diff(offsets) > MAX_VECTORIZED_LENGTH
        for start, stop in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            ids = self.merge(data[start:stop])
            token_ids[start:stop] = ids + [_MERGED] * (stop - start - len(ids))
        positions = np.flatnonzero(~is_long[piece_indices])
        while len(positions):
            ids = token_ids[positions]
            piece_starts = np.flatnonzero(is_run_start(piece_indices[positions]))
            ranks = self._pair_ranks[
                self._pairs.get_indexer(ids * self.size + np.roll(ids, -1))
            ]
            ranks[piece_starts - 1] = self.size
            best_merges = np.minimum.reduceat(
                ranks * len(positions) + np.arange(len(positions)), piece_starts
            )
            can_merge = best_merges < self.size * len(positions)
            merged_ids, merge_indices = np.divmod(
                best_merges[can_merge], len(positions)
            )
            (
                token_ids[positions[merge_indices]],
                token_ids[positions[merge_indices + 1]],
            ) = (merged_ids, _MERGED)
            is_active = can_merge.repeat(np.diff(piece_starts, append=len(positions)))
            is_active[merge_indices + 1] = False
            positions = positions[is_active]
        remaining = np.flatnonzero(token_ids != _MERGED)
        return pa.ListArray.from_arrays(
            remaining.searchsorted(offsets), token_ids[remaining].astype(np.int32)
        )

    def merge(self, piece: bytes) -> list[int]:
        """Return one piece's token IDs in O(n log n) time, even for very long pieces."""
        get_rank, size = self.ranks.get, len(piece)
        # For the token starting at `i`: its end offset and the start offset of the previous token.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size - 1))
        pairs = ((get_rank(piece[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        heap = [pair for pair in pairs if pair[0] is not None]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, _MERGED
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size:
                prev_starts[end] = start
                if (rank := get_rank(piece[start : ends[end]])) is not None:
                    heapq.heappush(heap, (rank, start, end, ends[end]))
        return [
            get_rank(piece[start:end])
            for start, end in enumerate(ends)
            if end != _MERGED
        ]
