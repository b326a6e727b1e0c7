"""SimHash fingerprints of sliding windows, and an index for finding all fingerprints within a Hamming radius."""

from itertools import combinations

import numpy as np

from wearline.arrays import positions_in_segment

# A window's count for each bit must fit in one byte.
MAX_WINDOW = 255

_BLOCKS, _BLOCK_BITS = 4, 16


class WindowFingerprints:
    """Computes the SimHash of any window of words from prefix sums over the bits of their hashes."""

    def __init__(self, hashes: np.ndarray):
        # Each uint64 packs eight one-byte counters. Carries between them cancel out when prefix sums are subtracted.
        self._totals = np.zeros((len(hashes) + 1, 8), dtype=np.uint64)
        np.cumsum(
            np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8),
            axis=0,
            out=self._totals[1:],
        )

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint of each window of `size` words: the bits set in more than half of its hashes."""
        bit_counts = (self._totals[size:] - self._totals[:-size]).view(np.uint8)
        return np.packbits(bit_counts > size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012).

    Two fingerprints within the radius differ by at most radius // 4 bits in at least one of their four blocks. Each
    fingerprint is indexed under all such variants of each block, so four exact lookups are guaranteed to find it.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        bits = [2**bit for bit in range(_BLOCK_BITS)]
        flip_masks = [
            sum(flipped)
            for count in range(radius // _BLOCKS + 1)
            for flipped in combinations(bits, count)
        ]
        self._tables = []
        for block in self._blocks(fingerprints):
            keys = (block[:, None] ^ np.array(flip_masks, dtype=np.uint16)).ravel()
            bucket_sizes = np.bincount(keys, minlength=2**_BLOCK_BITS)
            postings = np.argsort(keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    bucket_sizes > 0,
                    np.r_[0, np.cumsum(bucket_sizes)].astype(np.int32),
                    postings.astype(np.int32),
                )
            )

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored-fingerprint indices of all pairs within the radius. Pairs may be duplicated."""
        matches = []
        for block, (is_occupied, offsets, postings) in zip(
            self._blocks(queries), self._tables
        ):
            query_idx = np.flatnonzero(is_occupied.take(block))
            keys = block[query_idx].astype(np.intp)
            bucket_sizes = offsets[keys + 1] - offsets[keys]
            query_idx = np.repeat(query_idx, bucket_sizes)
            stored_idx = postings[
                np.repeat(offsets[keys], bucket_sizes)
                + positions_in_segment(bucket_sizes)
            ]
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[stored_idx])
                <= self._radius
            )
            matches.append((query_idx[within_radius], stored_idx[within_radius]))
        return tuple(map(np.concatenate, zip(*matches)))
