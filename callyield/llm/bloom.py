"""Bloom filters over 64-bit hashes, and duplicate detection using a pair of filters."""

from dataclasses import dataclass

import numpy as np

BITS_PER_HASH = 12
PROBES = 6
HASH_BATCH_SIZE = 65_536


@dataclass(frozen=True)
class BloomFilter:
    """A set with no false negatives and, within capacity, a false positive rate below 1 in 250."""

    cells: np.ndarray

    @classmethod
    def empty(cls, capacity: int):
        return cls(np.zeros(_filter_size_bytes(capacity), np.uint8))

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.cells, *self._places(hashes))

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, masks = self._places(hashes)
        return (self.cells[byte_indices] & masks).all(axis=0)

    def folded(self, capacity: int):
        """Return a copy shrunk to the size needed for ``capacity`` items, keeping all members."""
        n_bytes = min(_filter_size_bytes(capacity), len(self.cells))
        return BloomFilter(np.bitwise_or.reduce(self.cells.reshape(-1, n_bytes)))

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The low bits of a hash select its shard, so derive probe positions from the higher bits.
        stride = (hashes >> 16) | 1
        bits = ((hashes >> 36) + np.arange(PROBES)[:, None] * stride) % (
            8 * len(self.cells)
        )
        return bits >> 3, (1 << (bits & 7)).astype(np.uint8)


def build_duplicate_filter(hashes: np.ndarray) -> BloomFilter:
    """Build a filter of all hashes that occur more than once, with a few false positives.

    A hash is added if it repeats within its batch or is already in the filter of seen hashes.
    """
    seen = BloomFilter.empty(len(hashes))
    duplicates = BloomFilter.empty(len(hashes))
    n_duplicates = 0
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        batch, counts = np.unique(
            hashes[start : start + HASH_BATCH_SIZE], return_counts=True
        )
        repeated_hashes = batch[(counts > 1) | seen.may_contain(batch)]
        n_duplicates += np.count_nonzero(~duplicates.may_contain(repeated_hashes))
        duplicates.add(repeated_hashes)
        seen.add(batch)
    return duplicates.folded(n_duplicates)


def _filter_size_bytes(capacity: int) -> int:
    return 1 << (int(capacity) * BITS_PER_HASH // 8).bit_length()
