"""Three-wise binary fuse filters (Graf and Lemire, JEA 2022) over 64-bit keys."""

import struct
from dataclasses import dataclass
from itertools import count
from math import ceil, log

import numpy as np

_HEADER = "<QQ"


@dataclass(frozen=True)
class FuseFilter:
    """An immutable membership filter with no false negatives and a 1/65,536 false positive rate.

    A key tests positive if its three slots, in consecutive segments, XOR to its fingerprint.
    """

    seed: int
    segment: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray):
        """Build a filter from ``keys``, retrying with the next seed in the rare case of failure."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        segment_length = 1 << min(18, int(log(size) / log(3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * log(1e6) / log(size))
        for seed in count():
            num_segments = max(3, ceil(capacity / segment_length)) + seed // 4
            candidate = cls(
                seed, segment_length, np.zeros(num_segments * segment_length, "<u2")
            )
            if candidate._solve(keys):
                return candidate

    @classmethod
    def from_bytes(cls, data: bytes):
        cells = np.frombuffer(data, "<u2", offset=struct.calcsize(_HEADER))
        return cls(*struct.unpack_from(_HEADER, data), cells)

    def to_bytes(self) -> bytes:
        return struct.pack(_HEADER, self.seed, self.segment) + self.cells.tobytes()

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._hash(keys)
        return np.bitwise_xor.reduce(self.cells[slots], axis=1) == fingerprints

    def _hash(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hash1 = _mix(keys.astype(np.uint64) + _mix(np.array([self.seed], np.uint64)))
        hash2 = _mix(hash1)
        start_segment = hash1 % (len(self.cells) // self.segment - 2)
        offsets = [(hash2 >> 18 * i) % self.segment for i in range(3)]
        slots = [
            (start_segment + i) * self.segment + offset
            for i, offset in enumerate(offsets)
        ]
        return np.column_stack(slots).astype(np.int64), (hash1 >> 48).astype(np.uint16)

    def _solve(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then fill the slots in reverse. Return True on success."""
        slots, fingerprints = self._hash(keys)
        key_counts = np.bincount(slots.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(key_index_sums, slots.ravel(), np.arange(len(keys)).repeat(3))

        peel_order = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            key_indices, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            peel_order.append((key_indices, singletons[first_indices]))
            affected_slots = slots[key_indices].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, key_indices.repeat(3))
            singletons = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False

        for key_indices, assigned_slots in reversed(peel_order):
            current_xor = np.bitwise_xor.reduce(self.cells[slots[key_indices]], axis=1)
            self.cells[assigned_slots] = fingerprints[key_indices] ^ current_xor
        return True


def _mix(values: np.ndarray) -> np.ndarray:
    # Constants from the SplitMix64 generator.
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
