"""Near-duplicate detection in a bounded sample of texts, using MinHash (Broder, SEQUENCES 1997).

Two texts are near-duplicates if they share most of their three-word shingles. Unlike a SimHash
distance of a few bits, this also works for short texts and heavily edited copies.
"""

from itertools import batched

import numpy as np
import xxhash

from callyield.llm.union_find import find_roots

NUM_HASHES = 128
HASHES_PER_BAND = 4
SHINGLE_WORDS = 3
MIN_JACCARD = 0.5
SHINGLE_BATCH_SIZE = 4_096

_FACTORS, _OFFSETS = (
    np.random.default_rng(0).integers(2**32, size=(2, NUM_HASHES), dtype=np.uint32) | 1
)


def signature(text: bytes) -> bytes:
    """Return the minimum hash of the text's shingles under each of ``NUM_HASHES`` permutations."""
    words = text.lower().split()
    shingles = zip(*(words[i:] for i in range(min(SHINGLE_WORDS, len(words)))))
    min_hashes = np.full(NUM_HASHES, 2**32 - 1, np.uint32)
    for batch in batched(
        map(xxhash.xxh32_intdigest, map(b" ".join, shingles)), SHINGLE_BATCH_SIZE
    ):
        permuted = np.array(batch, np.uint32)[:, None] * _FACTORS + _OFFSETS
        min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
    return min_hashes.tobytes()


def find_canonical_indices(signatures: list[bytes]) -> np.ndarray:
    """Map each signature to the lowest index in its connected component of near-duplicates."""
    hashes = np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, NUM_HASHES)
    edges = []
    for band in np.hsplit(hashes, NUM_HASHES // HASHES_PER_BAND):
        _, first_indices, buckets = np.unique(
            band, axis=0, return_index=True, return_inverse=True
        )
        representatives = first_indices[buckets.ravel()]
        matches = np.flatnonzero(
            (hashes == hashes[representatives]).mean(axis=1) > MIN_JACCARD
        )
        edges.append([representatives[matches], matches])
    return find_roots(len(hashes), *np.hstack(edges))
