"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation of the universe per hash. C-MinHash needs only two: the first
randomises the set, and hash k is the set's minimum under the second, circularly shifted by k. All
hash values for one element are therefore contiguous in a single lookup table.

Words are split on ASCII whitespace, with A-Z lower-cased. Each shingle is a 64-bit hash of its
words. It is truncated to the smaller universe only for signatures, never for comparing sets.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from shelfwatch.llm.texts import (
    Words,
    to_list_array,
    to_struct_array,
    map_texts,
    mix64,
    window_hashes,
)

_ELEMENTS_PER_STEP = 512


def shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = Words(texts, lower=True)
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, shingle_size)
    sets = []
    for start, end in zip(words.first.tolist(), words.first[1:].tolist()):
        if end - start < shingle_size:
            sets.append(window_hashes(word_hashes[start:end], shingle_size)[:1])
        else:
            shingles = np.sort(shingle_hashes[start : end - shingle_size + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
    return sets


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of ``bands * rows`` hashes over a universe of ``2 ** universe_bits``."""

    bands: int
    rows: int
    universe_bits: int = 20
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, n_hashes: int = 256, max_miss_rate: float = 1e-5
    ) -> "CirculantMinHash":
        """Choose the longest LSH bands missing at most ``max_miss_rate`` of pairs at ``threshold``."""
        candidates = [cls(n_hashes // rows, rows) for rows in range(n_hashes, 0, -1)]
        valid = (
            candidate
            for candidate in candidates
            if candidate.miss_chance(threshold) <= max_miss_rate
        )
        return next(valid, candidates[-1])

    def miss_chance(self, similarity: float) -> float:
        return (1 - similarity**self.rows) ** self.bands

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        return tuple(
            rng.permutation(2**self.universe_bits).astype(np.int32) for _ in range(2)
        )

    @cached_property
    def _shifts(self) -> np.ndarray:
        """Row ``i`` holds the second permutation at ``i``, ``i + 1``, ..., wrapping around."""
        n_hashes = self.bands * self.rows
        permutation = self.permutations[1]
        return sliding_window_view(
            np.resize(permutation, len(permutation) + n_hashes), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        permuted = self.permutations[0][shingles >> np.uint64(64 - self.universe_bits)]
        min_hashes = np.full(self.bands * self.rows, 2**self.universe_bits, np.int32)
        for start in range(0, len(permuted), _ELEMENTS_PER_STEP):
            values = self._shifts[permuted[start : start + _ELEMENTS_PER_STEP]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band's index and values into one LSH key per signature and band."""
        bands = signatures.reshape(-1, self.bands, self.rows).astype(np.uint64)
        keys = mix64(np.arange(self.bands))
        for row in range(self.rows):
            keys = mix64(keys + bands[:, :, row])
        return keys.view(np.int64)

    def sketch(self, text: Column, shingle_size: int) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit set ``fingerprint`` and band ``keys``."""
        # Copy without the cached tables: rebuilding them in each task is faster than sending them.
        hasher = replace(self)

        def compute_sketches(texts: list[bytes]) -> pa.Array:
            sets = shingle_sets(texts, shingle_size)
            keys = hasher.band_keys(
                np.array([hasher.signature(shingles) for shingles in sets])
            )
            return to_struct_array(
                n_shingles=pa.array(map(len, sets), pa.int64()),
                fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                keys=to_list_array(np.full(len(sets), hasher.bands), keys.ravel()),
            )

        return map_texts(
            text,
            compute_sketches,
            "n_shingles long, fingerprint binary, keys array<long>",
        )
