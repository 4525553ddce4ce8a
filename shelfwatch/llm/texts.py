"""Utilities for processing texts in chunks, as flat arrays for vectorised NumPy operations."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**20

_ROW_OVERHEAD_BYTES = 64
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table mapping bytes that match ``pattern`` to 1, others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Yield lists of whole texts, about ``chunk_bytes`` per list. Nulls become empty texts."""
    texts = texts.fill_null(b"")
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end].to_pylist()


def map_texts(
    text: Column, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of UTF-8 texts as an Arrow UDF.

    ``func`` must return one value of ``return_type`` per text.
    """

    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts)])

    return arrow_udf(map_chunks, return_type)(text.cast("binary"))


def to_struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(lengths, values) -> pa.Array:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each index, zero-padding the end."""
    padded = np.r_[hashes, np.zeros(width, np.uint64)]
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += padded[shift : shift + len(hashes)]
    return mix64(combined)


def sliding_int_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a zero-copy view of the ``dtype`` integers starting at each byte of ``data``."""
    return np.ndarray(len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=1)


class Words:
    """Word offsets for texts concatenated into ``data``. A word is a run of ``alphabet`` bytes.

    ``starts`` and ``ends`` hold each word's byte range, and ``owner`` the index of its text. Text
    ``i`` starts at byte ``text_starts[i]`` and has ``counts[i]`` words, from index ``first[i]``.
    """

    def __init__(
        self, texts: list[bytes], alphabet: bytes = NON_SPACE, lower: bool = False
    ):
        data = b"\n".join([b"", *texts, b"\n" * 8])
        self.texts = texts
        self.data = data.lower() if lower else data
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        in_word = self.flags(alphabet)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def flags(self, alphabet: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``data`` that belong to ``alphabet``."""
        return np.frombuffer(self.data.translate(alphabet), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owner[mask], minlength=len(self.texts))

    def has_following(self, n_words: int) -> np.ndarray:
        """Return a mask of the words followed by at least ``n_words`` more in the same text."""
        return np.arange(len(self.starts)) + n_words < np.repeat(
            self.first[1:], self.counts
        )

    def prefixes(self, *sizes: int) -> list[np.ndarray]:
        """Return every word's prefix as an integer, for each prefix size (at most 8 bytes)."""
        leading_bytes = self._read(self.starts, self.ends)
        return [leading_bytes & _LOW_BYTE_MASKS[size] for size in sizes]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(mix64(lengths) + self._read(self.starts, self.ends))
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            indices = np.flatnonzero(lengths > offset)
            blocks = self._read(self.starts[indices] + offset, self.ends[indices])
            hashes[indices] = mix64(hashes[indices] + blocks)
        for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def repeats(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by a ``width``-word n-gram repeated in their text."""
        window_starts = np.flatnonzero(self.has_following(width - 1))
        keys = (window_hashes(hashes, width) + self.owner.astype(np.uint64))[
            window_starts
        ]
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        repeat_starts = window_starts[np.r_[order[duplicates], order[duplicates + 1]]]
        covered = np.zeros(len(hashes), bool)
        for shift in range(width):
            covered[repeat_starts + shift] = True
        return covered

    def _read(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            sliding_int_view(self.data, "<u8")[starts]
            & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
        )
