"""Text slicing and word hashing utilities for operators that process Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ROLLING_BASE = 0x9E3779B97F4A7C15
ROLLING_INVERSE = pow(ROLLING_BASE, -1, 1 << 64)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``max_bytes`` of ``text`` plus one more row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def hash_words(
    texts: pa.Array, normalise: Callable[[pa.Array], pa.Array] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and offsets, where text i maps to ``hashes[offsets[i]:offsets[i + 1]]``.

    Texts are split on ASCII whitespace, and null texts have no words. Each distinct word is normalised and hashed
    once; words that are empty after ``normalise`` are dropped.
    """
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().dictionary_encode()
    vocabulary = normalise(words.dictionary) if normalise else words.dictionary
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(vocabulary)
    )

    indices = words.indices.to_numpy()
    non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[indices]
    return (
        hashes[indices[non_empty]],
        np.cumulative_sum(non_empty, include_initial=True)[
            word_lists.offsets.to_numpy()
        ],
    )


def rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window of ``width`` words, in linear time regardless of width."""
    if not 0 < width <= len(word_hashes):
        return word_hashes[:0]
    powers = np.cumprod(np.full(len(word_hashes), ROLLING_BASE, np.uint64))
    prefix_sums = np.cumulative_sum(word_hashes * powers, include_initial=True)
    inverse_powers = np.cumprod(
        np.full(len(word_hashes) - width + 1, ROLLING_INVERSE, np.uint64)
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * inverse_powers


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
