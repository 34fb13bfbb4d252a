"""A mergeable sketch of quantiles and heavy hitters, computed for all features of a table in a single pass.

Doubles are mapped to order-preserving integer keys and binned by their leading bits. The sketch uses the finest
resolution that keeps the number of non-empty bins within a fixed limit, so the bins adapt to the scale and offset
of the data and are independent of row and merge order. Misra-Gries (1982) counters also track the heavy hitters:
the values that account for a significant fraction of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.arrays import sum_over_batches, to_matrix
from tablewright.functions.names import column

SIGN_BIT = np.uint64(1 << 63)
CELLS_PER_QUANTILE = 64


class ValueSpan(NamedTuple):
    """A range of ``count`` values in ``[low, high]``."""

    low: float
    high: float
    count: int


def _to_sortable_keys(values: np.ndarray) -> np.ndarray:
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits >= SIGN_BIT, ~bits, bits | SIGN_BIT)


def _from_sortable_keys(keys: np.ndarray) -> np.ndarray:
    return np.where(keys >= SIGN_BIT, keys ^ SIGN_BIT, ~keys).view(float)


class ValueSummary(NamedTuple):
    """A sketch of up to ``size`` bins (exact min key, max key and count) and up to ``size`` heavy-hitter counters.

    Keys that differ only in their lowest ``level`` bits share a bin. The ``tally`` of a ``frequent`` key
    underestimates its true count by less than ``n / size``, where ``n`` is the total number of values.
    """

    size: int
    level: int
    low: np.ndarray
    high: np.ndarray
    counts: np.ndarray
    frequent: np.ndarray
    tally: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, size: int) -> ValueSummary:
        """Build a sketch from a non-empty array of finite doubles."""
        keys, counts = np.unique(_to_sortable_keys(values), return_counts=True)
        return cls(size, 0, keys, keys, counts, keys, counts)._shrunk()

    def merged(self, other: ValueSummary) -> ValueSummary:
        """Return a new sketch that merges this one with ``other``."""
        low, high, counts, frequent, tally = map(
            np.concatenate, zip(self[2:], other[2:])
        )
        order, (frequent, inverse) = np.argsort(low, kind="stable"), np.unique(
            frequent, return_inverse=True
        )
        bins = (low[order], high[order], counts[order])
        tally = np.bincount(inverse, tally).astype(np.int64)
        return ValueSummary(
            self.size, max(self.level, other.level), *bins, frequent, tally
        )._shrunk()

    def spans(self, most: float) -> list[ValueSpan]:
        """Return the bins in ascending order, splitting any that exceed ``most`` values due to one heavy hitter.

        Each non-empty side of the heavy hitter gets a count of 1, and the heavy hitter gets the rest of the bin's count.
        """
        spans = []
        frequent = _from_sortable_keys(self.frequent)
        for span in map(
            ValueSpan,
            _from_sortable_keys(self.low).tolist(),
            _from_sortable_keys(self.high).tolist(),
            self.counts.tolist(),
        ):
            if span.count > most and span.low < span.high:
                is_heavy_hitter = (
                    (frequent >= span.low)
                    & (frequent <= span.high)
                    & (self.tally > most / 2)
                )
                if (
                    is_heavy_hitter.sum() == 1
                    and span.count - self.tally[is_heavy_hitter].item() <= most
                ):
                    heavy_hitter = frequent[is_heavy_hitter].item()
                    below = [
                        ValueSpan(span.low, math.nextafter(heavy_hitter, -math.inf), 1)
                    ] * (span.low < heavy_hitter)
                    above = [
                        ValueSpan(math.nextafter(heavy_hitter, math.inf), span.high, 1)
                    ] * (heavy_hitter < span.high)
                    spans += [
                        *below,
                        ValueSpan(
                            heavy_hitter, heavy_hitter, span.count - len(below + above)
                        ),
                        *above,
                    ]
                    continue
            spans.append(span)
        return spans

    def _shrunk(self) -> ValueSummary:
        level = self.level
        bit_diffs = self.low[1:] ^ self.low[:-1]
        tally = self.tally
        if len(bit_diffs) >= self.size:
            level = max(
                level, int(np.partition(bit_diffs, -self.size)[-self.size]).bit_length()
            )
        starts = np.flatnonzero(np.append(True, bit_diffs >> level != 0))
        bins = (
            self.low[starts],
            np.maximum.reduceat(self.high, starts),
            np.add.reduceat(self.counts, starts),
        )
        if len(tally) > self.size:
            tally = tally - np.partition(tally, -self.size - 1)[-self.size - 1]
        return ValueSummary(
            self.size, level, *bins, self.frequent[tally > 0], tally[tally > 0]
        )


def feature_spans(
    df: DataFrame, vectors: str, width: int, max_share: float
) -> list[list[ValueSpan]]:
    """Return sorted spans per feature, each containing one distinct value or at most ``max_share`` of the rows.

    Vectors must have no missing values. This takes a single pass, even with heavy hitters. A bin stays oversized only
    if a tight cluster of distinct values lies among thousands of widely spread ones, and is then refined in another pass.
    """
    size = math.ceil(CELLS_PER_QUANTILE / max_share)

    def merge(a: tuple, b: tuple) -> ValueSummary:
        return ValueSummary(*a).merged(ValueSummary(*b))

    def summarise_ranges(
        ranges: list[tuple[int, float, float]],
    ) -> dict[tuple, ValueSummary]:
        def summarise_batch(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[tuple, ValueSummary]]:
            features = to_matrix(batch.column(0), width).T
            for feature, low, high in ranges:
                if len(
                    values := features[feature][
                        (features[feature] >= low) & (features[feature] <= high)
                    ]
                ):
                    yield (feature, low, high), ValueSummary.of(values, size)

        totals = sum_over_batches(df.select(column(vectors)), summarise_batch, merge)
        return {key: ValueSummary(*total) for key, total in totals.items()}

    spans_by_feature: list[list[ValueSpan]] = [[] for _ in range(width)]
    pending_ranges = [(feature, -math.inf, math.inf) for feature in range(width)]
    max_count = None
    while pending_ranges:
        summaries = summarise_ranges(pending_ranges)
        pending_ranges = []
        for (feature, _, _), summary in summaries.items():
            max_count = max_count or max_share * summary.counts.sum()
            for span in summary.spans(max_count):
                if span.count > max_count and span.low < span.high:
                    pending_ranges.append((feature, span.low, span.high))
                else:
                    spans_by_feature[feature].append(span)
    return [sorted(spans) for spans in spans_by_feature]
