"""Searching a cell uses bounded memory, regardless of how many points lie within a query's radius."""

import tracemalloc

import numpy as np

from tablewright.models.point_index import PointIndex
from tests import brute_force as plain


def test_large_radius_search_bounds_memory_and_breaks_ties_by_lowest_index():
    rng = np.random.default_rng(0)
    points, queries = (np.round(rng.normal(size=(n, 6)) * 4) for n in (4_000, 1_000))
    index = PointIndex(points, 35)
    tracemalloc.start()
    try:
        indices, _ = index.search(queries, np.full(len(queries), 1_000.0), slack=0)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 64 << 20
    assert (indices == plain.neighbours(points, queries, 35)[0]).all()
