"""Test that the inverted index processes queries in bounded chunks, regardless of the total query count."""

import numpy as np
from pyspark.sql import functions as F

from tablewright.models import centres
from tablewright.models.centres import Centroids, NearestNeighbourAccumulator
from tablewright.models.inverted_index import InvertedIndex
from tablewright.operators import lookups
from tests import brute_force as plain
from tests.support import make_labelled_df, to_pandas


def test_queries_are_routed_and_compared_in_chunks(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(1_200, 20))
    df = make_labelled_df(spark, vectors)
    index = InvertedIndex.build(df, k=3)
    original_several_nearest = Centroids.several_nearest
    original_compare = NearestNeighbourAccumulator.compare

    def route_with_size_check(self, queries, count):
        assert len(queries) <= 100
        return original_several_nearest(self, queries, count)

    def compare_with_size_check(self, *args):
        assert len(self.queries) <= 100
        original_compare(self, *args)

    monkeypatch.setattr(Centroids, "several_nearest", route_with_size_check)
    monkeypatch.setattr(NearestNeighbourAccumulator, "compare", compare_with_size_check)
    monkeypatch.setattr(centres, "CELLS_AT_ONCE", 100 * len(index.centres))
    monkeypatch.setattr(lookups, "CHUNK_BYTES", 100 * 20 * 8)
    results = to_pandas(
        index.search(df).select("id", F.col("neighbours.id").alias("ids")), "id"
    )
    assert (np.vstack(results.ids) == plain.neighbours(vectors, vectors, 3)[0]).all()
