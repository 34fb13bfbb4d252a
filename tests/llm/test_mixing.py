from collections import Counter
from fractions import Fraction
from itertools import batched

import numpy as np
import pytest

from tablewright.llm import mixing
from tablewright.llm.mixing import (
    draw_source_counts,
    mix_sources,
    build_mixed_documents,
    build_packed_blocks,
    permute,
    allocate_with_caps,
)
from tablewright.llm.words import splitmix64
from tests.llm.texts import split_words
from tests.support import assert_close, assert_rows_equal, to_pandas

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def make_numbered_words(doc_id, count):
    return " ".join(f"{doc_id}:{position}" for position in range(count))


def test_allocation_redistributes_excess_within_caps():
    assert allocate_with_caps(Fraction(100), [5, 2, 1, 1, 0], [10, 40, 99, 99, 99]) == [
        10,
        40,
        25,
        25,
        0,
    ]
    assert allocate_with_caps(Fraction(100), [1, 1], [0, 30]) == [0, 30]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_uncorrelated_permutations(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (7, 7**20)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 1000
        or np.abs(np.corrcoef([np.arange(size), first, second]) - np.eye(3)).max()
        < 0.15
    )


def test_shards_are_full_follow_weights_and_exhaust_quotas():
    quotas = np.array([5000, 2000, 1003, 1, 0])
    offsets, counts = np.array(
        [draw_source_counts(quotas, shard, 100, seed=0) for shard in range(81)]
    ).swapaxes(0, 1)
    assert (
        counts.sum(axis=1).tolist() == [100] * 80 + [4]
        and (counts.sum(axis=0) == quotas).all()
    )
    assert (offsets == counts.cumsum(axis=0) - counts).all() and counts.min() == 0
    assert 3 < counts[:80, 0].std() < 9


def test_job_meets_per_source_targets(spark, corpus_dir, corpus):
    result = to_pandas(mixing.source_mix(spark, corpus_dir), "doc_id")
    assert list(result["size"]) == [len(split_words(text)) for text in corpus.text]
    sizes = result.groupby("source")["size"].sum()
    weights = np.resize([5, 2, 1], len(sizes))
    targets = 1.5 * sizes.sum() * weights / weights.sum()
    while (excess := np.maximum(targets - 2 * sizes, 0).sum()) > 0:
        targets, uncapped_weights = np.minimum(targets, 2 * sizes), weights * (
            targets < 2 * sizes
        )
        targets += excess * uncapped_weights / uncapped_weights.sum()
    assert_close(result.target, targets[result.source])
    assert_close(result.source_size, sizes[result.source])
    assert ((result.groupby("source").taken.sum() - targets).abs() <= 0.5).all()
    assert result.taken.between(
        result.target // result.source_size * result["size"], 2 * result["size"]
    ).all()


def test_per_document_word_counts_match_sampled_blocks(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result = to_pandas(mixing.source_mix(spark, corpus_dir), "doc_id")
    result["row_key"] = to_pandas(
        docs.select("doc_id", mixing._row_key().alias("row_key")), "doc_id"
    ).row_key
    keys = np.random.default_rng(0).integers(
        1 << 63, size=(result.source.nunique(), 1), dtype=np.uint64
    )
    for key, (_, group) in zip(keys, result.sort_values("row_key").groupby("source")):
        word_doc_ids = group.doc_id.repeat(group["size"]).tolist()
        blocks, n_full = list(batched(word_doc_ids, 1024)), len(word_doc_ids) // 1024
        permutations = [
            permute(np.arange(n_full), np.full(n_full, n_full), splitmix64(key + epoch))
            for epoch in (0, 1)
        ]
        sampled = [
            doc_id
            for perm in permutations
            for i in [*perm, *range(n_full, len(blocks))]
            for doc_id in blocks[i]
        ]
        assert Counter(sampled[: round(group.target.iloc[0])]) == Counter(
            dict(zip(group.doc_id, group.taken))
        )


def test_packed_blocks_and_mixed_documents_match_sampling_plan(cluttered, no_broadcast):
    rows = [
        (n, ["hot", "hot", None, "thin"][n % 4], make_numbered_words(n, n % 37))
        for n in range(200)
    ]
    rows.append((200, "hot", make_numbered_words(200, 50_000)))
    docs = cluttered(DOCUMENT_SCHEMA, rows)
    settings = {
        "weights": {"hot": 20, None: 50, "thin": 1},
        "size_ratio": 0.6,
        "block_words": 16,
        "shard_blocks": 50,
    }
    mixture = mix_sources(docs, **settings)
    planned = mixture.documents.collect()
    assert_rows_equal(
        mix_sources(
            cluttered(DOCUMENT_SCHEMA, rows[::-1]).coalesce(1), **settings
        ).documents,
        planned,
    )

    blocks = build_packed_blocks(docs, mixture).collect()
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(n, 50) for n in range(len(blocks))
    ]
    assert sum(len(block.words) != 16 for block in blocks) <= 6
    word_counts = Counter(word for block in blocks for word in block.words)
    assert max(word_counts.values()) == 2
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == Counter({r.doc_id: r.taken for r in planned})

    mixed = build_mixed_documents(docs, mixture)
    assert mixed.columns == [*docs.columns, "mix_position"]
    passages = [row.text.split() for row in mixed.orderBy("mix_position").collect()]
    sorted_blocks = sorted(blocks, key=lambda block: (block.shard, block.slot))
    assert [word for passage in passages for word in passage] == [
        word for block in sorted_blocks for word in block.words
    ]
    assert all(
        (np.diff([int(word.split(":")[1]) for word in passage]) == 1).all()
        for passage in passages
    )


def test_handles_nulls_duplicate_rows_and_unweighted_sources(cluttered):
    rows = [
        (1, "a", " x  y\n"),
        (1, "a", " x  y\n"),
        (None, "a", "z"),
        (2, "a", None),
        (3, "void", " "),
        (4, "b", "w"),
    ]
    docs = cluttered(DOCUMENT_SCHEMA, rows)
    mixture = mix_sources(docs, {"a": 1, "void": 1, "absent": 1}, size_ratio=5)
    assert_rows_equal(
        mixture.documents.drop("source"),
        [(1, 2, 5, 10.0, 4)] * 2
        + [
            (None, 1, 5, 10.0, 2),
            (2, 0, 5, 10.0, 0),
            (3, 0, 0, 0.0, 0),
            (4, 1, 1, 0.0, 0),
        ],
    )
    assert_rows_equal(
        build_mixed_documents(docs, mixture).select("doc_id", "source", "text"),
        rows[:3] * 2,
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(cluttered):
    docs = cluttered(
        DOCUMENT_SCHEMA,
        [(1, source, "") for source in ["😀", None, "￿", "a", "B", "a"]],
    )
    assert mixing.assign_round_robin_weights(docs) == {
        "B": 5,
        "a": 2,
        "￿": 1,
        "😀": 5,
        None: 2,
    }


def test_empty_input(cluttered):
    docs = cluttered(DOCUMENT_SCHEMA, [])
    mixture = mix_sources(docs, mixing.assign_round_robin_weights(docs))
    assert mixture.documents.isEmpty() and build_packed_blocks(docs, mixture).isEmpty()
