import random
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import near_dedup
from tablewright.llm.near_dedup import (
    EMPTY_BIN,
    connected_components,
    find_near_duplicates,
    similarity_sketches,
)
from tests.llm.texts import make_templated_texts, split_words, words
from tests.support import assert_rows_equal


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def deduplicate_brute_force(rows):
    shingles = {}
    for doc_id, text in rows:
        tokens = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            b" ".join(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if (n_shared := len(left & right))
        and 100 * n_shared >= 75 * (len(left) + len(right) - n_shared)
    ]
    return [
        (node, len(shingles[node]), root, node == root)
        for node, root in find_connected_components(shingles, edges).items()
    ]


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_sketches_are_dense_unbiased_and_within_minhash_variance(union):
    rng = np.random.default_rng(0)
    jaccard_estimates = []
    for _ in range(300):
        hashes = rng.integers(1 << 63, size=union, dtype=np.uint64)
        full_sketch, subset_sketch = similarity_sketches(
            [hashes, hashes[: union * 3 // 4]], 128
        )
        assert subset_sketch.max() < EMPTY_BIN
        jaccard_estimates.append(np.mean(full_sketch == subset_sketch))
    assert abs(np.mean(jaccard_estimates) - 0.75) < 0.01 and np.std(
        jaccard_estimates
    ) < 1.1 * np.sqrt(0.75 * 0.25 / 128)


def test_early_termination_does_not_change_sketch():
    hashes = np.random.default_rng(0).integers(1 << 63, size=300, dtype=np.uint64)
    singletons = similarity_sketches(list(hashes[:, None]), 64)
    assert (
        singletons.max() < EMPTY_BIN
        and (similarity_sketches([hashes], 64) == singletons.min(axis=0)).all()
    )


def test_connected_components_handles_chains_hubs_and_duplicate_edges_across_partitions(
    table, configure, no_broadcast
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = [*random.Random(0).sample(range(100), 100), *range(100, 200)]
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_rows_equal(
        connected_components(table("left long, right long", *edges)), expected
    )


def test_job_matches_brute_force_dedup(spark, corpus_dir, corpus):
    assert_rows_equal(
        near_dedup.near_copies(spark, corpus_dir),
        deduplicate_brute_force(zip(corpus.doc_id, corpus.text)),
    )


def test_skewed_buckets_preserve_recall(documents, no_broadcast):
    rng = random.Random(1)
    base = words("base", 120)
    boilerplate = words("notice", 70)
    texts = [base] * 150
    # Add variants above and below the threshold, a chain where only adjacent texts match, and shared boilerplate.
    texts += [
        [word if rng.random() > 0.035 else f"edit{rng.randrange(2)}" for word in base]
        for _ in range(200)
    ]
    texts += [words("chain", 400)[start : start + 104] for start in range(0, 280, 14)]
    texts += [boilerplate + words(seed, rng.randrange(8, 60)) for seed in range(200)]
    rows = list(
        zip(rng.sample(range(2**60, 2**60 + 5000), len(texts)), map(" ".join, texts))
    )
    assert_rows_equal(
        find_near_duplicates(documents(rows)), deduplicate_brute_force(rows)
    )


def test_handles_edge_cases_and_threshold_boundary(documents):
    long_doc = words(0, 120_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one\t",
        "É",
        "é",
        "a b",
        "b a",
        "a\xa0b",
        "x " * 900,
        "x " * 5,
        "x " * 4,
    ]
    texts += [" ".join(words(1, size)) for size in (79, 104)] + [
        " ".join(words(2, size)) for size in (78, 104)
    ]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[10_000:]),
        " ".join(long_doc[:60_000] + words(3, 60_000)),
    ]
    rows = list(enumerate(texts))
    null_or_duplicate_id_rows = [(None, "one"), (None, "alone"), rows[5]]
    expected = [
        *deduplicate_brute_force(rows),
        (None, 1, 4, False),
        (None, 1, None, True),
        (5, 1, 4, False),
    ]
    assert (15, 100, 14, False) in expected and (17, 100, 17, True) in expected
    assert_rows_equal(
        find_near_duplicates(documents(rows + null_or_duplicate_id_rows)), expected
    )


def test_empty_input(documents):
    assert find_near_duplicates(documents([])).isEmpty()


@pytest.fixture
def comparisons(monkeypatch):
    """Record how many pairs of full shingle sets are compared in each verification step."""
    counts, verify = [], near_dedup._verified_links

    def verify_spy(pairs, shingled, min_percent):
        ids = shingled.select("set_id")
        counts.append(
            pairs.join(ids.toDF("left_id"), "left_id")
            .join(ids.toDF("right_id"), "right_id")
            .count()
        )
        return verify(pairs, shingled, min_percent)

    monkeypatch.setattr(near_dedup, "_verified_links", verify_spy)
    return counts


def test_templated_texts_preserve_recall_with_few_comparisons(
    documents, comparisons, monkeypatch
):
    monkeypatch.setattr(near_dedup, "MEMBERS_PER_SALT", 40)
    rows = list(enumerate(make_templated_texts(1000)))
    expected = deduplicate_brute_force(rows)
    assert not all(is_canonical for *_, is_canonical in expected)
    assert_rows_equal(find_near_duplicates(documents(rows)), expected)
    assert comparisons[0] < 32 * len(rows) and sum(comparisons[1:]) < len(rows)


def test_duplicate_rows_add_no_comparisons_and_all_texts_per_id_are_matched(
    documents, comparisons
):
    text_a = " ".join(words(1, 90))
    text_b = " ".join(words(2, 90))
    rows = [(1, text_a), (2, f"{text_a} more")] * 300
    assert_rows_equal(
        find_near_duplicates(documents(rows)),
        [(1, 86, 1, True), (2, 87, 1, False)] * 300,
    )
    assert comparisons == [1]
    result = find_near_duplicates(
        documents([*rows[:2], (2, text_b), (2, None), (3, f"{text_b} more")])
    )
    assert_rows_equal(
        result.select("doc_id", "component_id"),
        [(1, 1), (2, 1), (2, 1), (2, 2), (3, 1)],
    )
