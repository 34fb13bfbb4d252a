"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import spelling
from tablewright.llm.spelling import (
    find_pairs_by_letter_counts,
    count_words,
    group_variants,
    extract_words,
    spelling_variants,
)
from tests.llm.plain_spelling import (
    find_neighbours_brute_force,
    find_neighbours_by_deletion,
    runs_of,
    build_variant_rows,
)
from tests.support import assert_rows_equal

VOCABULARY_SCHEMA = "word string, n long"


def test_group_variants_requires_double_count_breaks_ties_alphabetically_and_resolves_roots(
    cluttered,
):
    counts = {
        "colour": 40,
        "color": 20,
        "kolor": 5,
        "colr": 10,
        "clor": 11,
        "cola": 20,
        "cooler": 3,
        "ocolur": 1,
    }
    assert_rows_equal(
        group_variants(cluttered(VOCABULARY_SCHEMA, counts.items())),
        [
            ("colour", None, "colour", 40, 1, None),
            ("color", "colour", "colour", 20, 4, 40),
            ("kolor", "color", "colour", 5, 1, 20),
            ("colr", "cola", "cola", 10, 2, 20),
            ("clor", None, "clor", 11, 1, None),
            ("cola", None, "cola", 20, 1, None),
            ("cooler", None, "cooler", 3, 0, None),
            ("ocolur", None, "ocolur", 1, 0, None),
        ],
    )


@pytest.mark.parametrize("max_block_words", [3, 4096])
def test_dense_vocabulary_matches_brute_force(cluttered, no_broadcast, max_block_words):
    rng = random.Random(1)
    words = {"".join(rng.choices("aaab\0é𝔞", k=rng.randint(1, 7))) for _ in range(700)}
    counts = {word: rng.choice([1, 2, 2, 4, 9, 30]) for word in sorted(words)}
    neighbours = find_neighbours_brute_force(counts)
    assert neighbours == find_neighbours_by_deletion(counts)
    result = group_variants(
        cluttered(VOCABULARY_SCHEMA, counts.items()), max_block_words=max_block_words
    )
    assert_rows_equal(result, build_variant_rows(counts, neighbours))


def test_block_size_is_bounded_with_common_prefix_and_suffix(table):
    rng = random.Random(2)
    words = {
        "international" + "".join(rng.choices("abcdefgh", k=4)) + "isation"
        for _ in range(3000)
    }
    blocked_df = spelling._assign_blocks(
        table(VOCABULARY_SCHEMA, *[(word, 1) for word in words]), max_block_words=100
    )
    assert (
        blocked_df.groupBy(spelling.BLOCKING_KEYS)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 100
    )


def test_letter_count_filter_finds_pairs_within_squared_distance_two():
    rng = np.random.default_rng(0)
    letters = rng.integers(-1, 6, (500, 5))
    blocks = np.sort(rng.integers(0, 3, 500))
    counts = np.array(
        [[np.count_nonzero(row == letter) for letter in range(6)] for row in letters]
    )
    is_close = (((counts[:, None] - counts) ** 2).sum(axis=2) <= 2) & (
        blocks[:, None] == blocks
    )
    batches = find_pairs_by_letter_counts(
        letters, np.searchsorted(blocks, blocks, side="right")
    )
    assert [pair for batch in batches for pair in zip(*batch)] == list(
        zip(*np.nonzero(np.triu(is_close, 1)))
    )


def test_finds_all_pairs_with_large_alphabet(table):
    rng = random.Random(3)
    counts = {
        chr(0x4E00 + rng.randrange(300)) + chr(0x4E00 + rng.randrange(300)): n % 7 + 1
        for n in range(900)
    }
    assert_rows_equal(
        group_variants(table(VOCABULARY_SCHEMA, *counts.items())),
        build_variant_rows(counts, find_neighbours_by_deletion(counts)),
    )


def test_group_variants_handles_edge_cases(cluttered):
    long_word = "ab" * 50_000
    rows = [
        (None, 5),
        ("", 5),
        ("gone", None),
        ("none", 0),
        ("a", 1),
        ("b", 1),
        ("b", 1),
        (long_word, 9),
        (long_word[1:], 2),
    ]
    assert_rows_equal(
        group_variants(cluttered(VOCABULARY_SCHEMA, rows)),
        [
            ("a", "b", "b", 1, 1, 2),
            ("b", None, "b", 2, 1, None),
            (long_word, None, long_word, 9, 1, None),
            (long_word[1:], long_word, long_word, 2, 1, 9),
        ],
    )
    assert_rows_equal(group_variants(cluttered(VOCABULARY_SCHEMA, [])), [])
    with pytest.raises(ValueError):
        group_variants(cluttered(VOCABULARY_SCHEMA, rows), min_ratio=1)


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(documents):
    rows = [
        (1, "ÉCOLE école, Ecole42ecole"),
        (None, "ecole's"),
        (2, None),
        (3, ""),
        *[(4, "x" * 9 + " tiny")] * 2,
    ]
    counts_df = count_words(extract_words(documents(rows)), min_length=5, min_count=1)
    assert_rows_equal(
        counts_df, [("École", 1), ("école", 1), ("ecole", 3), ("x" * 9, 2)]
    )
    assert_rows_equal(
        count_words(extract_words(documents([(1, "Again and again " * 100_000)]))),
        [("again", 200_000)],
    )
    assert_rows_equal(extract_words(documents([])), [])


def test_spelling_variants_job_matches_python_reference(spark, corpus_dir, corpus):
    all_counts = Counter(word for text in corpus.text for word in runs_of(text))
    counts = {word: n for word, n in all_counts.items() if len(word) >= 5 and n >= 3}
    assert_rows_equal(
        spelling_variants(spark, corpus_dir),
        build_variant_rows(counts, find_neighbours_by_deletion(counts)),
    )
