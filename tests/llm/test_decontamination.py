import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import decontamination
from tablewright.llm.decontamination import (
    benchmark_overlap,
    find_benchmark_overlap,
    greedy_tiles,
)
from tests.llm.texts import prose, split_words, words
from tests.support import assert_rows_equal

ITEM_SCHEMA = "item_id long, text string"


def reference_greedy_tiling(item, doc, min_match):
    """Greedily tile the longest matches of at least min_match tokens, earliest on ties. Tiled tokens become None."""
    item, doc, tiles = list(item), list(doc), []

    def match_len(i, j):
        pairs = zip([*item[i:], None], [*doc[j : j + len(item)], None])
        return next(k for k, (a, b) in enumerate(pairs) if a is None or a != b)

    while True:
        matches = [
            (i, j, match_len(i, j))
            for i, j in product(range(len(item)), range(len(doc)))
            if item[i] == doc[j]
        ]
        i, j, size = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if size < min_match:
            return tiles
        item[i : i + size] = doc[j : j + size] = [None] * size
        tiles.append((i, j, size))


def reference_tokenize(text):
    spaced = regex.sub(
        r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \g<0> ", text or ""
    )
    return list(
        filter(
            None,
            (
                regex.sub(r"[^\p{L}\p{M}\p{N}]", "", word.lower())
                for word in split_words(spaced)
            ),
        )
    )


def reference_overlap(docs, items, ignore_stock_phrases=False):
    def tokenize_with_ngrams(rows):
        tokenized = [(key, reference_tokenize(text)) for key, text in rows]
        return [
            (key, tokens, {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)})
            for key, tokens in tokenized
            if tokens
        ]

    docs, items = tokenize_with_ngrams(docs), tokenize_with_ngrams(items)
    items_per_ngram = Counter(ngram for *_, ngrams in items for ngram in ngrams)
    for item_id, item, item_ngrams in items:
        boilerplate = {
            i + j
            for i in range(len(item))
            if items_per_ngram[tuple(item[i : i + 5])] > 8
            for j in range(5)
        }
        scored_positions = (
            set(range(len(item))) - boilerplate if ignore_stock_phrases else None
        ) or set(range(len(item)))
        for doc_id, doc, doc_ngrams in docs:
            if doc_ngrams & item_ngrams or 3 <= len(item) < 5 or doc == item:
                covered = {
                    i + j
                    for i, _, n in reference_greedy_tiling(item, doc, min(len(item), 5))
                    for j in range(n)
                }
                if (
                    coverage := len(covered & scored_positions) / len(scored_positions)
                ) >= 0.5:
                    yield doc_id, item_id, coverage


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_matches_reference(item, doc, min_match):
    hashes = np.random.default_rng(0).integers(1 << 63, size=4, dtype=np.uint64)
    positions = np.flatnonzero(np.array(doc, int) != 3)
    assert greedy_tiles(
        hashes[item], hashes[doc][positions], positions, min_match
    ) == reference_greedy_tiling(item, doc, min_match)


def test_job_matches_brute_force_tiling(spark, corpus_dir, corpus):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pandas()
    overlaps = reference_overlap(
        zip(corpus.doc_id, corpus.text), zip(items.item_id, items.text), True
    )
    overlaps = sorted(overlaps, key=lambda overlap: overlap[::-1])
    max_overlap_by_doc = {
        doc_id: (True, item_id, coverage) for doc_id, item_id, coverage in overlaps
    }
    assert max_overlap_by_doc
    expected = [
        (doc_id, *max_overlap_by_doc.get(doc_id, (False, None, None)))
        for doc_id in corpus.doc_id
    ]
    assert_rows_equal(benchmark_overlap(spark, corpus_dir), expected)


def test_handles_reordering_partial_overlap_and_edge_cases(documents, cluttered):
    item = words("item", 20)
    item_text = " ".join(item)
    rows = [
        (
            1,
            " ".join([*item[14:], "--", "and", *item[7:14], "then", *item[:7]])
            .upper()
            .replace(" ", ",\n"),
        ),
        (2, " ".join(item[:10])),
        (3, " ".join(item[:9] * 3)),
        (4, " ".join(item[9:12])),
        (5, " ".join(item[::-1])),
        (6, prose(0, 150_000) + item_text),
        *[(None, item_text), (7, item_text), (7, item_text), (8, None), (9, "")],
    ]
    items = cluttered(
        ITEM_SCHEMA,
        [
            (None, item_text),
            (None, item_text),
            (1, None),
            (2, ""),
            (3, " ".join(item[:4])),
        ],
    )
    overlaps = find_benchmark_overlap(documents(rows), items).collect()
    short_item_matches = sorted(
        (row.doc_id or 0, row.tiles[0].doc_start)
        for row in overlaps
        if row.item_id == 3
    )
    assert short_item_matches == [
        (0, 0),
        (1, 15),
        (2, 0),
        (3, 0),
        (6, 150_000),
        (7, 0),
        (7, 0),
    ]
    overlaps = [row for row in overlaps if row.item_id != 3]
    assert sorted(
        (row.doc_id or 0, row.item_id, row.coverage, row.tiles) for row in overlaps
    ) == [
        (0, None, 1.0, [(0, 0, 20)]),
        (1, None, 1.0, [(0, 15, 7), (7, 7, 7), (14, 0, 6)]),
        (2, None, 0.5, [(0, 0, 10)]),
        (6, None, 1.0, [(0, 150_000, 20)]),
        *[(7, None, 1.0, [(0, 0, 20)])] * 2,
    ]


def test_boilerplate_and_saturated_filter_do_not_affect_results(
    documents, cluttered, monkeypatch, no_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_SLOTS", 2)
    rng = random.Random(0)
    boilerplate = words("stock", 9)
    items = [
        (item_id, boilerplate + words(item_id, item_id)) for item_id in range(1, 30)
    ]
    rows = [
        (n, " ".join(rng.choice(items)[1][rng.randrange(6) : rng.randrange(6, 30)]))
        for n in range(80)
    ]
    items = [(item_id, " ".join(tokens)) for item_id, tokens in items]
    overlaps = find_benchmark_overlap(documents(rows), cluttered(ITEM_SCHEMA, items))
    assert_rows_equal(overlaps.drop("tiles"), reference_overlap(rows, items))


def test_empty_input(documents, cluttered):
    row = (1, prose(0, 20))
    assert find_benchmark_overlap(
        documents([]), cluttered(ITEM_SCHEMA, [row])
    ).isEmpty()
    assert find_benchmark_overlap(
        documents([row]), cluttered(ITEM_SCHEMA, [])
    ).isEmpty()


def test_duplicate_excerpts_are_tiled_once_against_matching_items_only(
    spark, documents, table, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)

    def greedy_tiles_spy(*args):
        call_count.add(1)
        return greedy_tiles(*args)

    monkeypatch.setattr(decontamination, "greedy_tiles", greedy_tiles_spy)
    items = [
        (item_id, " ".join(f"item{item_id}word{position}" for position in range(12)))
        for item_id in range(30)
    ]
    docs = documents([(doc_id, text) for _, text in items for doc_id in (None, 7)])
    overlaps = find_benchmark_overlap(docs, table(ITEM_SCHEMA, *items)).collect()
    assert {(row.doc_id, row.item_id) for row in overlaps} == {
        (doc_id, n) for n, _ in items for doc_id in (None, 7)
    }
    assert (len(overlaps), call_count.value) == (60, 30)


def test_detects_short_items_and_unsegmented_scripts(
    spark, documents, table, tmp_path, reports
):
    # Synthetic benchmark questions.
    short = "What is photosynthesis exactly?"
    chinese = "光合作用需要哪些原料，又会产生什么物质？"
    items = [
        (1, short),
        (2, chinese),
        (3, "Define entropy."),
        (4, "?!"),
        (5, None),
        (6, short.upper()),
    ]
    rows = [
        (1, short),
        (2, f"{prose(0, 50)} {short} Well."),
        (3, "What is photosynthesis?"),
        (None, chinese),
    ]
    rows += [(5, f"老师问：{chinese[11:]}还有{chinese[:10]}"), (6, "光合作用很重要")]
    rows += [(7, "define ENTROPY"), (8, "We define entropy as follows.")]
    expected = list(reference_overlap(rows, items))
    assert {(doc_id, item_id) for doc_id, item_id, _ in expected} >= {
        (1, 1),
        (2, 1),
        (None, 2),
        (5, 2),
        (7, 3),
    }
    assert_rows_equal(
        find_benchmark_overlap(documents(rows), table(ITEM_SCHEMA, *items)).drop(
            "tiles"
        ),
        expected,
    )
    assert "2 benchmark items have no words" in reports.text

    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    table(ITEM_SCHEMA, *items).write.parquet(f"{tmp_path}/benchmark.parquet")
    result = benchmark_overlap(spark, str(tmp_path))
    item_by_doc = {1: 6, 2: 6, None: 2, 5: 2, 7: 3}
    assert_rows_equal(
        result.drop("coverage"),
        [
            (doc_id, doc_id in item_by_doc, item_by_doc.get(doc_id))
            for doc_id, _ in rows
        ],
    )


def test_ignore_stock_phrases_excludes_instruction_only_matches(
    documents, table, no_broadcast
):
    instruction = " ".join(words("instruction", 15))
    items = [(i, f"{instruction} {prose(i, 2 + i % 9)}") for i in range(40)]
    items += [(100 + i, prose("repeated", 12)) for i in range(10)]
    rows = [(i, f"{prose(1000 + i, i)} {instruction}") for i in range(1, 30)]
    rows += [(50, items[0][1]), (51, prose(8, 10)), (52, items[-1][1])]
    overlaps = find_benchmark_overlap(
        documents(rows), table(ITEM_SCHEMA, *items), ignore_stock_phrases=True
    )
    expected = list(reference_overlap(rows, items, ignore_stock_phrases=True))
    assert {doc_id for doc_id, *_ in expected} == {50, 51, 52}
    assert_rows_equal(overlaps.drop("tiles"), expected)
