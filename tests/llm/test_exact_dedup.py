import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tablewright.llm import exact_dedup
from tablewright.llm.exact_dedup import find_exact_copies, remove_repeated_lines
from tests.llm.texts import prose
from tests.support import assert_rows_equal, run_sql, to_pandas


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (exact_dedup.exact_copies, exact_dedup.EXACT_DUPLICATES_SQL),
        (exact_dedup.repeated_lines, exact_dedup.REPEATED_LINES_SQL),
    ],
    ids=["copies", "lines"],
)
def test_job_matches_reference_sql_without_python_udfs(
    spark, corpus_dir, capsys, job, sql
):
    columns, expected = run_sql(corpus_dir, sql)
    result = job(spark, corpus_dir)
    result.explain()
    assert result.columns == columns and not re.search(
        "Python|Pandas|Arrow", capsys.readouterr().out
    )
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_fingerprint_collisions_do_not_merge_distinct_texts(
    documents, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    distinct_texts = [
        "a.b.",
        "b.a.",
        "a.b",
        "a.a.",
        "a.",
        "A.",
        "a. ",
        "é",
        "é",
        "\n",
        "\n\n",
        "",
        "😀" * 1500,
    ]
    rows = list(enumerate(distinct_texts * 2))
    result = find_exact_copies(
        documents(rows),
        pieces_per_chunk=1,
        fingerprint=lambda chunk: F.length(chunk) % 2,
    )
    expected = [
        (doc_id, doc_id % len(distinct_texts) + len(distinct_texts), 2)
        for doc_id, _ in rows
    ]
    assert_rows_equal(result.select("doc_id", "keep_id", "group_size"), expected)


def test_long_texts_are_compared_in_full_using_content_defined_chunks(documents):
    text = prose(0, 100_000)
    rows = enumerate([text, text, text + "x", "A new start. " + text, "x" * 500_000])
    result = to_pandas(find_exact_copies(documents(rows)), "doc_id")
    assert list(result.keep_id) == [1, 1, 2, 3, 4]
    assert result.n_chunks[0] > 500 and result.n_chunks[3] - result.n_chunks[0] in (
        0,
        1,
    )


def test_exact_dedup_handles_nulls_and_duplicate_rows(documents):
    rows = [(1, None), (2, ""), (None, "a"), (5, "A"), (5, "A"), (5, "b"), (None, "c")]
    expected = [
        *[(1, 2, 2, False, ""), (2, 2, 2, True, "")],
        *[(None, 5, 3, False, "a"), (5, 5, 3, True, "a"), (5, 5, 3, False, "a")],
        *[(5, 5, 1, True, "b"), (None, None, 1, True, "c")],
    ]
    assert_rows_equal(
        find_exact_copies(documents(rows), normalise=F.lower).drop("n_chunks"),
        [(*row, hashlib.sha256(text.encode()).hexdigest()) for *row, text in expected],
    )


def test_removes_repeated_windows_and_merges_line_ranges(documents):
    cases = {
        1: ("a\nb\nc\nd\ne", "a\nb\nc\nd\ne", []),
        2: ("x\na\nb\nc\nd\ny\nc\nd\ne", "x\ny", [(1, 4), (6, 8)]),
        3: ("a\nb\nz\nd\ne", "a\nb\nz\nd\ne", []),
        4: ("\n a\r\n\nb\t\nc\n\nq", "\n\nq", [(1, 4)]),
        5: ("k\nl\nm\nk\nl\nm", "k\nl\nm", [(3, 5)]),
        6: ("b\nc\nd", "", [(0, 2)]),
        7: ("a\nb", "a\nb", []),
        8: ("\n\n\n\n\n\n", "\n\n\n\n\n\n", []),
        9: ("", "", []),
        10: (None, None, []),
    }
    cleaned = remove_repeated_lines(
        documents([(doc_id, case[0]) for doc_id, case in cases.items()])
    ).collect()
    assert {
        row.doc_id: (cases[row.doc_id][0], row.text, row.removed) for row in cleaned
    } == cases
    assert all(
        row.n_removed == sum(last - first + 1 for first, last in row.removed)
        for row in cleaned
    )


def test_line_dedup_handles_skew_long_texts_and_null_or_duplicate_ids(documents):
    footer = "all\nrights\nreserved"
    long_text = "\n".join(map(str, range(30_000)))
    rows = [(None, footer), (0, long_text), (0, long_text), (1, f"{long_text}\nend")]
    rows += [(doc_id, f"page {doc_id}\n{footer}") for doc_id in range(2, 200)]
    expected = [
        *rows[:3],
        (1, "end"),
        *[(doc_id, f"page {doc_id}") for doc_id in range(2, 200)],
    ]
    assert_rows_equal(
        remove_repeated_lines(documents(rows)).select("doc_id", "text"), expected
    )


@pytest.mark.parametrize("operator", [find_exact_copies, remove_repeated_lines])
def test_empty_input(documents, operator):
    assert operator(documents([])).isEmpty()


def test_exact_dedup_matches_python_reference(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in corpus.doc_id.groupby(corpus.text.fillna("")).agg(list).items()
        for doc_id in ids
    ]
    assert_rows_equal(exact_dedup.exact_copies(spark, corpus_dir), expected)


def test_line_dedup_matches_python_reference(spark, corpus_dir, corpus):
    seen, expected = set(), []
    for doc_id, text in zip(corpus.doc_id, corpus.text):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\r"))
        ]
        for line_numbers, window in (
            zip(*non_blank[start : start + 3]) for start in range(len(non_blank) - 2)
        ):
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        remaining = "\n".join(line for i, line in enumerate(lines) if i not in removed)
        expected.append((doc_id, remaining, len(lines), len(removed)))
    assert_rows_equal(exact_dedup.repeated_lines(spark, corpus_dir), expected)
