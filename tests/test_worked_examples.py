"""Tests that run plans on small synthetic tables and check hand-calculated results."""

from datetime import date, datetime

import pytest

from tablewright.plans import combining, counting, ensembles
from tests.support import assert_rows_equal


@pytest.fixture
def store(table, tmp_path):
    """Return a helper that writes a Parquet table to the data directory and returns that directory."""

    def write_table(name, schema, *rows):
        table(schema, *rows).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_table


def test_ensemble_voting_and_blending_handle_ties_and_missing_models(spark, store):
    # Weights come from median CV scores: 0.25 each for x and y, and 0.5 for z. Model w has no score, so no weight.
    tuning_log = [
        ("x", 0.25),
        ("y", 0.125),
        ("y", 0.375),
        ("z", 0.5),
        ("z", 0.1),
        ("z", 0.9),
        ("w", None),
    ]
    store("model_rounds", "model string, cv_score double", *tuning_log)
    data_dir = store(
        "model_scores",
        "case_id long, model string, probability array<double>, margin array<double>",
        (1, "x", [0, 0, 1, 0], [3, 0, 0, 0]),
        (1, "y", [0, 0, 0.6, 0.4], None),
        (1, "z", [0, 0.5, 0, 0.5], [0, 3, 0, -3]),
        (2, "x", [0.1, 0.2, 0.3, 0.4], None),
        (2, "z", [1, 0], [1, None, 0, 0]),
        (2, "w", [1, 0, 0, 0], [9, 9, 9, 9]),
        (3, "w", [1, 0, 0, 0], None),
    )
    assert_rows_equal(
        ensembles.ensemble_vote(spark, data_dir), [(1, 3, "b", 0.5), (2, 1, "d", 1.0)]
    )
    expected_probabilities = [(1, 3, 0.0, 0.25, 0.4, 0.35), (2, 1, 0.1, 0.2, 0.3, 0.4)]
    assert_rows_equal(
        ensembles.ensemble_probability(spark, data_dir), expected_probabilities
    )
    expected_margins = [
        (1, "a", 2, 1.0),
        (1, "b", 2, 2.0),
        (1, "c", 2, 0.0),
        (1, "d", 2, -2.0),
    ]
    assert_rows_equal(ensembles.ensemble_margin(spark, data_dir), expected_margins)


def test_batches_are_unioned_by_name_and_keep_duplicates(spark, store):
    store("listings", "row_id long, price double, visits long", (1, 2.5, 7))
    data_dir = store(
        "new_listings",
        "energy_class string, price double, row_id long",
        ("A", None, 1),
        ("A", None, 1),
    )
    union_df = combining.union_batches(spark, data_dir)
    assert union_df.columns == ["batch", "row_id", "price", "visits", "energy_class"]
    assert_rows_equal(
        union_df,
        [("listings", 1, 2.5, 7, None), *[("new_listings", 1, None, None, "A")] * 2],
    )


def test_row_with_only_a_join_key_counts_as_matched(spark, store):
    store(
        "documents",
        "doc_id long, lang string, n_chars long",
        (1, "en", 5),
        (2, None, None),
    )
    data_dir = store(
        "labels", "doc_id long, quality int, toxic int", (2, None, None), (3, 1, 0)
    )
    expected = [
        (1, "en", 5, None, None, "left"),
        (2, None, None, None, None, "both"),
        (3, None, None, 1, 0, "right"),
    ]
    assert_rows_equal(combining.attach_columns(spark, data_dir), expected)


def test_mentions_match_literally_and_count_once_per_post(spark, store):
    day1_ts = datetime(2018, 9, 1, 23, 59)
    day2_ts = datetime(2018, 9, 2)
    posts = [
        (day1_ts, "a.b", "@bo @bo"),
        (day1_ts, "a.b", "@axb @Bo"),
        (day2_ts, "bo", "@a.b @bob"),
        (None, "bo", "@bo"),
    ]
    data_dir = store(
        "post_archive",
        "posted_at timestamp_ntz, username string, tweet string",
        *posts,
        (day1_ts, "c", None),
    )
    expected = [("a.b", 1, 0), ("bo", 1, 1), ("a.b", 2, 1), ("bo", 2, 1)]
    mentions_df = counting.frequent_name_mentions(spark, data_dir)
    assert_rows_equal(
        mentions_df,
        [(name, date(2018, 9, day), count) for name, day, count in expected],
    )


def test_offers_join_all_listings_by_ref_code_and_keep_unmatched_sellers(spark, store):
    store(
        "sheet_rows",
        "line_no long, c0 string, c1 string, c2 string, c3 string, c4 string",
        (1, "Ref", "Date", "Offer (k)", "Agent", "Remarks"),
        (2, "A", None, " 1e2 ", "Kim", None),
        (3, "A", None, " 1e2 ", "Kim", None),
        (4, "A", None, "n/a", "Kim", None),
        (5, "a", None, "7", "Kim", None),
        (6, None, None, "8", "Kim", None),
        (7, "B", None, "-.5", None, "low"),
    )
    listings = [
        (10, "A", 1, 99.0, "Ash"),
        (11, "A", 5, None, None),
        (12, "B", None, 1.0, "Elm"),
        (13, None, 1, 2.0, ""),
    ]
    store(
        "listings",
        "row_id long, ref_code string, seller_id long, price double, city string",
        *listings,
    )
    data_dir = store(
        "sellers",
        "seller_id long, seller_name string, city string",
        (1, "Ann", "Oak"),
        (2, "Bo", "Yew"),
    )
    assert_rows_equal(
        combining.sheet_offer_merge(spark, data_dir),
        [
            (2, 10, "A", "Kim", 100.0, 99.0, 1, "Ann", "Oak", "Ash"),
            (2, 11, "A", "Kim", 100.0, None, 5, None, None, None),
            (7, 12, "B", None, -0.5, 1.0, None, None, None, "Elm"),
        ],
    )
