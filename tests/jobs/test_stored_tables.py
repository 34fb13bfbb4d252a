"""Test that the tables written by jobs are consistent with their returned results."""

from tablewright.plans import cleaning, features, inputs_sql, streams
from tests.support import assert_rows_equal, load, run_sql


def test_one_hot_writes_one_indicator_per_category(spark, data_dir, tmp_path):
    result = (
        features.one_hot(spark, data_dir, str(tmp_path))
        .dropna(subset="dummy")
        .select("row_id", "dummy")
    )
    stored_rows = [
        row.asDict() for row in spark.read.parquet(f"{tmp_path}/indicators").collect()
    ]
    cells = [
        (row["row_id"], name, flag)
        for row in stored_rows
        for name, flag in row.items()
        if name != "row_id"
    ]
    assert {flag for *_, flag in cells} == {0, 1}
    assert [(len(stored_rows),)] == run_sql(data_dir, "SELECT count(*) FROM listings")[
        1
    ]
    assert_rows_equal(result, [cell[:2] for cell in cells if cell[2]])


def test_cardinality_screen_writes_retained_columns(spark, data_dir, tmp_path):
    report_rows = cleaning.cardinality_screen(spark, data_dir, str(tmp_path)).collect()
    retained_cols = ["row_id", *(row.column_name for row in report_rows if row.kept)]
    stored_df = spark.read.parquet(f"{tmp_path}/categories")
    assert stored_df.columns == retained_cols
    assert_rows_equal(
        stored_df,
        run_sql(data_dir, f"SELECT {', '.join(retained_cols)} FROM listings")[1],
    )


def test_drop_null_columns_writes_one_table_per_threshold(spark, data_dir, tmp_path):
    report_rows = cleaning.drop_null_columns(spark, data_dir, str(tmp_path)).collect()
    non_null_count_sql = " + ".join(
        f"({name} IS NOT NULL)::INT" for name in inputs_sql.LISTING_COLUMNS
    )
    for min_non_null in (1, cleaning.MIN_NON_NULL):
        retained_cols = [
            "row_id",
            *(
                row.column_name
                for row in report_rows
                if row.kept and row.min_filled == min_non_null
            ),
        ]
        retained_ids_sql = f"SELECT row_id FROM {inputs_sql.nan_to_null_sql('listings')} WHERE {non_null_count_sql} >= {min_non_null}"
        stored_df = spark.read.parquet(f"{tmp_path}/min_filled_{min_non_null}")
        assert stored_df.columns == retained_cols
        _, expected = run_sql(
            data_dir,
            f"SELECT {', '.join(retained_cols)} FROM listings WHERE row_id IN ({retained_ids_sql})",
        )
        assert_rows_equal(stored_df, expected)


def test_coercion_report_writes_parsed_numbers(spark, data_dir, tmp_path):
    cleaning.coercion_report(spark, data_dir, str(tmp_path))
    expected_sql = f"SELECT row_id, {inputs_sql.number('rooms')}, {inputs_sql.number('size_text')} FROM listings"
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/parsed"), run_sql(data_dir, expected_sql)[1]
    )


def test_stream_keeps_first_delivery_and_drops_duplicates_within_seven_days(
    spark, data_dir
):
    stored_df = (
        streams.stream_drop_redeliveries(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("received_at")
    )
    first_seq_by_payload = load(data_dir, "post_feed").groupby("payload").seq.min()
    assert stored_df.groupby("payload").seq.min().equals(first_seq_by_payload)
    assert not (stored_df.groupby("payload").received_at.diff().dt.days < 7).any()
