"""Helpers for reading test tables without Spark and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tablewright.runtime import create_local_dataframe


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def load(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def load_finite_answers(data_dir, *columns):
    responses = load(data_dir, "wage_survey").sort_values("person_id")
    return responses[np.isfinite(responses[list(columns)].astype(float)).all(axis=1)]


def usable_vectors(data_dir):
    """Return the IDs, features and labels (NaN if missing) of valid feature vectors, sorted by ID."""
    pdf = load(data_dir, "feature_vectors").sort_values("vec_id")
    pdf = pdf[
        [
            v is not None and len(v) == 6 and bool(np.isfinite(v).all())
            for v in pdf.features
        ]
    ]
    return (
        pdf.vec_id.to_numpy(),
        np.vstack(pdf.features.tolist()),
        pdf.label.to_numpy(float),
    )


def load_labelled_vectors(data_dir):
    ids, features, labels = usable_vectors(data_dir)
    has_label = ~np.isnan(labels)
    return ids[has_label], features[has_label], labels[has_label]


def to_pandas(df, *keys) -> pd.DataFrame:
    """Collect a DataFrame to pandas, sorted by ``keys``, which must uniquely identify each row."""
    pdf = df.toArrow().to_pandas()
    assert not pdf.duplicated(list(keys)).any()
    return pdf.sort_values(list(keys), ignore_index=True)


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        math.inf if math.isnan(value) else round(value, 7)
        for value in row
        if isinstance(value, float)
    ]


def assert_rows_equal(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, ignoring order and floating-point rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (df.collect(), expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, rel=1e-9, abs=1e-10, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def assert_close(actual, expected, tolerance=1e-8):
    np.testing.assert_allclose(
        np.asarray(actual, float), expected, rtol=tolerance, atol=tolerance
    )


def make_labelled_df(spark, features, labels=None):
    """Build a classifier input DataFrame, using row indices as IDs."""
    labels = (
        [None] * len(features) if labels is None else [int(label) for label in labels]
    )
    rows = zip(range(len(features)), np.asarray(features, float).tolist(), labels)
    return create_local_dataframe(
        spark, rows, "id long, features array<double>, label int"
    )


def resampled_arrays(resamples_df, *columns):
    """Return the given columns as arrays for each replicate in order, repeating each row ``copies`` times."""
    pdf = resamples_df.select("replicate", "copies", *columns).toArrow().to_pandas()
    return [
        [group[column].to_numpy(float).repeat(group.copies) for column in columns]
        for _, group in pdf.groupby("replicate")
    ]
