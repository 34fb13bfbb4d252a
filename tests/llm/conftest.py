import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.runtime import create_local_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "size start salt digest bucket component score rejected lang_pred kept lines pieces chunk words seeds row "
    "row_key name block document label turns part n_tokens"
).split()


@pytest.fixture(scope="session")
def corpus_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .to_pandas()
        .sort_values("doc_id", ignore_index=True)
    )


@pytest.fixture
def cluttered(spark):
    """Return a factory for three-partition DataFrames with extra columns that collide with internal column names."""

    def build_dataframe(schema, rows):
        df = create_local_dataframe(spark, rows, schema)
        extra_cols = {
            name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns
        }
        return df.repartition(3).withColumns(extra_cols)

    return build_dataframe


@pytest.fixture
def documents(cluttered):
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` pairs."""
    return lambda rows: cluttered("doc_id long, text string", rows)
