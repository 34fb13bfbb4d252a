"""Parallel ingestion of Stata ``.dta`` files with varying schemas into a single target schema."""

from __future__ import annotations

import io
import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tablewright.functions.names import column
from tablewright.runtime import repartition_if_small
from tablewright.sources.workspace import checkpoint

_REASON_COL = "_reason"


@dataclass(frozen=True)
class StataReadResult:
    """Decoded ``observations`` (file id, 1-based ``obs_no``, schema columns) and ``unreadable`` files (id, reason)."""

    observations: DataFrame
    unreadable: DataFrame


def read_stata_files(
    files: DataFrame,
    id_col: str,
    bytes_col: str,
    schema: str,
    variables: Mapping[str, str] | None = None,
) -> StataReadResult:
    """Decode a DataFrame with one complete Stata file per row. Each file is decoded once, in the task that scans it.

    Each column of ``schema`` is read from the Stata variable of the same name, unless ``variables``
    maps it to another. Absent variables and missing-value codes become null, and extra variables are
    ignored. Truncated or non-Stata files are reported as unreadable and produce no observations.
    """
    target_schema = StructType.fromDDL(schema)
    column_mapping = {
        name: (variables or {}).get(name, name) for name in target_schema.names
    }
    decoded_schema = StructType(
        [
            StructField(id_col, files.schema[id_col].dataType),
            StructField("obs_no", IntegerType()),
            StructField(_REASON_COL, StringType()),
            *[
                StructField(
                    f.name, f.dataType if f.dataType == StringType() else DoubleType()
                )
                for f in target_schema
            ],
        ]
    )
    arrow_schema = to_arrow_schema(decoded_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch.column(0), batch.column(1)):
                yield _decode_file(
                    file_id, content.as_py(), column_mapping, arrow_schema
                )

    decoded = checkpoint(
        repartition_if_small(
            files.select(column(id_col), column(bytes_col))
        ).mapInArrow(decode_batches, decoded_schema)
    )
    typed_cols = [
        column(field.name).try_cast(field.dataType).alias(field.name)
        for field in target_schema
    ]
    return StataReadResult(
        observations=decoded.where(F.isnull(_REASON_COL)).select(
            column(id_col), "obs_no", *typed_cols
        ),
        unreadable=decoded.where(F.isnotnull(_REASON_COL)).select(
            column(id_col), F.col(_REASON_COL).alias("reason")
        ),
    )


def read_stata_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    variables: Mapping[str, str] | None = None,
) -> StataReadResult:
    """Recursively read a folder's ``.dta`` files, using ``path`` as the file id column. Each must be under 2 GB."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.[dD][tT][aA]"
    )
    return read_stata_files(reader.load(path), "path", "content", schema, variables)


def _decode_file(
    file_id: pa.Scalar,
    content: bytes,
    column_mapping: dict[str, str],
    arrow_schema: pa.Schema,
) -> pa.RecordBatch:
    try:
        with warnings.catch_warnings(action="ignore"):
            pdf = pd.read_stata(
                io.BytesIO(content), convert_dates=False, convert_categoricals=False
            )
    except Exception as error:
        # The reader can raise almost any exception type on corrupt input.
        reason = f"{type(error).__name__}: {error}"
        return pa.RecordBatch.from_pylist(
            [{arrow_schema.names[0]: file_id.as_py(), _REASON_COL: reason}],
            arrow_schema,
        )

    n_rows = len(pdf)
    arrays = [
        pa.repeat(file_id, n_rows),
        np.arange(1, n_rows + 1, dtype=np.int32),
        pa.nulls(n_rows, pa.string()),
    ]
    for name, variable in column_mapping.items():
        arrow_type = arrow_schema.field(name).type
        if variable not in pdf:
            arrays.append(pa.nulls(n_rows, arrow_type))
            continue
        values = pdf[variable].to_numpy()
        if arrow_type != pa.string() and values.dtype == object:
            values = pd.to_numeric(values, errors="coerce")
        arrays.append(pa.array(values, from_pandas=True).cast(arrow_type))
    return pa.record_batch(arrays, schema=arrow_schema)
