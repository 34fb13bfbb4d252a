"""Null-safe joins that handle data skew by salting hot keys across tasks."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablewright.functions.names import as_name_list, column, columns, quote
from tablewright.operators.cleaning import value_or_null
from tablewright.runtime import (
    get_broadcast_threshold,
    run_concurrently,
    estimated_bytes,
    create_local_dataframe,
    target_task_count,
)
from tablewright.sources.workspace import checkpoint

INDEX = "index"
JOIN_TYPES = ("inner", "left", "right", "outer")
KEY_SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_SAMPLE_ROWS = 20
BLOOM_BITS_PER_KEY = 4


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Find keys that would fill more than half a shuffle partition, with their salt bucket counts in ``ways``.

    Key frequencies are estimated from a sample. The threshold limits the number of hot keys to twice
    the partition count. Returns None if there are no hot keys.
    """
    max_hot_keys = 2 * target_task_count(df.sparkSession)
    aliases = [f"_hot{i}" for i in range(len(keys))]
    sample_df = (
        df.select(columns(keys)).toDF(*aliases).sample(KEY_SAMPLE_FRACTION, seed=0)
    )
    counts_df = sample_df.groupingSets([aliases, []], *aliases).agg(
        F.count("*").alias("rows"), F.grouping_id().alias("total")
    )
    top_counts = (
        counts_df.orderBy(F.desc("total"), F.desc("rows"))
        .limit(max_hot_keys + 1)
        .toArrow()
    )
    total, *key_counts = top_counts["rows"].to_pylist() or [0]
    bucket_counts = [
        math.ceil(n * max_hot_keys / total)
        for n in key_counts
        if n > max(total / max_hot_keys, MIN_HOT_KEY_SAMPLE_ROWS)
    ]
    if not bucket_counts:
        return None
    hot_key_table = (
        top_counts.slice(1, len(bucket_counts))
        .select(aliases)
        .append_column("ways", pa.array(bucket_counts, pa.int32()))
    )
    return df.sparkSession.createDataFrame(
        hot_key_table, sample_df.withColumn("ways", F.lit(1)).schema
    )


def _add_salt_bucket_count(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame, output_col: str
) -> DataFrame:
    join_conditions = [
        column(key).eqNullSafe(F.col(hot_key))
        for key, hot_key in zip(keys, hot_keys_df.columns)
    ]
    joined_df = df.join(
        F.broadcast(hot_keys_df.withColumnRenamed("ways", output_col)),
        join_conditions,
        "left",
    )
    return joined_df.select(
        *columns(df.columns), F.coalesce(output_col, F.lit(1)).alias(output_col)
    )


def _will_broadcast(left: DataFrame, right: DataFrame, how: str) -> bool:
    """Return whether Spark will run this join without shuffling a large side by key."""
    threshold = get_broadcast_threshold(left.sparkSession)
    left_is_small = estimated_bytes(left) <= threshold
    right_is_small = estimated_bytes(right) <= threshold
    return {
        "inner": left_is_small or right_is_small,
        "left": right_is_small,
        "right": left_is_small,
        "outer": left_is_small and right_is_small,
    }[how]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "inner",
    unique: tuple[bool, bool] = (False, False),
) -> DataFrame:
    """Run a null-safe equi-join, salting hot keys across tasks. The inputs must not share column names.

    Rows with a hot key on one side are distributed across salt buckets, and matching rows on the other
    side are replicated to each bucket. Unlike adaptive query execution, this also handles full outer joins.
    Hot key detection affects only performance, never the result. A side marked ``unique`` is not sampled.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    join_conditions = [
        column(a).eqNullSafe(column(b))
        for a, b in zip(left_keys, right_keys, strict=True)
    ]
    if _will_broadcast(left, right, how):
        return left.join(right, join_conditions, how)

    sides = [left, right]
    keys = [left_keys, right_keys]
    non_unique_sides = [side for side in (0, 1) if not unique[side]]
    hot_key_dfs = run_concurrently(
        left.sparkSession,
        *[partial(hot_keys, sides[side], keys[side]) for side in non_unique_sides],
    )
    row_filter = F.lit(True)
    for skewed, hot_keys_df in zip(non_unique_sides, hot_key_dfs):
        if hot_keys_df is None:
            continue
        replicated = 1 - skewed
        salt_col = f"_salt{skewed}"
        replica_col = f"_copy{skewed}"
        buckets_col = f"_ways{skewed}"
        salt = F.pmod(row_salt(sides[skewed]), buckets_col)
        sides[skewed] = (
            _add_salt_bucket_count(
                sides[skewed], keys[skewed], hot_keys_df, buckets_col
            )
            .withColumn(salt_col, salt)
            .drop(buckets_col)
        )
        replica_ids = F.explode(F.sequence(F.lit(0), F.col(buckets_col) - 1))
        sides[replicated] = _add_salt_bucket_count(
            sides[replicated], keys[replicated], hot_keys_df, buckets_col
        ).withColumn(replica_col, replica_ids)
        join_conditions.append(F.col(salt_col) == F.col(replica_col))
        # A replicated row always matches in some salt bucket, so outer joins must not emit its unmatched replicas.
        row_filter &= F.col(salt_col).isNotNull() | (F.col(buckets_col) == 1)
    return (
        sides[0]
        .join(sides[1], join_conditions, how)
        .filter(row_filter)
        .select(columns(left.columns + right.columns))
    )


def row_salt(df: DataFrame) -> Column:
    """Hash each row with its partition ID to spread duplicates. Unlike ``rand()``, this is stable on task retry."""
    hashable_cols = columns(
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return F.hash(F.spark_partition_id(), *hashable_cols)


def _bloom_word_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return the index of the key's 64-bit word in a blocked Bloom filter, and its bit mask within that word."""
    key_hash = F.xxhash64(key)
    mask = F.lit(0).cast("long")
    for i in range(BLOOM_BITS_PER_KEY):
        bit_position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    return F.shiftrightunsigned(key_hash, 6 * BLOOM_BITS_PER_KEY) % n_words, mask


def bloom_filter_by_keys(
    df: DataFrame, key: str, keys_df: DataFrame, n_words: int
) -> DataFrame:
    """Keep rows whose ``key`` may be in ``keys_df``, using a broadcast Bloom filter of ``n_words`` words.

    The key must have the same type in both DataFrames. There are no false negatives, and the false
    positive rate is about 3% at eight keys per word.
    """
    word_index, mask = _bloom_word_and_mask(column(key), n_words)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == bloom_df["_word"]) & (
        bloom_df["_bits"].bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def semi_join_by_key(
    df: DataFrame, key: str, keys_df: DataFrame, max_broadcast_rows: int = 1 << 21
) -> DataFrame:
    """Return the rows whose ``key`` (an ID or digest) occurs in ``keys_df``. Null keys never match.

    Intended for rows that are expensive to shuffle. Up to ``max_broadcast_rows`` distinct keys are broadcast,
    so ``df`` is not shuffled. Above that, a broadcast Bloom filter of that many words prunes rows before the shuffle.
    """
    keys_df = checkpoint(
        keys_df.select(column(key).cast(df.schema[key].dataType)).distinct()
    )
    strategy = "broadcast"
    if keys_df.count() > max_broadcast_rows:
        df = bloom_filter_by_keys(df, key, keys_df, max_broadcast_rows)
        strategy = "shuffle_hash"
    lookup_df = keys_df.toDF("_wanted").hint(strategy)
    return df.join(lookup_df, column(key) == lookup_df["_wanted"], "left_semi")


def set_index(df: DataFrame, names: str | Sequence[str]) -> DataFrame:
    """Mark the columns that uniquely identify a row as the index, which :func:`merge` uses as its default join key."""
    positions = {
        name: position for position, name in enumerate(as_name_list(names), start=1)
    }
    if missing_cols := positions.keys() - set(df.columns):
        raise ValueError(f"The table has no column {sorted(missing_cols)}")
    return df.select(
        [
            (
                column(f.name).alias(
                    f.name, metadata=f.metadata | {INDEX: positions.get(f.name, 0)}
                )
                if f.name in positions or INDEX in f.metadata
                else quote(f.name)
            )
            for f in df.schema
        ]
    )


def get_index_columns(df: DataFrame) -> list[str]:
    """Return the index columns declared by :func:`set_index`, in order."""
    positions = {
        field.name: field.metadata[INDEX]
        for field in df.schema
        if field.metadata.get(INDEX)
    }
    if not positions:
        raise ValueError(
            "Name a key column, or declare the table's index with set_index"
        )
    return sorted(positions, key=positions.get)


def _merge_indicator(in_left: Column, in_right: Column) -> Column:
    return F.when(in_left & in_right, "both").when(in_left, "left").otherwise("right")


def merge(
    left: DataFrame,
    right: DataFrame,
    left_on: str | Sequence[str] | None = None,
    right_on: str | Sequence[str] | None = None,
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
    indicator: str | None = None,
) -> DataFrame:
    """Join on the given key columns, defaulting to each side's index. Null and NaN keys match each other.

    Join keys with the same name on both sides are coalesced into one column. Other overlapping column
    names get ``suffixes``. ``indicator`` names an extra column holding 'both', 'left' or 'right'.
    """
    left_keys = get_index_columns(left) if left_on is None else as_name_list(left_on)
    right_keys = (
        get_index_columns(right) if right_on is None else as_name_list(right_on)
    )
    if len(left_keys) != len(right_keys):
        raise ValueError(f"Cannot merge the keys {left_keys} with {right_keys}")
    shared_keys = {a for a, b in zip(left_keys, right_keys) if a == b}
    overlapping_cols = {name.lower() for name in left.columns} & {
        name.lower() for name in right.columns
    }

    def prepare_side(
        df: DataFrame, keys: list[str], side: str
    ) -> tuple[DataFrame, list[str]]:
        key_exprs = {
            f"{side}key{i}": value_or_null(df, key) for i, key in enumerate(keys)
        }
        prefixed_cols = [column(name).alias(f"{side}_{name}") for name in df.columns]
        key_cols = [expr.alias(name) for name, expr in key_exprs.items()]
        return df.select(
            *prefixed_cols, *key_cols, F.lit(True).alias(f"{side}found")
        ), list(key_exprs)

    def build_output_column(name: str, side: str, suffix: str) -> Column:
        if name in shared_keys:
            return F.coalesce(column(f"l_{name}"), column(f"r_{name}")).alias(name)
        return column(f"{side}_{name}").alias(
            name + suffix if name.lower() in overlapping_cols else name
        )

    (l_df, l_keys), (r_df, r_keys) = prepare_side(left, left_keys, "l"), prepare_side(
        right, right_keys, "r"
    )
    output_cols = [build_output_column(name, "l", suffixes[0]) for name in left.columns]
    output_cols += [
        build_output_column(name, "r", suffixes[1])
        for name in right.columns
        if name not in shared_keys
    ]
    if indicator:
        output_cols.append(
            _merge_indicator(F.col("lfound"), F.col("rfound")).alias(indicator)
        )
    return salted_join(
        l_df, r_df, l_keys, r_keys, how, (left_on is None, right_on is None)
    ).select(output_cols)


def attach_columns(
    left: DataFrame,
    right: DataFrame,
    index: str | Sequence[str],
    how: str = "outer",
    indicator: str | None = None,
) -> DataFrame:
    """Join two DataFrames on a row index. The index must be unique on each side, so no salting is needed."""
    keys = as_name_list(index)
    joined_df = left.withColumn("_left", F.lit(True)).join(
        right.withColumn("_right", F.lit(True)), keys, how
    )
    if indicator:
        joined_df = joined_df.withColumn(
            indicator, _merge_indicator(F.col("_left"), F.col("_right"))
        )
    return joined_df.drop("_left", "_right")


def attach_group_values(
    df: DataFrame, by: Sequence[str], values: Mapping[tuple, Sequence], schema: str
) -> DataFrame:
    """Broadcast-join a small mapping of per-group values as the columns of ``schema``, dropping unmatched groups."""
    value_fields = StructType.fromDDL(schema).fields
    if not by:
        constants = values.get((), [None] * len(value_fields))
        return df.withColumns(
            {
                f.name: F.lit(value).cast(f.dataType)
                for f, value in zip(value_fields, constants)
            }
        )
    key_fields = [
        StructField(f"_group{i}", df.schema[name].dataType) for i, name in enumerate(by)
    ]
    lookup_df = create_local_dataframe(
        df.sparkSession,
        [(*group, *row) for group, row in values.items()],
        StructType(key_fields + value_fields),
    )
    join_conditions = [
        column(name).eqNullSafe(F.col(key.name)) for name, key in zip(by, key_fields)
    ]
    return df.join(F.broadcast(lookup_df), join_conditions).drop(
        *[key.name for key in key_fields]
    )


def union_batches(
    batches: Mapping[str, DataFrame], name_col: str | None = "batch"
) -> DataFrame:
    """Union batches by column name, filling missing columns with null and storing the batch name in ``name_col``."""
    batch_dfs = [
        df.select(F.lit(name).alias(name_col), "*") if name_col else df
        for name, df in batches.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batch_dfs
    )
