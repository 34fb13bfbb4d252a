"""Deterministic train/test splits and cross-validation folds with exact sizes.

Each row has a key, and the cutoff keys are found from histogram counts. Splitting is then a per-row
comparison, so the table is never sorted or shuffled, regardless of class size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.draws import md5_digest, md5_key, random_key
from tablewright.functions.names import ColumnOrName, as_name_list, column, columns
from tablewright.functions.numeric import pairwise_sum, prevent_inlining
from tablewright.operators.joins import attach_group_values
from tablewright.operators.ranking import GroupKey, order_statistics
from tablewright.runtime import collect_tuples

IS_TEST = "is_test"


def allocate_test_counts(
    sizes: dict[GroupKey, int], test_share: float
) -> dict[GroupKey, int]:
    """Allocate ``ceil(test_share * n)`` test rows to groups by largest remainder, breaking ties by lowest group key."""
    total = sum(sizes.values())
    n_test = math.ceil(Fraction(str(test_share)) * total)
    quotas = {group: n_test * size // total for group, size in sizes.items()}

    def get_priority(group: GroupKey) -> tuple:
        return -(n_test * sizes[group] % total), [
            (value is None, value) for value in group
        ]

    for group in sorted(sizes, key=get_priority)[: n_test - sum(quotas.values())]:
        quotas[group] += 1
    return quotas


def mark_test_rows(
    df: DataFrame,
    id_cols: str | Sequence[str],
    test_share: float = 0.3,
    seed: int = 0,
    stratify: str | Sequence[str] = (),
    portable: bool = False,
    quota_col: str | None = None,
) -> DataFrame:
    """Add an ``is_test`` flag that is true for exactly ``ceil(test_share * n)`` rows, randomly sampled by unique id.

    ``stratify`` names the columns whose group proportions are preserved. ``quota_col`` adds a column with each
    group's test row count. With ``portable``, the test rows are those with the lowest MD5 hash of '<seed>:<id>',
    so other tools can reproduce the split.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    ids = as_name_list(id_cols)
    by = as_name_list(stratify)
    key = (md5_key if portable else random_key)(seed, *ids)
    digest = md5_digest(seed, *ids)

    def get_cutoff_ranks(sizes: dict[GroupKey, int]) -> dict[GroupKey, list[int]]:
        return {
            group: [quota - 1]
            for group, quota in allocate_test_counts(sizes, test_share).items()
            if quota
        }

    stats = order_statistics(df, key, get_cutoff_ranks, by)

    def find_cutoff(group: GroupKey, quota: int) -> tuple[int | None, str | None]:
        if not quota:
            return None, None
        run = stats.runs[group, quota - 1]
        if run.below + run.count == quota:
            return run.low, None
        # Several ids collide on the cutoff key, so break the tie with their full digests.
        tied_df = df.filter(key == run.low).select(*columns(by), digest)
        rows = collect_tuples(tied_df, "rows with one id")
        return (
            run.low,
            sorted(row[-1] for row in rows if row[:-1] == group)[quota - run.below - 1],
        )

    cutoffs = {
        group: (quota, *find_cutoff(group, quota))
        for group, quota in allocate_test_counts(stats.sizes, test_share).items()
    }
    keyed_df = attach_group_values(
        df.withColumn("_key", prevent_inlining(key)),
        by,
        cutoffs,
        "_quota long, _last long, _digest string",
    )
    included_at_cutoff = (F.col("_key") == F.col("_last")) & (
        F.isnull("_digest") | (digest <= F.col("_digest"))
    )
    is_test = F.coalesce(
        (F.col("_key") < F.col("_last")) | included_at_cutoff, F.lit(False)
    )
    quota = [F.col("_quota").alias(quota_col)] if quota_col else []
    return keyed_df.select(*columns(df.columns), *quota, is_test.alias(IS_TEST))


def split_by_test_flag(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split on ``is_test`` into training and test DataFrames, dropping the flag column."""
    return df.filter(~F.col(IS_TEST)).drop(IS_TEST), df.filter(F.col(IS_TEST)).drop(
        IS_TEST
    )


def assign_folds(
    df: DataFrame, key: ColumnOrName, folds: int, stratum: ColumnOrName
) -> tuple[DataFrame, int]:
    """Split each stratum into folds, ordered by a unique integer key. Return the rows with a 0-based ``fold``
    column, and the total row count.

    Strata are numbered from 0, like class indexes. A stratum's fold sizes differ by at most one, larger folds first.
    Use the id as the key for contiguous folds, or a ``random_key`` of the id for randomised folds.
    """

    def get_cutoff_ranks(size: int) -> list[int]:
        base_size, remainder = divmod(size, folds)
        return [fold * base_size + min(fold, remainder) - 1 for fold in range(1, folds)]

    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")
    keyed_df = df.withColumns({"_key": column(key), "_stratum": column(stratum)})
    stats = order_statistics(
        keyed_df,
        "_key",
        lambda sizes: {g: get_cutoff_ranks(n) for g, n in sizes.items()},
        ["_stratum"],
    )
    cutoffs = [[0] * (folds - 1)] * (max(stats.sizes, default=(0,))[0] + 1)
    for group, size in stats.sizes.items():
        cutoffs[group[0]] = [
            stats.value(group, rank) for rank in get_cutoff_ranks(size)
        ]
    exceeds_cutoff = [
        (F.col("_key") > F.get(F.lit(list(fold_cutoffs)), "_stratum")).cast("int")
        for fold_cutoffs in zip(*cutoffs)
    ]
    return keyed_df.withColumn("fold", pairwise_sum(exceeds_cutoff)).drop(
        "_key", "_stratum"
    ), sum(stats.sizes.values())
