"""Data cleaning and profiling jobs for the property listings."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.functions.names import columns
from tablewright.functions.numeric import pairwise_sum
from tablewright.operators import cleaning, profiling
from tablewright.operators.cleaner import LABEL, CleaningRules, TableCleaner
from tablewright.plans.inputs import build_listing_cleaner
from tablewright.runtime import run_concurrently, create_local_dataframe
from tablewright.sources import files
from tablewright.sources.tables import BatchCommitLog
from tablewright.sources.workspace import checkpoint, new_folder_path, unique_name

log = logging.getLogger(__name__)

MAX_CATEGORIES = 20
MIN_NON_NULL = 14
CLEAN_LISTING_TYPES = {
    "row_id": "long",
    "seller_id": "long",
    "price": "double",
    "price_change": "double",
    "qty": "long",
    "visits": "long",
    "grade": "string",
    "listed": "double",
    "updated": "double",
    "dummies": "string",
    "rooms": "double",
    "size_text": "double",
    "label": "long",
}


def _data_columns(listings: DataFrame) -> list[str]:
    return [name for name in listings.columns if name != "row_id"]


def to_fixed_schema(cleaned: DataFrame, rules: CleaningRules) -> DataFrame:
    """Project cleaned listings onto a data-independent schema, listing active one-hot columns in ``dummies``."""
    with_dummies = cleaned.withColumn("dummies", rules.one_hot.active_names())
    return with_dummies.select(
        [
            (
                name
                if name in with_dummies.columns
                else F.lit(None).cast(dtype).alias(name)
            )
            for name, dtype in CLEAN_LISTING_TYPES.items()
        ]
    )


def _log_null_percentages(
    non_null_counts: Mapping[str, int], id_col: str, always: Sequence[str]
) -> None:
    n_rows = non_null_counts[id_col]
    for name, count in non_null_counts.items():
        if count < n_rows or name in always:
            log.info("%s is %.2f%% null", name, 100 * (n_rows - count) / max(n_rows, 1))


def write_clean_table(
    df: DataFrame, cleaner: TableCleaner, folder: str
) -> tuple[CleaningRules, DataFrame]:
    """Clean a table once, write ``features`` and ``target`` under ``folder``, and log null percentages."""
    rules = cleaner.fit(df)
    cleaned = checkpoint(rules.transform(df))
    features, target = rules.split_target(cleaned)
    # An Observation would avoid the extra scan for the counts, but in Spark 4.1 it breaks MLlib models in the session.
    (_, non_null_counts), *_ = run_concurrently(
        df.sparkSession,
        lambda: cleaning.count_filled(cleaned, cleaned.columns),
        lambda: features.write.parquet(f"{folder}/features"),
        lambda: target.write.parquet(f"{folder}/target"),
    )
    _log_null_percentages(
        non_null_counts,
        rules.id_col,
        always=[*rules.numeric_text, *rules.embedded_numbers, LABEL],
    )
    return rules, cleaned


def clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the listings into a model-ready feature table and the target ``sold``, and write both."""
    folder = output_dir or new_folder_path(spark, "clean_table")
    rules, cleaned = write_clean_table(
        spark.read.parquet(f"{data_dir}/listings.parquet"),
        build_listing_cleaner(),
        folder,
    )
    return to_fixed_schema(cleaned, rules)


def clean_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Load the feature and target tables incrementally, using cleaning rules fitted once for all batches.

    The rules, the deduplicated rows and every committed batch are persisted in ``output_dir``. Rerunning with the
    same directory resumes an interrupted run and skips completed work.
    """
    folder = output_dir or new_folder_path(spark, "clean_batches")
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    if not CleaningRules.is_saved(spark, f"{folder}/rules"):
        build_listing_cleaner(normalize_levels=True, drop_first_level=False).fit(
            listings
        ).save(f"{folder}/rules")
    rules = CleaningRules.load(f"{folder}/rules")

    # Duplicates can span batches, so deduplicate the whole table first.
    deduplicated = rules.reduce_rows(listings)
    dedup_log = BatchCommitLog(spark, f"{folder}/deduplication")
    if not dedup_log.n_batches:
        quantiles = [step / n_batches for step in range(1, n_batches + 1)]
        upper_bounds = (
            listings.agg(F.percentile_approx("row_id", quantiles, 100)).first()[0] or []
        )
        batch_expr = pairwise_sum(
            [(F.col("row_id") > bound).cast("int") for bound in upper_bounds[:-1]]
        )
        staging_name = unique_name("survivors")
        deduplicated.withColumn("batch", batch_expr).write.partitionBy("batch").parquet(
            f"{folder}/{staging_name}"
        )
        dedup_log.append({}, {"name": staging_name, "n_batches": n_batches})
    reader = spark.read.schema(deduplicated.withColumn("batch", F.lit(0)).schema)
    deduplicated = reader.parquet(f"{folder}/{dedup_log.last_note['name']}")

    load_log = BatchCommitLog(spark, f"{folder}/load")
    paths = [f"{folder}/features", f"{folder}/target"]
    for batch_id in range(load_log.n_batches, dedup_log.last_note["n_batches"]):
        cleaned = rules.derive_features(deduplicated.filter(F.col("batch") == batch_id))
        load_log.append(dict(zip(paths, rules.split_target(cleaned))))
        log.info("Stored batch %d", batch_id + 1)

    def read_output(path: str, template_df: DataFrame) -> DataFrame:
        files.make_folder(spark, path)
        return spark.read.schema(template_df.schema).parquet(path)

    features, target = map(
        read_output, paths, rules.split_target(rules.derive_features(deduplicated))
    )
    counts = run_concurrently(
        spark,
        *[partial(cleaning.count_filled, df, df.columns) for df in (features, target)],
    )
    _log_null_percentages(
        {name: count for _, non_null in counts for name, count in non_null.items()},
        "row_id",
        always=[LABEL],
    )
    return to_fixed_schema(features.join(target, "row_id"), rules)


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the listings on all data columns, keeping the first occurrence."""
    return cleaning.drop_duplicates(
        spark.read.parquet(f"{data_dir}/listings.parquet"), "row_id"
    )


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that pass each missing-value rule, with their non-null column counts."""
    listings = spark.read.parquet(f"{data_dir}/listings.parquet").drop("blank")
    subset = _data_columns(listings)
    rules = {
        "all": ("all", None),
        "thresh": ("any", MIN_NON_NULL),
        "any": ("any", None),
    }
    passed_rules = [
        F.when(
            F.col("filled") >= cleaning.resolve_min_non_null(*rule, len(subset)), name
        )
        for name, rule in rules.items()
    ]
    non_null_counts = listings.select(
        "row_id", cleaning.count_non_null(listings, subset).alias("filled")
    )
    return non_null_counts.select(
        F.explode(F.array(*passed_rules)).alias("rule"), "*"
    ).dropna(subset="rule")


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the respondents with no missing test scores or log wage."""
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet")
    return cleaning.complete_cases(survey, ["person_id", "iq", "kww", "lwage"])


def drop_null_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop sparse rows, then sparse columns, at a lenient and a strict non-null threshold, and write both tables."""
    folder = output_dir or new_folder_path(spark, "drop_null_columns")
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    subset = _data_columns(listings)

    def filter_and_write(min_non_null: int) -> list[tuple]:
        filtered = cleaning.drop_sparse_rows(listings, subset, min_filled=min_non_null)
        selection = cleaning.drop_sparse_columns(
            filtered, subset, min_filled=min_non_null
        )
        selection.table.write.parquet(f"{folder}/min_filled_{min_non_null}")
        return [(min_non_null, *column_result) for column_result in selection.verdicts]

    lenient, strict = run_concurrently(
        spark, partial(filter_and_write, 1), partial(filter_and_write, MIN_NON_NULL)
    )
    return create_local_dataframe(
        spark,
        lenient + strict,
        "min_filled int, column_name string, filled long, kept boolean",
    )


def coercion_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Coerce rooms and size to numeric, write the result, and report each column's missing rate after parsing."""
    names = ["rooms", "size_text"]
    raw = spark.read.parquet(f"{data_dir}/listings.parquet").select("row_id", *names)
    folder = output_dir or new_folder_path(spark, "coercion_report")
    profiling.coerce_numeric(raw, names).write.parquet(f"{folder}/parsed")
    return profiling.coercion_report(raw, names)


def extract_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first, second and last number from each listing's size text."""
    positions = {"first_number": 0, "second_number": 1, "last_number": -1}
    numbers = [
        text.extract_number("size_text", position).alias(name)
        for name, position in positions.items()
    ]
    return spark.read.parquet(f"{data_dir}/listings.parquet").select("row_id", *numbers)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of missing values for the target and every incomplete column of the listings."""
    return profiling.null_profile(
        spark.read.parquet(f"{data_dir}/listings.parquet"), target="sold"
    )


def cardinality_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact distinct counts per column and write the listings without the high-cardinality columns."""
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    selection = profiling.drop_high_cardinality(
        listings, _data_columns(listings), MAX_CATEGORIES
    )
    folder = output_dir or new_folder_path(spark, "cardinality_screen")
    selection.table.write.parquet(f"{folder}/categories")
    return create_local_dataframe(
        spark, selection.verdicts, "column_name string, n_distinct long, kept boolean"
    )


def cardinality_screen_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the categorical columns of the listings using approximate distinct counts."""
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    estimates = profiling.estimate_distinct_counts(listings, _data_columns(listings))
    return estimates.withColumn("kept", F.col("n_distinct") <= MAX_CATEGORIES)


def promote_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote the viewings sheet's first row to column names, write the table, and return one row per cell."""
    table, names = cleaning.promote_header(
        spark.read.parquet(f"{data_dir}/sheet_rows.parquet"), "line_no"
    )
    folder = output_dir or new_folder_path(spark, "promote_header")
    table.write.parquet(f"{folder}/sheet")
    stored = spark.read.parquet(f"{folder}/sheet")
    cells = stored.select(
        "line_no",
        F.posexplode(F.array(*columns(stored.columns[1:]))).alias("column_no", "cell"),
    )
    return cells.select(
        "line_no",
        "column_no",
        F.get(F.lit(names), "column_no").alias("column_name"),
        "cell",
    )
