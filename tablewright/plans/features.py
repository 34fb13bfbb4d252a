"""Feature engineering jobs: encoding, scaling, binning and derived features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import class_index, finite, interaction
from tablewright.operators.cleaning import TIME_TYPES, columns_of_type
from tablewright.operators.encoding import OneHotEncoder, OrdinalEncoder, encode_labels
from tablewright.operators.features import (
    QuantileBinner,
    Standardizer,
    add_powers,
    add_transformations,
    dates_to_days,
)
from tablewright.plans.inputs import LISTINGS_AS_OF
from tablewright.sources.workspace import new_folder_path


def days_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the listings' date and timestamp columns to fractional days before 2019-01-01."""
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    return dates_to_days(
        listings.select("row_id", *columns_of_type(listings, TIME_TYPES)),
        LISTINGS_AS_OF,
    )


def signed_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply sign-preserving log transforms to savings and tenure."""
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet")
    transformed = add_transformations(
        survey, ["savings", "tenure"], F.log, suffix="_log"
    )
    transformed = add_transformations(
        transformed, ["savings"], F.log1p, suffix="_log1p"
    )
    return transformed.select("person_id", "savings_log", "savings_log1p", "tenure_log")


def custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale savings and weekly hours to between 0 and 1 with a custom logistic transform."""

    def logistic(value: Column) -> Column:
        return 1 / (1 + F.exp(-value / 100))

    input_cols = ["savings", "weekly_hours"]
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet").select(
        "person_id", *input_cols
    )
    return add_transformations(survey, input_cols, logistic, keep_sign=False).drop(
        *input_cols
    )


def interaction_and_power_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build interaction terms for schooling and children, and polynomial terms for experience and tenure."""
    operators = {
        "a_times_b": "*",
        "a_plus_b": "+",
        "a_over_b": "/",
        "a_power_b": "**",
        "reciprocal": "reciprocal",
    }
    degrees = {"experience": 3, "tenure": 2}
    terms = [
        interaction("schooling", "children", op).alias(name)
        for name, op in operators.items()
    ]
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet").select(
        "person_id", *terms, *degrees
    )
    return add_powers(survey, list(degrees), degrees).drop(*degrees)


def one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical columns, write the indicators and return each listing's active indicators."""
    input_cols = ["grade", "deal", "heating", "city"]
    listings = spark.read.parquet(f"{data_dir}/listings.parquet").select(
        "row_id", *input_cols
    )
    model = OneHotEncoder(input_cols, max_categories=10).fit(listings)
    output_path = output_dir or new_folder_path(spark, "one_hot")
    model.transform(listings).drop(*input_cols).write.parquet(
        f"{output_path}/indicators"
    )

    def build_indicator_struct(name: str) -> Column:
        levels = model.levels.get(name, [])
        return F.struct(
            F.lit(name).alias("column_name"),
            F.concat(F.lit(f"{name}_dummy_"), model.level_of(name)).alias("dummy"),
            class_index(model.level_of(name), levels).alias("dummy_no"),
            F.lit(len(levels)).alias("n_levels"),
        )

    indicators = listings.select(
        "row_id",
        F.inline(F.array(*map(build_indicator_struct, model.levels or input_cols))),
    )
    return indicators.filter(F.lit(bool(model.levels)))


def ordinal_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode the listings' categories in first-seen order. Columns over the cardinality limit become null."""
    input_cols = ["grade", "deal", "heating", "qty", "city"]
    listings = spark.read.parquet(f"{data_dir}/listings.parquet").select(
        "row_id", *input_cols
    )
    model = OrdinalEncoder(input_cols, "row_id", max_categories=20).fit(listings)
    output_path = output_dir or new_folder_path(spark, "ordinal_encode")
    model.transform(listings).write.parquet(f"{output_path}/codes")
    encoded = spark.read.parquet(f"{output_path}/codes").withColumns(
        dict.fromkeys(model.dropped, F.lit(None))
    )
    return encoded.select("row_id", *[F.col(name).cast("int") for name in input_cols])


def ordinal_encode_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode seller and property IDs, which are too numerous to collect to the driver, in first-seen order."""
    input_cols = ["seller_id", "ref_code"]
    listings = spark.read.parquet(f"{data_dir}/listings.parquet").select(
        "row_id", *input_cols
    )
    return (
        OrdinalEncoder(input_cols, "row_id", max_categories=None)
        .fit(listings)
        .transform(listings)
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each vector's label as a class index and a binary -1/+1 target, then decode it."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    return encode_labels(vectors.select("vec_id", "label")).drop("label")


def standardize_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale test scores, savings and log wage to mean 0 and sample standard deviation 1."""
    input_cols = ["iq", "kww", "savings", "lwage"]
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet").select(
        "person_id", *input_cols
    )
    return Standardizer(input_cols).fit(survey).transform(survey)


def standardize_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add z-score columns for the test scores, using the population standard deviation."""
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet").select(
        "person_id", "iq", "kww"
    )
    return (
        Standardizer(["iq", "kww"], population=True, suffix="_s")
        .fit(survey)
        .transform(survey)
    )


def quantile_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's exact wage decile and its bin edges."""
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet")
    bins = QuantileBinner("lwage", 10).fit(survey)
    edges = [
        bins.edge(F.col("bin")).alias("lower_edge"),
        bins.edge(F.col("bin") + 1).alias("upper_edge"),
    ]
    return bins.transform(survey).select("person_id", "bin", *edges)


def quantile_bin_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign listing prices to 20 approximate quantile bins using a single-pass sketch."""
    prices = spark.read.parquet(f"{data_dir}/listings.parquet").select(
        "row_id", finite("price").alias("price")
    )
    bins = QuantileBinner("price", 20, rank_error=1e-4, allow_repeated_edges=True).fit(
        prices
    )
    return bins.transform(prices).withColumn("upper_edge", bins.edge(F.col("bin") + 1))
