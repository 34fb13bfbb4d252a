"""Jobs that count values and text patterns and summarise distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import TextPattern
from tablewright.operators import counting, ranking
from tablewright.operators.features import add_threshold_flag

VIEW, BEDROOMS = "(sea|lake) view", "[0-9]+ ?bed"
LINK_PATTERN = TextPattern("https?://", "link_count")
HASHTAG_PATTERN = TextPattern("#[A-Za-z]", "hashtag_count")


def regex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each seller's listings that mention a garden, a view, bedrooms or '(new)'."""
    patterns = [
        TextPattern("garden"),
        TextPattern("garden", "garden_any_case_count", ignore_case=True),
        TextPattern(VIEW, "view_count"),
        TextPattern(BEDROOMS, "bed_count"),
        TextPattern("(new)", "new_count", literal=True),
    ]
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    return counting.pattern_counts(listings, "blurb", patterns, by="seller_id")


def regex_weighted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum visits by city and deal type for listings that mention a garden, a view or bedrooms."""
    regexes = {"garden_visits": "garden", "view_visits": VIEW, "bed_visits": BEDROOMS}
    patterns = [
        TextPattern(regex, name, ignore_case=True) for name, regex in regexes.items()
    ]
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    return counting.pattern_counts(
        listings, "blurb", patterns, by=["city", "deal"], weight_col="visits"
    )


def attach_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-author counts of posts with links and posts with hashtags to every archived post."""
    posts = spark.read.parquet(f"{data_dir}/post_archive.parquet")
    return counting.attach_pattern_counts(
        posts, "tweet", [LINK_PATTERN, HASHTAG_PATTERN], "username"
    )


def seller_keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the sellers who advertise a balcony, and those rated above 4."""
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    sellers = spark.read.parquet(f"{data_dir}/sellers.parquet")
    balcony_pattern = TextPattern("balcony", ignore_case=True)
    seller_ratings = sellers.select("seller_id", "rating")
    with_counts = counting.attach_pattern_counts(
        listings, "blurb", [balcony_pattern], "seller_id", onto=seller_ratings
    )
    return add_threshold_flag(
        add_threshold_flag(with_counts, "balcony_count"), "rating", 4
    ).drop("rating")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of listings per city, without normalising city names."""
    return counting.value_counts(
        spark.read.parquet(f"{data_dir}/listings.parquet"), "city"
    )


def frequency_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors by post count among those with more than 3 and fewer than 100 posts."""
    posts = spark.read.parquet(f"{data_dir}/post_archive.parquet")
    return counting.top_values_in_frequency_range(posts, "username", lower=3, upper=100)


def frequent_name_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 20 authors within a post count range, then count the posts mentioning each one per day."""
    posts = spark.read.parquet(f"{data_dir}/post_archive.parquet")
    usernames = [
        row.username
        for row in counting.top_values_in_frequency_range(
            posts, "username", lower=1, upper=1000
        ).collect()
    ]
    patterns = [
        TextPattern(f"@{name}", f"mentions{i}", literal=True)
        for i, name in enumerate(usernames)
    ]
    posts_by_day = posts.dropna(subset="posted_at").groupBy(
        F.col("posted_at").cast("date").alias("post_day")
    )
    totals = posts_by_day.agg(
        F.array(*counting.build_match_aggregates("tweet", patterns))
        .cast("array<long>")
        .alias("totals")
    )
    exploded = totals.select(
        "post_day", F.posexplode("totals").alias("number", "mentions")
    )
    return exploded.select(
        F.get(F.lit(usernames), "number").cast("string").alias("username"),
        "post_day",
        "mentions",
    )


def ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank and empirical CDF value of every log wage."""
    ecdf_df = ranking.ecdf(
        spark.read.parquet(f"{data_dir}/wage_survey.parquet"), "lwage", "person_id"
    )
    return ecdf_df.select("place", "lwage", "height")


def ecdf_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distributions of price, price change and visits with 100 approximate percentiles each."""
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    percentiles = ranking.ecdf_summary(listings, ["price", "price_change", "visits"])
    return percentiles.withColumnRenamed("point", "pct")
