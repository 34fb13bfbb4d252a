"""Streaming jobs. Each processes all available data and stops; rerun with the same ``output_dir`` to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.evaluation.abstention import classify_or_abstain, confusion_counts
from tablewright.functions.text import TextPattern
from tablewright.models.base import as_examples
from tablewright.models.gaussian import GaussianModel, LinearDiscriminant
from tablewright.operators.cleaner import CleaningRules
from tablewright.operators.counting import build_match_aggregates
from tablewright.plans.cleaning import to_fixed_schema
from tablewright.plans.counting import HASHTAG_PATTERN, LINK_PATTERN
from tablewright.plans.inputs import N_FEATURES, SCORE_CLASSES, build_listing_cleaner
from tablewright.sources.tables import (
    POST_TABLE_COLUMNS,
    BatchCommitLog,
    create_table,
    stream_parquet,
)
from tablewright.sources.workspace import new_folder_path
from tablewright.streaming.capture import (
    capture_by_day,
    capture_posts,
    capture_via_staging_table,
    flag_matching_records,
    build_outcome_counts,
)
from tablewright.streaming.distinct import (
    DeduplicationWindow,
    append_cleaned,
    append_deduplicated,
)
from tablewright.streaming.posts import (
    PAYLOAD,
    REASON,
    SEQ,
    FieldMapping,
    parse_posts,
    explode_matching_phrases,
)
from tablewright.streaming.replay import stream_in_order
from tablewright.streaming.sinks import (
    Destination,
    append_stream,
    finish,
    upsert_stream_counts,
)

TRACKED_PHRASES = ["solar", "rent hike"]


def capture_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Capture posts about solar power or rent hikes into a persistent table."""
    dest = Destination.named_after(spark, "capture_to_table", output_dir)
    return capture_posts(
        stream_parquet(spark, data_dir, "post_feed"), dest, TRACKED_PHRASES
    ).wait()


def capture_text_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Capture all valid posts from the feed's raw payloads into a persistent table partitioned by day."""
    dest = Destination.named_after(spark, "capture_text_feed", output_dir)
    output_df = capture_by_day(
        stream_parquet(spark, data_dir, "post_feed", only=[PAYLOAD]), dest
    ).wait()
    return output_df.select("post_day", "posted_at", "username", "tweet")


def capture_temporary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first 100 posts about solar power, streamed in order through a staging table that is then purged."""
    folder = output_dir or new_folder_path(spark, "capture_temporary")
    feed = spark.read.parquet(f"{data_dir}/post_feed.parquet")
    return capture_via_staging_table(feed, ["solar"], limit=100, folder=folder)


def capture_repeated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append three captures to a copy of the archive: 100 solar posts twice, then all remaining rent hike posts."""
    dest = Destination.named_after(spark, "capture_repeated", output_dir)
    create_table(spark, dest.table, POST_TABLE_COLUMNS, f"{dest.folder}/rows")
    initial_load_log = BatchCommitLog(spark, f"{dest.folder}/first_load")
    if not initial_load_log.n_batches:
        initial_load_log.append(
            {
                f"{dest.folder}/rows": spark.read.parquet(
                    f"{data_dir}/post_archive.parquet"
                )
            }
        )

    feed = spark.read.parquet(f"{data_dir}/post_feed.parquet")
    capture_posts(feed, dest, ["solar"], limit=100, number=1).wait()
    capture_posts(feed, dest, ["solar"], limit=100, number=2).wait()
    # Without a limit, ordering does not affect the result, so the rest of the feed is streamed unsorted.
    return capture_posts(
        stream_parquet(spark, data_dir, "post_feed"), dest, ["rent hike"], number=3
    ).wait()


def capture_custom_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Capture the id, language, share count and author details of each timestamped record using a custom schema."""
    mapping = FieldMapping(
        fields=[
            "created_at",
            "id",
            "lang",
            "share_count",
            "user.screen_name",
            "user.followers_count",
            "user.verified",
        ],
        columns="posted_at timestamp_ntz, post_id long, lang string, shares long, username string, "
        "followers long, verified boolean",
        required=["posted_at"],
    )
    dest = Destination.named_after(spark, "capture_custom_fields", output_dir)
    return capture_posts(
        stream_parquet(spark, data_dir, "post_feed"), dest, mapping=mapping
    ).wait()


def stream_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine feed records that are not valid posts, along with the rejection reason."""
    records = parse_posts(stream_parquet(spark, data_dir, "post_feed"))
    rejected = records.filter(F.isnotnull(REASON)).select(SEQ, REASON, PAYLOAD)
    dest = Destination.named_after(spark, "stream_quarantine", output_dir)
    return finish(spark, append_stream(rejected, dest, SEQ), dest)


def stream_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of seen, kept and malformed records, and log the metrics for each batch."""
    records = flag_matching_records(
        parse_posts(stream_parquet(spark, data_dir, "post_feed")), TRACKED_PHRASES
    )
    received_day = F.col("received_at").cast("date").alias("received_day")
    counts = (
        records.observe("capture", *build_outcome_counts())
        .groupBy(received_day)
        .agg(*build_outcome_counts())
    )
    dest = Destination.named_after(spark, "stream_metrics", output_dir)
    return finish(spark, upsert_stream_counts(counts, dest, ["received_day"]), dest)


def stream_phrase_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one row for each tracked phrase that a post matches."""
    posts = parse_posts(stream_parquet(spark, data_dir, "post_feed"))
    matches = explode_matching_phrases(
        posts, [*TRACKED_PHRASES, "solar rent", "café"]
    ).select(SEQ, "phrase", "username")
    dest = Destination.named_after(spark, "stream_phrase_matches", output_dir)
    return finish(spark, append_stream(matches, dest, SEQ), dest)


def stream_regex_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts per author of all posts and of posts with links, hashtags and percentages."""
    posts = parse_posts(stream_parquet(spark, data_dir, "post_feed")).filter(
        F.isnull(REASON)
    )
    aggs = build_match_aggregates(
        "tweet",
        [LINK_PATTERN, HASHTAG_PATTERN, TextPattern("[0-9]+%", "percent_count")],
    )
    counts = posts.groupBy("username").agg(F.count("*").alias("posts"), *aggs)
    dest = Destination.named_after(spark, "stream_regex_counts", output_dir)
    return finish(spark, upsert_stream_counts(counts, dest, ["username"]), dest)


def stream_drop_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store incoming listings, dropping empty rows and duplicates regardless of how late a duplicate arrives."""
    dest = Destination.named_after(spark, "stream_drop_duplicates", output_dir)
    listings = stream_in_order(
        spark.read.parquet(f"{data_dir}/listings.parquet"),
        "row_id",
        f"{dest.folder}/arrivals",
    )
    return finish(spark, append_deduplicated(listings, "row_id", dest), dest)


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store feed records deduplicated by payload within a 7-day window, retaining state only for that window."""
    dest = Destination.named_after(spark, "stream_drop_redeliveries", output_dir)
    feed = stream_in_order(
        spark.read.parquet(f"{data_dir}/post_feed.parquet"),
        SEQ,
        f"{dest.folder}/arrivals",
    )
    return finish(
        spark,
        append_deduplicated(
            feed, SEQ, dest, [PAYLOAD], DeduplicationWindow("received_at", "7 days")
        ),
        dest,
    )


def stream_new_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the first incoming listing for each ``ref_code`` that is not in the existing listings."""
    dest = Destination.named_after(spark, "stream_new_properties", output_dir)
    new_listings = stream_in_order(
        spark.read.parquet(f"{data_dir}/new_listings.parquet"),
        "row_id",
        f"{dest.folder}/arrivals",
    )
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    output_df = finish(
        spark,
        append_deduplicated(
            new_listings, "row_id", dest, ["ref_code"], history=listings
        ),
        dest,
    )
    return output_df.select("row_id", "ref_code", "seller_id", "city", "listed")


def _load_or_fit_cleaning_rules(
    spark: SparkSession, data_dir: str, folder: str
) -> CleaningRules:
    """Load the cleaning rules, fitting them only on the first run so that a restart cannot change them."""
    if not CleaningRules.is_saved(spark, folder):
        cleaner = build_listing_cleaner(
            one_hot=["deal"], normalize_levels=True, drop_first_level=False
        )
        cleaner.fit(spark.read.parquet(f"{data_dir}/listings.parquet")).save(folder)
    return CleaningRules.load(folder)


def stream_clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit cleaning rules on the existing listings and apply them unchanged to the stream of new listings."""
    dest = Destination.named_after(spark, "stream_clean_listings", output_dir)
    rules = _load_or_fit_cleaning_rules(spark, data_dir, f"{dest.folder}/model")
    cleaned = rules.transform(stream_parquet(spark, data_dir, "new_listings"))
    output_df = finish(spark, append_stream(cleaned, dest, "row_id"), dest)
    return to_fixed_schema(output_df, rules).drop(
        "seller_id", "price_change", "visits", "updated"
    )


def stream_clean_distinct_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the stream of new listings into a feature table."""
    dest = Destination.named_after(spark, "stream_clean_distinct_listings", output_dir)
    rules = _load_or_fit_cleaning_rules(spark, data_dir, f"{dest.folder}/model")
    new_listings = stream_in_order(
        spark.read.parquet(f"{data_dir}/new_listings.parquet"),
        "row_id",
        f"{dest.folder}/arrivals",
    )
    output_df = finish(spark, append_cleaned(new_listings, rules, dest), dest)
    return to_fixed_schema(output_df, rules).drop(
        "seller_id", "price_change", "visits", "updated"
    )


def stream_classify_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of vectors with a saved linear discriminant, abstaining on low-confidence predictions."""
    dest = Destination.named_after(spark, "stream_classify_vectors", output_dir)
    # Fit only on the first run so that a restart cannot change the model.
    if not GaussianModel.is_saved(spark, f"{dest.folder}/model"):
        vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
        LinearDiscriminant().fit(examples).save(f"{dest.folder}/model")
    model = GaussianModel.load(f"{dest.folder}/model")

    predictions = classify_or_abstain(
        model.transform(stream_parquet(spark, data_dir, "feature_vectors")),
        model.classes,
    )
    outcome = (
        F.when(F.col("classified"), "classified")
        .when(~F.col("classified"), "unclassified")
        .otherwise("invalid")
    )
    outcomes = predictions.select(
        "vec_id", outcome.alias("outcome"), "prediction", "top_probability"
    )
    return finish(spark, append_stream(outcomes, dest, "vec_id"), dest)


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running confusion counts per model, including abstentions, over a stream of scored examples."""
    counts = confusion_counts(
        stream_parquet(spark, data_dir, "model_scores"), SCORE_CLASSES, 0.5, ["model"]
    )
    dest = Destination.named_after(spark, "stream_confusion_counts", output_dir)
    return finish(
        spark,
        upsert_stream_counts(counts, dest, ["model", "predicted", "actual"]),
        dest,
    )
