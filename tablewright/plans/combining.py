"""Jobs that union, join and align tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import cleaning, joins, profiling
from tablewright.sources.workspace import checkpoint, new_folder_path

log = logging.getLogger(__name__)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both batches of listings by column name, allowing for reordered and missing columns."""
    batches = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("listings", "new_listings")
    }
    return joins.union_batches(batches)


def merge_key_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the listings to their sellers. The join key is heavily skewed towards one seller."""
    listings = spark.read.parquet(f"{data_dir}/listings.parquet").select(
        "row_id", "seller_id", "price", "city"
    )
    sellers = joins.set_index(
        spark.read.parquet(f"{data_dir}/sellers.parquet"), "seller_id"
    )
    merged = joins.merge(listings, sellers, left_on="seller_id", how="left")
    return merged.select(
        "row_id", "seller_id", "price", "city_x", "seller_name", "city_y", "rating"
    )


def merge_on_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join both batches of listings on property code."""
    listings, new_listings = (
        spark.read.parquet(f"{data_dir}/{name}.parquet").select(
            "row_id", "ref_code", "price", "deal"
        )
        for name in ("listings", "new_listings")
    )
    merged = joins.merge(listings, new_listings, "ref_code", "ref_code", how="outer")
    return merged.select(
        "row_id_x", "row_id_y", "ref_code", "price_x", "price_y", "deal_x", "deal_y"
    )


def attach_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join documents and labels, with an indicator column showing which tables contain each id."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang", "n_chars"
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", "quality", "toxic"
    )
    return joins.attach_columns(documents, labels, "doc_id", indicator="found_in")


def sheet_offer_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote the offers sheet's header, clean its rows, join them to listings and sellers, and write the result."""
    sheet, _ = cleaning.promote_header(
        spark.read.parquet(f"{data_dir}/sheet_rows.parquet"), "line_no"
    )
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    sellers = spark.read.parquet(f"{data_dir}/sellers.parquet").select(
        "seller_id", "seller_name", "city"
    )

    _, ref_col, _, offer_col, agent_col, _ = sheet.columns
    deduplicated = cleaning.drop_duplicates(
        sheet, "line_no", keep=[ref_col, offer_col, agent_col]
    )
    parsed = checkpoint(
        profiling.coerce_numeric(deduplicated, [offer_col]).toDF(
            "line_no", "ref_code", "offer", "agent"
        )
    )
    null_stats = profiling.null_profile(parsed.select("offer"), target="offer").first()
    log.info(
        "After parsing, %r is missing in %.2f%% of the lines",
        offer_col,
        null_stats.pct_missing or 0,
    )

    offers = parsed.dropna(subset=["ref_code", "offer"])
    listing_details = listings.select(
        "row_id", "ref_code", "seller_id", "price", "city"
    )
    matched_offers = joins.merge(offers, listing_details, "ref_code", "ref_code")
    merged = joins.merge(
        joins.set_index(sellers, "seller_id"),
        matched_offers,
        right_on="seller_id",
        how="right",
    )

    folder = output_dir or new_folder_path(spark, "sheet_offer_merge")
    path = f"{folder}/offers"
    merged.select(
        "line_no",
        "row_id",
        "ref_code",
        "agent",
        "offer",
        "price",
        "seller_id",
        "seller_name",
        "city_x",
        "city_y",
    ).write.parquet(path)
    return spark.read.parquet(path)
