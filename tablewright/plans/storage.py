"""Storage jobs: ingesting files, and querying, appending to and draining tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.runtime import cached, run_concurrently, repartition_if_small
from tablewright.sources import tables
from tablewright.sources.files import absolute_path
from tablewright.sources.stata import read_stata_files
from tablewright.sources.tables import BatchCommitLog
from tablewright.sources.workspace import new_folder_path, unique_name
from tablewright.streaming.posts import POST_COLUMNS, REASON, parse_posts

RETURN_COLUMNS = (
    "iq int, kww int, schooling int, experience int, sector string, lwage double"
)
DAILY_ACTIVITY = """
    SELECT username, CAST(posted_at AS DATE) AS post_day, count(*) AS posts,
           count(DISTINCT tweet) AS distinct_tweets, min(posted_at) AS first_at, max(posted_at) AS last_at
    FROM {table}
    WHERE username IS NOT NULL AND posted_at IS NOT NULL
    GROUP BY ALL
"""


def ingest_stata_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the field offices' Stata survey files into one table and record unreadable files in another."""
    output_path = output_dir or new_folder_path(spark, "ingest_stata_files")
    files = spark.read.parquet(f"{data_dir}/survey_files.parquet")
    parsed = read_stata_files(
        files, "file_id", "file_bytes", RETURN_COLUMNS, {"iq": "IQ", "kww": "KWW"}
    )
    run_concurrently(
        spark,
        lambda: parsed.observations.write.parquet(f"{output_path}/observations"),
        lambda: parsed.unreadable.write.parquet(f"{output_path}/unreadable_files"),
    )
    return spark.read.parquet(f"{output_path}/observations")


def query_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the post archive as an external table and query each author's daily activity."""
    table_name = unique_name("post_archive")
    spark.catalog.createTable(
        table_name,
        absolute_path(spark, f"{data_dir}/post_archive.parquet"),
        source="parquet",
    )
    return tables.read_table(spark, table_name, DAILY_ACTIVITY)


def append_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's posts to a copy of the archive, quarantining rows that exceed its column length limits."""
    output_path = output_dir or new_folder_path(spark, "append_posts")
    spark.read.parquet(f"{data_dir}/post_archive.parquet").write.parquet(
        f"{output_path}/posts"
    )
    table_name = unique_name("posts")
    tables.create_table(
        spark, table_name, tables.POST_TABLE_COLUMNS, f"{output_path}/posts"
    )

    feed = repartition_if_small(
        spark.read.parquet(f"{data_dir}/post_feed.parquet").select("payload")
    )
    with cached(
        parse_posts(feed).filter(F.isnull(REASON)).select(*POST_COLUMNS)
    ) as posts:
        tables.append_rows(posts, table_name).write.parquet(f"{output_path}/too_wide")
    return tables.read_table(spark, table_name)


def drain_staging_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archive into a staging table, then drain the table and return the removed rows."""
    output_path = output_dir or new_folder_path(spark, "drain_staging_table")
    staging_table = tables.create_staging_table(
        spark, output_path, tables.POST_TABLE_COLUMNS
    )
    commit_log = BatchCommitLog(spark, f"{output_path}/load")
    if not commit_log.n_batches:
        location = tables.ParquetTable.named(spark, staging_table).location
        commit_log.append(
            {location: spark.read.parquet(f"{data_dir}/post_archive.parquet")}
        )

    drained = tables.drain_table(spark, staging_table, f"{output_path}/drained")
    return drained.rows.withColumn("rows_left", F.lit(drained.rows_left).cast("long"))
