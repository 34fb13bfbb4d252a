"""DuckDB reference queries for the storage jobs."""

from tablewright.plans.inputs_sql import PARSED_RECORDS

QUERY_STORED_POSTS = """
    SELECT username, posted_at::DATE AS post_day, count(*) AS posts, count(DISTINCT tweet) AS distinct_tweets,
           min(posted_at) AS first_at, max(posted_at) AS last_at
    FROM post_archive WHERE username IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL"""

APPEND_POSTS = f"""
    SELECT posted_at, username, tweet FROM post_archive
    UNION ALL
    SELECT posted_at, username, tweet FROM {PARSED_RECORDS}
    WHERE reason IS NULL AND length(username) <= 20 AND length(tweet) <= 280"""

DRAIN_STAGING_TABLE = (
    "SELECT posted_at, username, tweet, 0::BIGINT AS rows_left FROM post_archive"
)
