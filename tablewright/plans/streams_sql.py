"""DuckDB SQL queries for the final results of the streaming jobs."""

from tablewright.plans.inputs_sql import (
    MODEL_PREDICTIONS,
    PARSED_RECORDS,
    days_before_2019,
    first_number,
    contains_words,
    number,
    nan_to_null_sql,
)

_VALID_POSTS = f"(SELECT * FROM {PARSED_RECORDS} WHERE reason IS NULL)"
_TRACKED_PHRASE_FILTER = (
    f"({contains_words('solar')} OR {contains_words('rent', 'hike')})"
)

CAPTURE_TO_TABLE = f"SELECT seq, posted_at, username, tweet FROM {_VALID_POSTS} WHERE {_TRACKED_PHRASE_FILTER}"

CAPTURE_TEXT_FEED = f"SELECT posted_at::DATE AS post_day, posted_at, username, tweet FROM {_VALID_POSTS}"

CAPTURE_TEMPORARY = f"""
    SELECT seq, posted_at, username, tweet FROM {_VALID_POSTS} WHERE {contains_words("solar")} ORDER BY seq LIMIT 100"""

CAPTURE_REPEATED = f"""
    WITH fitting AS (FROM {_VALID_POSTS} WHERE length(username) <= 20 AND length(tweet) <= 280),
    solar AS (FROM fitting WHERE {contains_words("solar")} ORDER BY seq LIMIT 200)
    SELECT posted_at, username, tweet FROM post_archive
    UNION ALL SELECT posted_at, username, tweet FROM solar
    UNION ALL SELECT posted_at, username, tweet FROM fitting
    WHERE {contains_words("rent", "hike")} AND seq > (SELECT max(seq) FROM solar HAVING count(*) = 200)"""


def _extract_json_bigint(path: str) -> str:
    return f"try_cast(nullif(regexp_extract(object ->> '$.{path}', '^[+-]?[0-9]+$'), '') AS BIGINT)"


CAPTURE_CUSTOM_FIELDS = f"""
    SELECT seq, posted_at, {_extract_json_bigint("id")} AS post_id, object ->> '$.lang' AS lang,
           {_extract_json_bigint("share_count")} AS shares, object ->> '$.user.screen_name' AS username,
           {_extract_json_bigint("user.followers_count")} AS followers,
           try_cast(object ->> '$.user.verified' AS BOOLEAN) AS verified
    FROM {PARSED_RECORDS} WHERE posted_at IS NOT NULL"""

STREAM_QUARANTINE = (
    f"SELECT seq, reason, payload FROM {PARSED_RECORDS} WHERE reason IS NOT NULL"
)

STREAM_METRICS = f"""
    SELECT received_at::DATE AS received_day, count(*) AS n_seen, count(reason) AS n_malformed,
           count(*) FILTER (reason IS NULL AND {_TRACKED_PHRASE_FILTER}) AS n_kept, n_seen - n_malformed - n_kept AS n_unmatched
    FROM {PARSED_RECORDS} GROUP BY received_day"""

STREAM_PHRASE_MATCHES = f"WITH posts AS {_VALID_POSTS} " + " UNION ALL ".join(
    f"SELECT seq, '{phrase}' AS phrase, username FROM posts WHERE {contains_words(*phrase.split())}"
    for phrase in ("solar", "rent hike", "solar rent", "café")
)

STREAM_REGEX_COUNTS = f"""
    SELECT username, count(*) AS posts, count(*) FILTER (regexp_matches(tweet, 'https?://')) AS link_count,
           count(*) FILTER (regexp_matches(tweet, '#[A-Za-z]')) AS hashtag_count,
           count(*) FILTER (regexp_matches(tweet, '[0-9]+%')) AS percent_count
    FROM {_VALID_POSTS} GROUP BY username"""

STREAM_CLEAN_LISTINGS = f"""
    WITH levels AS (
        SELECT replace(lower(deal), ' ', '_') FROM listings WHERE (SELECT count(DISTINCT deal) FROM listings) < 5)
    SELECT row_id, price, qty, grade, {days_before_2019("listed")} AS listed,
           CASE WHEN replace(lower(deal), ' ', '_') IN (FROM levels)
                THEN 'deal_dummy_' || replace(lower(deal), ' ', '_') ELSE '' END AS dummies,
           {number("rooms")} AS rooms, {first_number("size_text")} AS size_text, sold AS label
    FROM {nan_to_null_sql("new_listings")}
    WHERE row_id NOT IN (SELECT row_id FROM {nan_to_null_sql("new_listings")} WHERE COLUMNS(* EXCLUDE row_id) IS NULL)"""


def _deduplicate_sql(table: str) -> str:
    return f"(SELECT min(row_id) AS row_id, * EXCLUDE row_id FROM {nan_to_null_sql(table)} GROUP BY ALL)"


STREAM_DROP_DUPLICATES = f"""
    WITH firsts AS {_deduplicate_sql("listings")}
    FROM firsts EXCEPT FROM firsts WHERE COLUMNS(* EXCLUDE row_id) IS NULL"""

STREAM_NEW_PROPERTIES = """
    SELECT row_id, ref_code, seller_id, city, listed FROM new_listings ANTI JOIN listings USING (ref_code)
    WHERE ref_code IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY ref_code)"""

STREAM_CLEAN_DISTINCT_LISTINGS = f"""
    FROM ({STREAM_CLEAN_LISTINGS}) WHERE row_id IN (SELECT row_id FROM {_deduplicate_sql("new_listings")})"""

STREAM_CONFUSION_COUNTS = f"""
    SELECT model, CASE WHEN top > 0.5 THEN said ELSE 'unclassified' END AS predicted, label AS actual,
           count(*) AS n_rows
    FROM {MODEL_PREDICTIONS} GROUP BY ALL"""
