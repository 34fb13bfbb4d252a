"""DuckDB reference queries for the counting jobs."""

REGEX_COUNTS = """
    SELECT seller_id, count(*) FILTER (contains(blurb, 'garden')) AS garden_count,
           count(*) FILTER (regexp_matches(blurb, 'garden', 'i')) AS garden_any_case_count,
           count(*) FILTER (regexp_matches(blurb, '(sea|lake) view')) AS view_count,
           count(*) FILTER (regexp_matches(blurb, '[0-9]+ ?bed')) AS bed_count,
           count(*) FILTER (contains(blurb, '(new)')) AS new_count
    FROM listings WHERE seller_id IS NOT NULL GROUP BY seller_id"""

REGEX_WEIGHTED_COUNTS = """
    SELECT city, deal,
           coalesce(sum(visits) FILTER (regexp_matches(blurb, 'garden', 'i')), 0)::BIGINT AS garden_visits,
           coalesce(sum(visits) FILTER (regexp_matches(blurb, '(sea|lake) view', 'i')), 0)::BIGINT AS view_visits,
           coalesce(sum(visits) FILTER (regexp_matches(blurb, '[0-9]+ ?bed', 'i')), 0)::BIGINT AS bed_visits
    FROM listings WHERE city IS NOT NULL AND deal IS NOT NULL GROUP BY city, deal"""

ATTACH_GROUP_COUNTS = """
    SELECT posted_at, username, tweet, link_count, hashtag_count
    FROM post_archive
    LEFT JOIN (SELECT username, count(*) FILTER (regexp_matches(tweet, 'https?://')) AS link_count,
                      count(*) FILTER (regexp_matches(tweet, '#[A-Za-z]')) AS hashtag_count
               FROM post_archive GROUP BY username) USING (username)"""

SELLER_KEYWORD_FLAGS = """
    SELECT seller_id, balcony_count, coalesce(balcony_count > 0, false)::INT AS balcony_count_dummy,
           coalesce(rating > 4 AND NOT isnan(rating), false)::INT AS rating_dummy
    FROM sellers
    LEFT JOIN (SELECT seller_id, count(*) FILTER (regexp_matches(blurb, 'balcony', 'i')) AS balcony_count
               FROM listings GROUP BY seller_id) USING (seller_id)"""

VALUE_COUNTS = """
    SELECT city, count(*) AS n_rows, count(*) / (SELECT count(city) FROM listings) AS share
    FROM listings WHERE city IS NOT NULL GROUP BY city"""


def _frequency_band_sql(lower: int, upper: int) -> str:
    return f"""
        SELECT username, count(*) AS n_rows, (row_number() OVER (ORDER BY count(*) DESC, username))::INT AS place
        FROM post_archive WHERE username IS NOT NULL
        GROUP BY username HAVING n_rows > {lower} AND n_rows < {upper} QUALIFY place <= 20"""


FREQUENCY_BAND = _frequency_band_sql(3, 100)

FREQUENT_NAME_MENTIONS = f"""
    SELECT name AS username, posted_at::DATE AS post_day, count(*) FILTER (contains(tweet, '@' || name)) AS mentions
    FROM (SELECT posted_at, tweet, unnest((SELECT list(username) FROM ({_frequency_band_sql(1, 1000)}))) AS name
          FROM post_archive WHERE posted_at IS NOT NULL)
    GROUP BY ALL"""

ECDF = """
    SELECT row_number() OVER (ORDER BY lwage) AS place, lwage, place / count(*) OVER () AS height
    FROM wage_survey WHERE isfinite(lwage)"""
