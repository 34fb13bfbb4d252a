"""DuckDB reference queries for the cleaning jobs."""

from tablewright.plans.inputs_sql import (
    LISTING_COLUMNS,
    days_before_2019,
    first_number,
    number,
    nan_to_null_sql,
)

_LISTINGS = nan_to_null_sql("listings")


def _non_null_count_sql(names: list[str]) -> str:
    return "(" + " + ".join(f"({name} IS NOT NULL)::INT" for name in names) + ")"


def _union_per_column(template: str, names: list[str] = LISTING_COLUMNS) -> str:
    return " UNION ALL ".join(template.replace("{}", name) for name in names)


DROP_DUPLICATES = f"SELECT min(row_id) AS row_id, {', '.join(LISTING_COLUMNS)} FROM {_LISTINGS} GROUP BY ALL"


def _clean_listings_sql(level_expr: str, condition: str) -> str:
    dummy_template = f"CASE WHEN (SELECT count(DISTINCT {{}}) FROM kept) < 5 AND {condition} THEN '{{}}_dummy_' || {level_expr} END"
    dummy_exprs = ", ".join(
        dummy_template.replace("{}", name) for name in ("city", "deal", "heating")
    )
    return f"""
        WITH kept AS (SELECT * FROM ({DROP_DUPLICATES}) WHERE {_non_null_count_sql(LISTING_COLUMNS)} > 0)
        SELECT row_id, seller_id, price, price_change, qty, visits, grade,
               {days_before_2019("listed")} AS listed, {days_before_2019("updated")} AS updated,
               concat_ws('|', {dummy_exprs}) AS dummies,
               {number("rooms")} AS rooms, {first_number("size_text")} AS size_text, sold AS label
        FROM kept"""


CLEAN_TABLE = _clean_listings_sql("{}", "{} > (SELECT min({}) FROM kept)")

CLEAN_BATCHES = _clean_listings_sql("replace(lower({}), ' ', '_')", "true")

DROP_SPARSE_ROWS = f"""
    SELECT rule, row_id, filled
    FROM (SELECT row_id, {_non_null_count_sql([name for name in LISTING_COLUMNS if name != "blank"])} AS filled FROM {_LISTINGS})
    JOIN (VALUES ('all', 1), ('thresh', 14), ('any', 16)) AS rules(rule, needed) ON filled >= needed"""

COMPLETE_CASES = """
    SELECT person_id, iq, kww, lwage FROM wage_survey WHERE NOT (isnan(iq) OR isnan(kww) OR isnan(lwage))"""

DROP_NULL_COLUMNS = " UNION ALL ".join(
    _union_per_column(
        f"""SELECT {min_non_null} AS min_filled, '{{}}' AS column_name, count({{}}) AS filled, filled >= {min_non_null} AS kept
              FROM {_LISTINGS} WHERE {_non_null_count_sql(LISTING_COLUMNS)} >= {min_non_null}"""
    )
    for min_non_null in (1, 14)
)

COERCION_REPORT = _union_per_column(
    f"""SELECT '{{}}' AS column_name, count(*) AS n_rows, count(*) - count({{}}) AS n_null,
               count({{}}) - count(parsed) AS n_failed, 100e0 * (n_null + n_failed) / n_rows AS pct_missing,
               avg(parsed) AS mean_value
        FROM (SELECT {{}}, {number("{}")} AS parsed FROM listings)""",
    ["rooms", "size_text"],
)

EXTRACT_NUMBER = f"""
    SELECT row_id, {number("tokens[1]")} AS first_number, {number("tokens[2]")} AS second_number,
           {number("tokens[-1]")} AS last_number
    FROM (SELECT row_id, regexp_extract_all(size_text, '[-0-9.]+') AS tokens FROM listings)"""

NULL_PROFILE = _union_per_column(
    f"""SELECT '{{}}' AS column_name, '{{}}' = 'sold' AS is_target, count(*) - count({{}}) AS n_missing,
               100e0 * n_missing / count(*) AS pct_missing
        FROM {_LISTINGS} HAVING is_target OR n_missing > 0"""
)

CARDINALITY_SCREEN = _union_per_column(
    f"SELECT '{{}}' AS column_name, count(DISTINCT {{}}) AS n_distinct, n_distinct <= 20 AS kept FROM {_LISTINGS}"
)

PROMOTE_HEADER = _union_per_column(
    """SELECT line_no, {} AS column_no,
              coalesce((SELECT c{} FROM sheet_rows ORDER BY line_no LIMIT 1), 'c{}') AS column_name, c{} AS cell
       FROM sheet_rows WHERE line_no > (SELECT min(line_no) FROM sheet_rows)""",
    list("01234"),
)
