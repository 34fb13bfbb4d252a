"""DuckDB reference queries for the feature engineering jobs."""

from tablewright.plans.inputs_sql import days_before_2019, finite_or_null

_NUMERIC_COLUMNS = (
    "iq kww schooling experience tenure weekly_hours children savings lwage".split()
)
_SURVEY_RESPONSES = f"(SELECT person_id, {', '.join(f'{finite_or_null(name)} AS {name}' for name in _NUMERIC_COLUMNS)} FROM wage_survey)"

DAYS_SINCE = f"""
    SELECT row_id, {days_before_2019("listed")} AS listed, {days_before_2019("updated")} AS updated FROM listings"""

SIGNED_TRANSFORM = f"""
    SELECT person_id, sign(savings) * ln(nullif(abs(savings), 0)) AS savings_log,
           sign(savings) * ln(1 + abs(savings)) AS savings_log1p,
           sign(tenure) * ln(nullif(abs(tenure), 0)) AS tenure_log
    FROM {_SURVEY_RESPONSES}"""

CUSTOM_TRANSFORM = f"""
    SELECT person_id, 1 / (1 + exp(-savings / 100)) AS savings_transformation,
           1 / (1 + exp(-weekly_hours / 100)) AS weekly_hours_transformation
    FROM {_SURVEY_RESPONSES}"""

INTERACTION_AND_POWER_TERMS = f"""
    SELECT person_id, {finite_or_null("schooling * children")} AS a_times_b, {finite_or_null("schooling + children")} AS a_plus_b,
           {finite_or_null("schooling / nullif(children, 0)")} AS a_over_b,
           {finite_or_null("try(pow(schooling, children))")} AS a_power_b,
           {finite_or_null("1 / nullif(schooling * children, 0)")} AS reciprocal,
           experience AS experience_1, {finite_or_null("pow(experience, 2)")} AS experience_2,
           {finite_or_null("pow(experience, 3)")} AS experience_3,
           tenure AS tenure_1, {finite_or_null("pow(tenure, 2)")} AS tenure_2
    FROM {_SURVEY_RESPONSES}"""

ONE_HOT = """
    WITH cells AS (
        SELECT *, replace(lower(value), ' ', '_') AS level
        FROM (SELECT row_id, unnest(['grade', 'deal', 'heating', 'city']) AS column_name,
                     unnest([grade, deal, heating, city]) AS value FROM listings)),
    encoded AS (
        SELECT column_name, list_sort(list_distinct(list(level))) AS levels
        FROM cells GROUP BY column_name HAVING count(DISTINCT value) < 10)
    SELECT row_id, column_name, column_name || '_dummy_' || level AS dummy,
           (list_position(levels, level) - 1)::INT AS dummy_no, len(levels)::INT AS n_levels
    FROM cells JOIN encoded USING (column_name)"""

_ORDINAL_COLUMNS = ["grade", "deal", "heating", "qty", "city"]
_ORDINAL_CODE_EXPRS = ", ".join(
    f"""CASE WHEN (SELECT count(DISTINCT {name}) FROM listings) <= 20
             THEN (dense_rank() OVER (ORDER BY first_{name}) - 1)::INT END AS {name}"""
    for name in _ORDINAL_COLUMNS
)
_FIRST_SEEN_EXPRS = ", ".join(
    f"min(row_id) OVER (PARTITION BY {name}) AS first_{name}"
    for name in _ORDINAL_COLUMNS
)
ORDINAL_ENCODE = f"SELECT row_id, {_ORDINAL_CODE_EXPRS} FROM (SELECT row_id, {_FIRST_SEEN_EXPRS} FROM listings)"

ORDINAL_ENCODE_UNCAPPED = """
    SELECT row_id, dense_rank() OVER (ORDER BY first_seller) - 1 AS seller_id,
           dense_rank() OVER (ORDER BY first_property) - 1 AS ref_code
    FROM (SELECT row_id, min(row_id) OVER (PARTITION BY seller_id) AS first_seller,
                 min(row_id) OVER (PARTITION BY ref_code) AS first_property FROM listings)"""

LABEL_CODES = """
    SELECT vec_id, label_index, CASE WHEN label_index = 0 THEN -1 WHEN label_index > 0 THEN 1 END AS side,
           label AS decoded
    FROM feature_vectors
    LEFT JOIN (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_index
               FROM feature_vectors WHERE label IS NOT NULL GROUP BY label) USING (label)"""

_Z_SCORE_EXPRS = ", ".join(
    f"({name} - avg({name}) OVER ()) / nullif(stddev_samp({name}) OVER (), 0) AS {name}"
    for name in ("iq", "kww", "savings", "lwage")
)
STANDARDIZE_SAMPLE = f"SELECT person_id, {_Z_SCORE_EXPRS} FROM {_SURVEY_RESPONSES}"

STANDARDIZE_POPULATION = f"""
    SELECT person_id, iq, kww, (a - avg(a) OVER ()) / coalesce(nullif(stddev_pop(a) OVER (), 0), 1) AS iq_s,
           (b - avg(b) OVER ()) / coalesce(nullif(stddev_pop(b) OVER (), 0), 1) AS kww_s
    FROM (SELECT *, {finite_or_null("iq")} AS a, {finite_or_null("kww")} AS b FROM wage_survey)"""

QUANTILE_BIN = f"""
    WITH sorted AS (
        SELECT list(lwage ORDER BY lwage) AS v, count(*) - 1 AS top FROM {_SURVEY_RESPONSES} WHERE lwage IS NOT NULL),
    steps AS (SELECT j, v[top * j // 10 + 1] AS low, v[(top * j + 9) // 10 + 1] AS high, top * j % 10 / 10 AS rest
              FROM (SELECT *, unnest(range(11)) AS j FROM sorted)),
    cut AS (SELECT *, (SELECT list(low + (high - low) * rest ORDER BY j) FROM steps) AS edges FROM {_SURVEY_RESPONSES})
    SELECT person_id,
           CASE WHEN lwage IS NOT NULL THEN len(list_filter(edges[2:10], lambda edge: edge < lwage))::INT END AS bin,
           edges[bin + 1] AS lower_edge, edges[bin + 2] AS upper_edge
    FROM cut"""
