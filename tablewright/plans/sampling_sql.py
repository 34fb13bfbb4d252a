"""DuckDB reference queries for the sampling jobs that do not use randomness."""

from tablewright.plans.inputs_sql import all_finite

WAGE_LINES_BY_SECTOR = f"""
    WITH lines AS (
        SELECT sector, wave, count(*) AS n_rows, avg(schooling) AS x, avg(lwage) AS y,
               CASE WHEN min(schooling) < max(schooling) THEN regr_slope(lwage, schooling) END AS slope
        FROM wage_survey WHERE {all_finite("schooling", "lwage")} GROUP BY sector, wave)
    SELECT sector, wave, unnest(['intercept', 'slope']) AS term, n_rows, unnest([y - slope * x, slope]) AS estimate
    FROM lines"""
