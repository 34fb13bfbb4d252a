"""DuckDB reference queries for the regression jobs that have a simple closed-form solution."""

from tablewright.plans.inputs_sql import all_finite, finite_or_null

_FITTED = f"""
    WITH used AS (
        SELECT *, wave >= 2018 AS is_test FROM wage_survey
        WHERE wave IS NOT NULL AND {all_finite("lwage", "iq", "schooling")}),
    moments AS (
        SELECT avg(iq) AS a, avg(schooling) AS b, avg(lwage) AS y, var_pop(iq) AS aa, var_pop(schooling) AS bb,
               covar_pop(iq, schooling) AS ab, covar_pop(iq, lwage) AS ay, covar_pop(schooling, lwage) AS yb
        FROM used WHERE NOT is_test)
    SELECT person_id, is_test, {finite_or_null("experience")} AS experience,
           (SELECT y + ((iq - a) * (ay * bb - yb * ab) + (schooling - b) * (yb * aa - ay * ab))
                       / nullif(aa * bb - ab * ab, 0) FROM moments) AS fitted,
           lwage AS observed
    FROM used"""
HOLDOUT_RESIDUALS = (
    f"SELECT * EXCLUDE observed, observed - fitted AS residual FROM ({_FITTED})"
)
