"""DuckDB reference queries for the model evaluation jobs."""

from tablewright.plans.inputs_sql import (
    CLASSES,
    MODEL_PREDICTIONS,
    VALID_VECTORS,
    complete,
)

CLASSIFY_OR_ABSTAIN = f"""
    SELECT case_id, model, list_max(probability) AS top_probability, top_probability > 0.5 AS classified,
           CASE WHEN classified THEN {CLASSES}[list_position(probability, top_probability)] END AS prediction
    FROM model_scores WHERE {complete("probability", 4)}"""


def _threshold_sweep_sql(thresholds: list[float]) -> str:
    return f"""
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY rate DESC NULLS LAST, threshold) = 1 AS is_best
        FROM (SELECT model, list_position({thresholds}::DOUBLE[], threshold) AS threshold_no, threshold,
                     count(*) AS n_rows, count(*) FILTER (top > threshold) AS n_classified,
                     count(*) FILTER (top > threshold AND said = label) AS n_correct,
                     n_correct / nullif(n_classified, 0) AS rate, n_correct / n_rows AS rate_all
              FROM (SELECT *, unnest({thresholds}::DOUBLE[]) AS threshold FROM {MODEL_PREDICTIONS})
              GROUP BY model, threshold)"""


THRESHOLD_SWEEP = _threshold_sweep_sql([0.25, 0.4, 0.5, 0.6, 0.8, 0.9, 1.0])

CONFUSION_MATRIX = f"""
    SELECT model, CASE WHEN top > threshold THEN said ELSE 'unclassified' END AS predicted, threshold,
           count(*) FILTER (label = 'a') AS actual_a, count(*) FILTER (label = 'b') AS actual_b,
           count(*) FILTER (label = 'c') AS actual_c, count(*) FILTER (label = 'd') AS actual_d
    FROM {MODEL_PREDICTIONS} JOIN ({_threshold_sweep_sql([0.4, 0.5, 0.6, 0.8])}) USING (model) WHERE is_best GROUP BY ALL"""

ACCURACY_AND_PRECISION = f"""
    SELECT model, count(*) AS n_rows, avg((said = label)::INT) AS accuracy,
           avg(coalesce(share_right, 0)) AS weighted_precision
    FROM {MODEL_PREDICTIONS}
    LEFT JOIN (SELECT model, said AS label, avg((said = j.label)::INT) AS share_right
               FROM {MODEL_PREDICTIONS} j GROUP BY model, said) USING (model, label)
    GROUP BY model"""

LOG_LOSS = f"""
    SELECT model, count(*) AS n_rows, sum(loss) AS total_loss, avg(loss) AS mean_loss,
           sum(loss * w) / sum(w) AS weighted_loss
    FROM (SELECT model, CASE WHEN isfinite(weight) AND weight > 0 THEN weight END AS w,
                 list_transform(probability, lambda p: least(greatest(p, 1e-15), 1 - 1e-15)) AS clipped,
                 -ln(clipped[list_position({CLASSES}, label)] / list_sum(clipped)) AS loss
          FROM {MODEL_PREDICTIONS})
    GROUP BY model"""


def _top_decile_lift_sql(scores_query: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, count(*) // 10 AS targeted, count(*) FILTER (hit AND place <= n // 10) AS hits,
               avg(hit::INT) AS prior, hits / nullif(targeted * prior, 0) AS lift
        FROM (SELECT *, row_number() OVER (PARTITION BY {group_keys} ORDER BY score DESC, id) AS place,
                     count(*) OVER (PARTITION BY {group_keys}) AS n FROM ({scores_query}))
        GROUP BY {group_keys}"""


LIFT_SCORE = _top_decile_lift_sql(
    f"""SELECT model, case_id AS id, unnest({CLASSES}) AS target_class, unnest(scores) AS score,
               label = target_class AS hit
        FROM (SELECT *, if(count(probability) OVER (PARTITION BY model) > 0, probability, margin) AS scores
              FROM model_scores)
        WHERE label IN ('a', 'b', 'c', 'd') AND {complete("scores", 4)}""",
    "model, target_class",
)

CUSTOM_ESTIMATOR_LIFT = _top_decile_lift_sql(
    f"""WITH cells AS (SELECT vec_id AS id, label, unnest(range(6)) AS axis, unnest(features) AS x
                       FROM {VALID_VECTORS} WHERE label IS NOT NULL)
        SELECT id, target_label, label = target_label AS hit, -list_sum(list(pow(x - mean, 2) ORDER BY axis)) AS score
        FROM cells JOIN (SELECT label AS target_label, axis, avg(x) AS mean FROM cells GROUP BY ALL) USING (axis)
        GROUP BY ALL""",
    "target_label",
)
