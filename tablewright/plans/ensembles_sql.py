"""DuckDB reference queries for the score blending jobs."""

from tablewright.plans.inputs_sql import CLASSES, complete


def _weighted_members_sql(score_col: str) -> str:
    return f"""(
        SELECT case_id, {score_col}, w FROM model_scores
        JOIN (SELECT model, median(cv_score) AS w FROM model_rounds WHERE isfinite(cv_score) GROUP BY model)
        USING (model) WHERE w > 0 AND {complete(score_col, 4)})"""


ENSEMBLE_VOTE = f"""
    SELECT case_id, sum(voters)::INT AS n_voters, first(said ORDER BY round(total, 10) DESC, said) AS prediction,
           max(total) / sum(total) AS vote_share
    FROM (SELECT case_id, {CLASSES}[list_position(probability, list_max(probability))] AS said,
                 count(*) AS voters, sum(w) AS total
          FROM {_weighted_members_sql("probability")} GROUP BY ALL)
    GROUP BY case_id"""

ENSEMBLE_PROBABILITY = f"""
    SELECT case_id, count(*)::INT AS n_members,
           sum(w * probability[1]) / sum(w) AS p_a, sum(w * probability[2]) / sum(w) AS p_b,
           sum(w * probability[3]) / sum(w) AS p_c, sum(w * probability[4]) / sum(w) AS p_d
    FROM {_weighted_members_sql("probability")} GROUP BY case_id"""

ENSEMBLE_MARGIN = f"""
    SELECT case_id, class_label, count(*)::INT AS n_members, sum(w * own) / sum(w) AS margin
    FROM (SELECT case_id, w, unnest({CLASSES}) AS class_label, unnest(margin) AS own FROM {_weighted_members_sql("margin")})
    GROUP BY case_id, class_label"""
