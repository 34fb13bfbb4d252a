"""DuckDB reference queries for the kernel, naive Bayes and exact search jobs."""

from tablewright.plans.inputs_sql import VALID_VECTORS, complete


def _sum_over_features(term: str) -> str:
    return (
        "("
        + " + ".join(
            term.format(u=f"features[{i}]", v=f"v.features[{i}]") for i in range(1, 7)
        )
        + ")"
    )


_KERNELS = f"""(
    SELECT vec_id, v.landmark_id, v.alpha, v.side, {_sum_over_features("{u} * {v}")} AS k_linear,
           pow(k_linear + 1, 3) AS k_polynomial, exp(-{_sum_over_features("pow({u} - {v}, 2)")}) AS k_gaussian,
           exp(-{_sum_over_features("abs({u} - {v})")}) AS k_custom
    FROM (SELECT *, unnest((SELECT list(l) FROM landmarks l WHERE {complete("l.features", 6)})) AS v
          FROM {VALID_VECTORS}))"""

KERNEL_MATRIX = f"SELECT * EXCLUDE (alpha, side) FROM {_KERNELS}"

SVM_SCORE = f"""
    SELECT vec_id, kernel, 0.25 + coalesce(sum(alpha * side * k) FILTER (alpha > 0.05), 0) AS margin,
           CASE WHEN margin >= 0 THEN 1 ELSE -1 END AS prediction
    FROM (SELECT *, unnest(['linear', 'polynomial', 'gaussian']) AS kernel,
                 unnest([k_linear, k_polynomial, k_gaussian]) AS k FROM {_KERNELS})
    GROUP BY vec_id, kernel"""

GAUSSIAN_NB_CLASSIFY = f"""
    WITH cells AS (SELECT vec_id, label, unnest(range(6)) AS axis, unnest(features) AS x FROM {VALID_VECTORS}),
    labelled AS (SELECT * FROM cells WHERE label IS NOT NULL),
    fit AS (
        SELECT label AS class, axis, count(*) AS n, avg(x) AS mean,
               var_pop(x) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(x) AS v FROM labelled GROUP BY axis)) AS spread
        FROM labelled GROUP BY label, axis),
    scores AS (
        SELECT vec_id, class, ln(max(n)) - sum(ln(spread) + pow(x - mean, 2) / spread) / 2 AS score
        FROM cells JOIN fit USING (axis) GROUP BY vec_id, class)
    SELECT vec_id, min(class) FILTER (behind = 0) AS prediction, 1 / sum(exp(behind)) AS probability
    FROM (SELECT *, score - max(score) OVER (PARTITION BY vec_id) AS behind FROM scores) GROUP BY vec_id"""

SEARCH_EMBEDDINGS_EXACTLY = f"""
WITH vectors AS (SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings WHERE {complete("embedding", 64)}),
distances AS (
    SELECT query.vec_id, other.vec_id AS neighbour_id, list_distance(query.vector, other.vector) AS distance
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbour_id)::INT AS place,
       neighbour_id, distance
FROM distances
QUALIFY place <= 10
"""
