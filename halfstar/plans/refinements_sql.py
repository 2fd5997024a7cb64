"""DuckDB reference queries for `refinements`, using brute force over each user's movie pairs."""

from halfstar.plans.common_sql import FIT_CTES, predictions_sql, rmse
from halfstar.plans.serving_sql import NEIGHBOURS

NEIGHBOUR_PREDICTIONS = f"""
WITH {FIT_CTES}, {NEIGHBOURS},
residuals AS (
    SELECT user_id, movie_id AS neighbour_id, avg(rating - prediction) AS residual
    FROM {predictions_sql("train")} GROUP BY ALL),
asked AS (SELECT *, true AS is_tuning FROM tune UNION ALL SELECT *, false FROM validation),
sums AS (
    SELECT user_id, movie_id, count(*) AS n, sum(similarity) AS closeness,
           sum(similarity * residual) AS evidence
    FROM (SELECT DISTINCT user_id, movie_id FROM asked)
    JOIN neighbours USING (movie_id) JOIN residuals USING (user_id, neighbour_id) GROUP BY ALL),
penalties AS (SELECT unnest([0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1])::DOUBLE AS lam),
scored AS (
    SELECT is_tuning, user_id, movie_id, rating, p.prediction AS baseline,
           coalesce(n, 0) AS n_neighbours, lam,
           p.prediction + coalesce(evidence / (closeness + lam), 0) AS prediction
    FROM {predictions_sql("asked")} p LEFT JOIN sums USING (user_id, movie_id), penalties),
errors AS (
    SELECT lam, {rmse("rating - prediction")} AS rmse FROM scored WHERE is_tuning GROUP BY lam)
SELECT * EXCLUDE is_tuning FROM scored
WHERE NOT is_tuning AND lam = (
    SELECT lam FROM penalties LEFT JOIN errors USING (lam) ORDER BY round(rmse, 12), lam LIMIT 1)
"""

# Clustering cannot be expressed in SQL, so assignments come from `segments` (user_id, cluster_id).
SEGMENT_ERRORS = f"""
WITH {FIT_CTES},
likings AS (
    SELECT cluster_id, genres, sum(residual) / (count(*) + 9) AS liking
    FROM after_user JOIN segments USING (user_id) GROUP BY ALL),
asked AS (SELECT *, true AS is_tuning FROM tune UNION ALL SELECT *, false FROM validation),
scored AS (
    SELECT is_tuning, user_id, rating - prediction AS error,
           if(n_genre IS NULL, liking, NULL) AS lent
    FROM {predictions_sql("asked")} p LEFT JOIN segments s USING (user_id)
    LEFT JOIN likings l ON l.cluster_id = s.cluster_id AND l.genres IS NOT DISTINCT FROM p.genres),
chosen AS (
    SELECT tenths / 10 AS weight FROM range(11) t(tenths) LEFT JOIN scored ON is_tuning
    GROUP BY tenths
    ORDER BY round({rmse("error - tenths / 10 * coalesce(lent, 0)")}, 12), weight LIMIT 1)
SELECT user_id, cluster_id, weight, count(error) AS n_scored, count(lent) AS n_filled,
       {rmse("error")} AS rmse_before, {rmse("error - weight * coalesce(lent, 0)")} AS rmse_after
FROM segments LEFT JOIN (FROM scored WHERE NOT is_tuning) USING (user_id), chosen
GROUP BY user_id, cluster_id, weight
"""
