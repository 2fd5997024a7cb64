"""DuckDB reference queries for the `upkeep` jobs, using full recomputation."""

from halfstar.plans.common_sql import (
    FEED_CTES,
    FIT_CTES,
    MOVIE_ENTRIES,
    DATASET_CTES,
    predictions_sql,
)

MERGED_CATALOGUE = f"""
WITH {MOVIE_ENTRIES}
SELECT n.*, CASE
    WHEN o.movie_id IS NULL THEN 'inserted'
    WHEN n.title IS DISTINCT FROM o.title OR n.genres IS DISTINCT FROM o.genres THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM merged_movies n LEFT JOIN movies o ON o.movie_id = n.movie_id
"""

CURRENT_RATINGS = f"""
WITH {DATASET_CTES}, {FEED_CTES}
SELECT user_id, movie_id, rating, rated_at, event_id
FROM (FROM usable_events UNION ALL BY NAME FROM train)
QUALIFY rating IS NOT NULL AND row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1
"""

FOLDED_IN_USERS = f"""
WITH {FIT_CTES}, {FEED_CTES},
residuals AS (
    SELECT user_id, residual, false AS is_new FROM after_movie
    UNION ALL SELECT user_id, rating - p_movie, true FROM {predictions_sql("new_ratings")})
SELECT user_id, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new,
       b_user AS b_user_old, sum(residual) / (count(*) + 5) AS b_user_new
FROM residuals LEFT JOIN user_effect USING (user_id) GROUP BY user_id, b_user HAVING n_new > 0
"""

REFRESHED_CELLS = f"""
WITH {FIT_CTES}, {MOVIE_ENTRIES},
sides AS (
    SELECT user_id, residual, r.genres IS DISTINCT FROM m.genres AS moved,
           unnest([r.genres, m.genres]) AS genres, unnest([false, true]) AS is_new
    FROM after_user r LEFT JOIN merged_movies m USING (movie_id))
SELECT user_id, genres,
       count(*) FILTER (NOT is_new) AS n_old,
       sum(residual) FILTER (NOT is_new) / (n_old + 9) AS b_old,
       count(*) FILTER (is_new) AS n_new, sum(residual) FILTER (is_new) / (n_new + 9) AS b_new
FROM sides GROUP BY user_id, genres HAVING bool_or(moved)
"""
