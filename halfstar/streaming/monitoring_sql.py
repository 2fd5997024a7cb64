"""DuckDB batch SQL equivalents of the streaming jobs in `monitoring`, run over the full feed."""

from halfstar.plans.common_sql import FEED_CTES, FIT_CTES, DATASET_CTES, predictions_sql

LIVE_MOVIE_EFFECTS = f"""
WITH {DATASET_CTES}, {FEED_CTES},
used AS (
    SELECT movie_id, rating, event_id, avg(rating) OVER () AS mu
    FROM (FROM train UNION ALL BY NAME FROM new_ratings))
SELECT movie_id, count(*) AS n, count(event_id) AS n_feed, mu,
       sum(rating - mu) / (count(*) + 2) AS b_movie
FROM used GROUP BY movie_id, mu
"""

SCORED_EVENTS = f"""
WITH {FIT_CTES}, {FEED_CTES}
SELECT event_id, user_id, movie_id, rating, prediction, NOT warm AS cold
FROM {predictions_sql("new_ratings")}
"""

DAILY_ERRORS = f"""
WITH {FIT_CTES}, {FEED_CTES}
SELECT CAST(rated_at AS DATE) AS rating_date, count(*) FILTER (NOT late) AS n,
       count(*) FILTER (late) AS n_late,
       sqrt(avg((rating - prediction) ^ 2) FILTER (NOT late)) AS rmse,
       avg(rating - prediction) FILTER (NOT late) AS mean_error
FROM {predictions_sql("new_ratings")} WHERE rated_at IS NOT NULL GROUP BY rating_date
"""
