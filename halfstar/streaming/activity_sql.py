"""DuckDB batch SQL equivalents of the streaming jobs in `activity`, run over the full feed."""

from halfstar.plans.common_sql import FEED_CTES

LATEST_RATINGS = f"""
WITH {FEED_CTES}
SELECT *, rating IS NULL AS retracted, count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
FROM usable_events
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1
"""

SESSIONS = f"""
WITH {FEED_CTES},
marked AS (
    SELECT *, rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)
                         + INTERVAL 30 MINUTE AS after_pause
    FROM new_ratings WHERE NOT late),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM marked)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n,
       avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM numbered GROUP BY user_id, sitting
"""

WEEKLY_TOP_TITLES = f"""
WITH {FEED_CTES},
weekly AS (
    SELECT title, rating, CAST(rated_at AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS week_start
    FROM new_ratings WHERE NOT late AND title IS NOT NULL)
SELECT week_start,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, title) AS INTEGER)
           AS place,
       title, count(*) AS n, avg(rating) AS mean_rating
FROM weekly GROUP BY week_start, title QUALIFY place <= 6
"""
