"""DuckDB batch SQL equivalent of the streaming job in `outcomes`, run over both full tables."""

from halfstar.plans.common_sql import FEED_CTES

REQUEST_OUTCOMES = f"""
WITH {FEED_CTES}
SELECT DISTINCT request_id, requested_at, event_id, user_id, movie_id, rating, rated_at
FROM score_requests JOIN new_ratings USING (user_id, movie_id)
WHERE NOT late AND rated_at BETWEEN requested_at AND requested_at + INTERVAL 7 DAY
"""
