"""DuckDB reference query for the `deliveries` job, recomputing its result from scratch."""

from halfstar.plans.common_sql import (
    EFFECT_CTES,
    FEED_CTES,
    MOVIE_ENTRIES,
    RATING_FIELDS,
    valid,
)
from halfstar.plans.serving_sql import TERMS

UPDATED_MODEL_TERMS = f"""
WITH {FEED_CTES}, {RATING_FIELDS}, {MOVIE_ENTRIES},
standing AS (
    SELECT user_id, movie_id, rating
    FROM (FROM usable_events UNION ALL BY NAME FROM {valid("ratings")}
          UNION ALL BY NAME FROM rating_fields WHERE reason IS NULL)
    QUALIFY rating IS NOT NULL AND row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1),
train AS (FROM standing LEFT JOIN merged_movies USING (movie_id)),
{EFFECT_CTES}
{TERMS}
"""
