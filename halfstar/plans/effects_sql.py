"""DuckDB SQL equivalents of the jobs in `effects`."""

from halfstar.plans.common_sql import (
    AGE,
    FIT_CTES,
    LABEL_EFFECT,
    MOVIE_LABELS,
    predictions_sql,
    rmse,
)

MOVIE_EFFECTS = f"""
WITH {FIT_CTES} SELECT movie_id, n_movie AS n, basic_movie AS b_basic, b_movie FROM movie_effect
"""

USER_EFFECTS = f"""
WITH {FIT_CTES} SELECT user_id, n_user AS n, basic_user AS b_basic, b_user FROM user_effect
"""

GENRE_EFFECTS = f"""
WITH {FIT_CTES} SELECT user_id, genres, n_genre AS n, basic_genre AS b_basic, b_genre FROM genre_effect
"""

SINGLE_GENRE_EFFECTS = (
    f"WITH {FIT_CTES}, {MOVIE_LABELS}, {LABEL_EFFECT} SELECT * FROM label_effect"
)

RESIDUALS = f"""
WITH {FIT_CTES}
SELECT user_id, movie_id, genres, rating, rating - mu AS residual_mean,
       rating - p_movie AS residual_movie, rating - p_user AS residual_user,
       rating - prediction AS residual_genre
FROM {predictions_sql("train")}
"""

AGE_EFFECTS = f"""
WITH {FIT_CTES},
ages AS (
    SELECT {AGE} AS age, count(*) AS n, sum(rating - prediction) / (count(*) + 9) AS b_age
    FROM {predictions_sql("train")} GROUP BY ALL),
errors AS (SELECT {AGE} AS age, rating - prediction AS error FROM {predictions_sql("validation")})
SELECT age, n, b_age, count(error) AS n_scored, {rmse("error")} AS rmse_before,
       {rmse("error - b_age")} AS rmse_after
FROM ages LEFT JOIN errors USING (age) WHERE age IS NOT NULL GROUP BY ALL
"""
