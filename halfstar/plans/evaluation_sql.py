"""DuckDB SQL equivalents of the jobs in `evaluation`."""

from halfstar.plans.common_sql import (
    FIT_CTES,
    LABEL_EFFECT,
    MOVIE_LABELS,
    DATASET_CTES,
    predictions_sql,
    rmse,
)

_SCORED_CTES = f"{FIT_CTES}, scored AS {predictions_sql('validation')}, warm AS (FROM scored WHERE warm)"


def _errors_sql(table: str, **predictions: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS model, {rmse(f'rating - ({prediction})')} AS rmse, "
        f"count(*) AS n_scored FROM {table}"
        for name, prediction in predictions.items()
    )


VALIDATION_ERRORS = f"""
WITH {_SCORED_CTES}
SELECT *, 'RMSE of ' || model || ' = ' || coalesce(printf('%.5f', rmse), 'n/a') AS line
FROM ({_errors_sql("warm", mean="mu", movie="p_movie", user="p_user", genre="prediction")})
"""

BASIC_AND_REGULARIZED = f"WITH {_SCORED_CTES} " + _errors_sql(
    "warm",
    mean="mu",
    movie_basic="mu + basic_movie",
    movie="p_movie",
    user_basic="p_movie + basic_user",
    user="p_user",
    genre_basic="p_user + coalesce(basic_genre, 0)",
    genre="prediction",
)

GENRE_MODEL_ERRORS = f"""
WITH {_SCORED_CTES}, {MOVIE_LABELS}, {LABEL_EFFECT},
summed AS (
    SELECT *, (SELECT coalesce(sum(b_label), 0)
               FROM label_effect e JOIN movie_labels l USING (genre)
               WHERE e.user_id = s.user_id AND l.movie_id = s.movie_id) AS b_labels
    FROM scored s)
{_errors_sql("summed", none="p_user", combination="prediction", labels="p_user + b_labels")}
"""

ERROR_BY_SUPPORT = f"""
WITH {_SCORED_CTES},
supported AS (
    SELECT *, unnest(['movie', 'user', 'genre']) AS effect,
           coalesce(unnest([n_movie, n_user, n_genre]), 0) AS support
    FROM scored)
SELECT effect, list_max([b FOR b IN [0, 1, 2, 5, 20, 200] IF b <= support]) AS support_from,
       count(*) AS n, {rmse("rating - prediction")} AS rmse, {rmse("rating - mu")} AS rmse_mean
FROM supported GROUP BY effect, support_from
"""

CALIBRATION = f"""
WITH {_SCORED_CTES},
banded AS (
    SELECT *, (SELECT 2 * round_even({rmse("rating - prediction")}, 1) FROM warm) AS error_band
    FROM warm)
SELECT floor(2 * prediction) / 2 AS bin_from, count(*) AS n, avg(prediction) AS mean_prediction,
       avg(rating) AS mean_rating, {rmse("rating - prediction")} AS rmse, error_band,
       avg(CAST(abs(rating - prediction) <= error_band AS INTEGER)) AS within_band_share
FROM banded GROUP BY bin_from, error_band
"""

RANKING_QUALITY = f"""
WITH {_SCORED_CTES},
pairs AS (
    SELECT user_id, movie_id, coalesce(n_movie, 0) AS n, coalesce(b_movie, 0) AS b,
           coalesce(b_genre, 0) AS g, avg(rating) AS gain
    FROM scored GROUP BY ALL),
placed AS (
    SELECT user_id, ranker, gain,
           row_number() OVER (PARTITION BY user_id, ranker ORDER BY round(score, 9) DESC, movie_id)
               AS place,
           row_number() OVER (PARTITION BY user_id, ranker ORDER BY gain DESC) AS ideal
    FROM (SELECT *, unnest(['popularity', 'movie', 'genre']) AS ranker,
                 unnest([n, b, b + g]) AS score FROM pairs)),
users AS (
    SELECT ranker, sum(gain / log2(place + 1)) FILTER (place <= 10)
                   / sum(gain / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg
    FROM placed GROUP BY user_id, ranker HAVING count(*) > 1 AND max(gain) > 0)
SELECT ranker, count(ndcg) AS n_users, avg(ndcg) AS ndcg
FROM (VALUES ('popularity'), ('movie'), ('genre')) rankers(ranker) LEFT JOIN users USING (ranker)
GROUP BY ranker
"""

BACKTEST = f"""
WITH {DATASET_CTES},
years AS (
    SELECT DISTINCT CAST(year(rated_at) AS INTEGER) AS test_year FROM train
    WHERE year(rated_at) > (SELECT min(year(rated_at)) FROM train)),
after_mean AS (
    SELECT test_year, user_id, movie_id, genres, year(rated_at) < test_year AS fitted,
           rating - avg(rating) FILTER (fitted) OVER (PARTITION BY test_year) AS e0
    FROM train JOIN years ON year(rated_at) <= test_year),
after_movie AS (
    SELECT *, count(*) FILTER (fitted) OVER w AS n_movie,
           e0 - coalesce(sum(e0) FILTER (fitted) OVER w, 0) / (n_movie + 2) AS e1
    FROM after_mean WINDOW w AS (PARTITION BY test_year, movie_id)),
after_user AS (
    SELECT *, count(*) FILTER (fitted) OVER w AS n_user,
           e1 - coalesce(sum(e1) FILTER (fitted) OVER w, 0) / (n_user + 5) AS e2
    FROM after_movie WINDOW w AS (PARTITION BY test_year, user_id)),
after_genre AS (
    SELECT *, count(*) FILTER (fitted) OVER w AS n_genre,
           e2 - coalesce(sum(e2) FILTER (fitted) OVER w, 0) / (n_genre + 9) AS e3
    FROM after_user WINDOW w AS (PARTITION BY test_year, user_id, genres))
SELECT test_year, (SELECT count(*) FROM train WHERE year(rated_at) < test_year) AS n_train,
       count(*) AS n_test, count(*) FILTER (n_movie = 0 OR n_user = 0) AS n_cold,
       {rmse("e0")} AS rmse_mean, {rmse("e1")} AS rmse_movie, {rmse("e2")} AS rmse_user,
       {rmse("e3")} AS rmse_genre
FROM after_genre WHERE NOT fitted GROUP BY test_year
"""
