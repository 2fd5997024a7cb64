"""DuckDB reference queries for the `serving` jobs. Top-N lists are computed by brute force."""

from halfstar.plans.common_sql import FIT_CTES, MOVIE_LABELS, predictions_sql
from halfstar.plans.tuning_sql import TUNED_CTES

TERMS = """
SELECT 'movie' AS term, movie_id, CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS VARCHAR) AS genres,
       n_movie AS n, CAST(2 AS DOUBLE) AS lam, b_movie AS estimate
FROM movie_effect
UNION ALL SELECT 'user', NULL, user_id, NULL, n_user, 5, b_user FROM user_effect
UNION ALL SELECT 'genre', NULL, user_id, genres, n_genre, 9, b_genre FROM genre_effect
UNION ALL SELECT 'mu', NULL, NULL, NULL, count(*), 0, avg(rating) FROM train HAVING count(*) > 0
"""

MODEL_TERMS = f"WITH {FIT_CTES} {TERMS}"

VALIDATION_PREDICTIONS = f"""
WITH {FIT_CTES}
SELECT user_id, movie_id, rating, rated_at, mu AS p_mean, mu + b_movie AS p_movie,
       mu + b_movie + b_user AS p_user, mu + b_movie + b_user + coalesce(b_genre, 0) AS p_genre
FROM {predictions_sql("validation")}
"""

BEST_MOVIES = f"""
WITH {FIT_CTES}, {MOVIE_LABELS},
lists AS (FROM movie_labels UNION ALL SELECT movie_id, '(all)' FROM movie_effect),
scores AS (SELECT movie_id, n_movie AS n, (FROM mean) + b_movie AS score FROM movie_effect)
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id)
            AS INTEGER) AS place,
       movie_id, title, n, score
FROM lists JOIN scores USING (movie_id) LEFT JOIN movies USING (movie_id) QUALIFY place <= 10
"""

RECOMMENDATIONS = f"""
WITH {FIT_CTES},
offered AS (
    SELECT user_id, unnest((SELECT list(movie_id) FROM movie_effect)) AS movie_id FROM user_effect),
unrated AS (
    SELECT user_id, movie_id, genres
    FROM offered JOIN movies USING (movie_id) ANTI JOIN train USING (user_id, movie_id))
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id)
            AS INTEGER) AS place,
       movie_id, prediction
FROM {predictions_sql("unrated")} QUALIFY place <= 10
"""

TUNED_RECOMMENDATIONS = f"""
WITH {TUNED_CTES},
offered AS (
    SELECT user_id, b AS b_user, unnest((SELECT list(movie_id) FROM movie_effect)) AS movie_id
    FROM user_effect),
unrated AS (FROM offered JOIN movies USING (movie_id) ANTI JOIN dev USING (user_id, movie_id)),
scored AS (
    SELECT r.user_id, movie_id, title, m.b AS b_movie, b_user, coalesce(g.b, 0) AS b_genre,
           (SELECT avg(rating) FROM dev) + m.b + b_user + coalesce(g.b, 0) AS prediction
    FROM unrated r JOIN movie_effect m USING (movie_id)
    LEFT JOIN genre_effect g ON g.user_id = r.user_id AND g.genres IS NOT DISTINCT FROM r.genres)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id)
            AS INTEGER) AS place,
       * EXCLUDE (user_id)
FROM scored QUALIFY place <= 10
"""

RECOMMENDATION_QUALITY = f"""
WITH {FIT_CTES},
listed AS (SELECT movie_id, genres FROM movie_effect JOIN movies USING (movie_id)),
offered AS (
    SELECT user_id, unnest((SELECT list(movie_id) FROM listed)) AS movie_id FROM user_effect),
unrated AS (FROM offered JOIN listed USING (movie_id) ANTI JOIN train USING (user_id, movie_id)),
liked AS (
    SELECT user_id, movie_id, 1 / count(*) OVER (PARTITION BY user_id) AS share
    FROM unrated SEMI JOIN (FROM validation WHERE rating >= 4) USING (user_id, movie_id)),
lists AS (
    FROM (SELECT user_id, movie_id, unnest(['model', 'popularity']) AS recommender,
                 unnest([round(prediction, 9), n_movie]) AS score
          FROM {predictions_sql("unrated")})
    QUALIFY 10 >= row_number() OVER (
        PARTITION BY recommender, user_id ORDER BY score DESC, movie_id)),
sizes AS (
    SELECT unnest(['model', 'popularity']) AS recommender,
           (SELECT count(DISTINCT user_id) FROM liked) AS n_users,
           (SELECT count(*) FROM listed) AS n_movies)
SELECT recommender, n_users, count(share) AS n_hits,
       n_hits / nullif(10 * n_users, 0) AS precision_at_10,
       coalesce(sum(share), 0) / nullif(n_users, 0) AS recall_at_10,
       count(DISTINCT movie_id) AS n_recommended, n_recommended / nullif(n_movies, 0) AS coverage
FROM sizes LEFT JOIN lists USING (recommender) LEFT JOIN liked USING (user_id, movie_id)
GROUP BY recommender, n_users, n_movies
"""

RANKED_REQUESTS = f"""
WITH {FIT_CTES},
asked AS (
    SELECT DISTINCT request_id, user_id, movie_id, genres
    FROM score_requests LEFT JOIN movies USING (movie_id) WHERE movie_id IS NOT NULL)
SELECT request_id, user_id, movie_id, prediction,
       EXISTS (FROM train t WHERE t.user_id = p.user_id AND t.movie_id = p.movie_id)
           AS already_rated,
       CAST(row_number() OVER (PARTITION BY request_id, user_id
                               ORDER BY round(prediction, 9) DESC, movie_id) AS INTEGER) AS place
FROM {predictions_sql("asked")} p
"""

NEIGHBOURS = """
entries AS (
    SELECT user_id, movie_id, avg(residual) AS x,
           sqrt(sum(avg(residual) ^ 2) OVER (PARTITION BY movie_id)) AS length
    FROM after_user GROUP BY user_id, movie_id QUALIFY length >= 1e-9),
cosines AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
           sum(a.x * b.x / a.length / b.length) AS similarity
    FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL),
neighbours AS (FROM cosines WHERE n_common >= 5 AND round(similarity, 9) > 0)"""

SIMILAR_MOVIES = f"""
WITH {FIT_CTES}, {NEIGHBOURS}
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id
                               ORDER BY round(similarity, 9) DESC, neighbour_id)
            AS INTEGER) AS place,
       neighbour_id, n_common, similarity
FROM neighbours QUALIFY place <= 10
"""
