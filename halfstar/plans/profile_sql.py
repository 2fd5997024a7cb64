"""DuckDB reference queries for the jobs in `profile`."""

from halfstar.plans.common_sql import MOVIE_LABELS, DATASET_CTES

RATING_VALUE_COUNTS = """
SELECT label, (SELECT count(*) FROM ratings WHERE rating = CAST(label AS DOUBLE)) AS n
FROM (VALUES ('0'), ('3')) asked(label)
"""

GENRE_MENTIONS = """
SELECT label, (SELECT count(*) FROM ratings JOIN movies USING (movie_id)
               WHERE contains(genres, label)) AS n
FROM (VALUES ('Drama'), ('Comedy'), ('Thriller'), ('Romance')) asked(label)
"""

TOP_TITLES = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, title NULLS LAST) AS INTEGER) AS place,
       title, count(*) AS n
FROM ratings LEFT JOIN movies USING (movie_id) GROUP BY title QUALIFY place <= 6
"""

TOP_RATINGS = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, rating NULLS LAST) AS INTEGER) AS place,
       rating, count(*) AS n
FROM ratings GROUP BY rating QUALIFY place <= 6
"""

WHOLE_STAR_COUNTS = "SELECT rating - floor(rating) = 0 AS whole, count(*) AS n FROM ratings GROUP BY ALL"

TABLE_SHAPE = """
SELECT count(*) AS "rows", CAST(6 AS BIGINT) AS "columns",
       count(DISTINCT [movie_id]) AS movies, count(DISTINCT [user_id]) AS users
FROM ratings
"""

PROFILE_METRICS = f"""
SELECT measure, '' AS label, 0 AS place, n
FROM (UNPIVOT ({TABLE_SHAPE}) ON COLUMNS(*) INTO NAME measure VALUE n)
UNION ALL SELECT 'rating_equals', label, 0, n FROM ({RATING_VALUE_COUNTS})
UNION ALL SELECT 'genre', label, 0, n FROM ({GENRE_MENTIONS})
UNION ALL SELECT 'top_title', title, place, n FROM ({TOP_TITLES})
UNION ALL SELECT 'top_rating', printf('%.2f', rating), place, n FROM ({TOP_RATINGS})
UNION ALL SELECT 'whole', CAST(whole AS VARCHAR), 0, n FROM ({WHOLE_STAR_COUNTS})
"""


def summary_sql(relation: str) -> str:
    """Build a one-row summary subquery over valid ratings enriched with title and genres."""

    def activity_stats_sql(entity: str) -> str:
        return f"""
        (SELECT min(n) FROM per_{entity}) AS {entity}_min,
        (SELECT max(n) FROM per_{entity}) AS {entity}_max,
        (SELECT n FROM per_{entity} GROUP BY n ORDER BY count(*) DESC, n LIMIT 1)
            AS {entity}_mode"""

    return f"""(
    WITH per_user AS (SELECT user_id, count(*) AS n FROM {relation} GROUP BY ALL),
    per_movie AS (SELECT movie_id, title, count(*) AS n FROM {relation} GROUP BY ALL)
    SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
        count(DISTINCT movie_id) AS n_movies, count(DISTINCT [genres]) AS n_genres,
        avg(rating) AS mu,
        round_even(100 * (1 - n_ratings / nullif(n_users * n_movies, 0)), 1) AS sparsity,
        {activity_stats_sql("user")}, {activity_stats_sql("movie")},
        (SELECT title FROM per_movie ORDER BY n DESC, movie_id DESC LIMIT 1) AS most_rated,
        (SELECT title FROM per_movie ORDER BY n, movie_id LIMIT 1) AS least_rated
    FROM {relation})"""


RATING_SUMMARY = f"WITH {DATASET_CTES} SELECT * FROM {summary_sql('train')}"

USER_ACTIVITY = f"""
WITH {DATASET_CTES}
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       row_number() OVER (ORDER BY count(*), user_id) AS place
FROM train GROUP BY user_id
"""

MOVIE_ACTIVITY = f"""
WITH {DATASET_CTES}
SELECT movie_id, title, count(*) AS n, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, median(rating) AS median_rating,
       stddev_samp(rating) AS sd_rating, row_number() OVER (ORDER BY count(*), movie_id) AS place
FROM train GROUP BY movie_id, title
"""

ACTIVITY_DECILES = f"""
WITH {DATASET_CTES},
ids AS (
    SELECT 'user' AS entity, user_id AS id, count(*) AS n, sum(rating) AS total
    FROM train GROUP BY user_id
    UNION ALL SELECT 'movie', movie_id, count(*), sum(rating) FROM train GROUP BY movie_id),
placed AS (
    SELECT *, CAST(10 * (row_number() OVER (PARTITION BY entity ORDER BY n DESC, id) - 1)
                   // count(*) OVER (PARTITION BY entity) + 1 AS INTEGER) AS decile
    FROM ids)
SELECT entity, decile, count(*) AS n_ids, min(n) AS min_n, max(n) AS max_n,
       CAST(sum(n) AS BIGINT) AS n_ratings, sum(n) / (SELECT count(*) FROM train) AS rating_share,
       sum(sum(n)) OVER (PARTITION BY entity ORDER BY decile) / (SELECT count(*) FROM train)
           AS cumulative_share,
       sum(total) / sum(n) AS mean_rating
FROM placed GROUP BY entity, decile
"""

CELL_SUPPORT = f"""
WITH {DATASET_CTES}
SELECT count(*) AS n_cells, count(*) FILTER (n = 1) AS n_singletons,
       coalesce(max(n), 0) AS largest_cell, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings
FROM (SELECT count(*) AS n FROM train GROUP BY user_id, genres)
"""

GENRE_PROFILE = f"""
WITH {DATASET_CTES}, {MOVIE_LABELS}
SELECT genre, count(DISTINCT l.movie_id) AS n_movies, count(DISTINCT m.genres) AS n_combinations,
       count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating
FROM genre_labels LEFT JOIN movie_labels l USING (genre)
LEFT JOIN movies m ON m.movie_id = l.movie_id LEFT JOIN train t ON t.movie_id = l.movie_id
GROUP BY genre
"""
