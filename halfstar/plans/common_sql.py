"""CTEs and SQL fragments shared by the DuckDB reference queries.

The queries implement the definitions row by row and are not optimized for performance.
"""


def valid(table: str) -> str:
    """Build a subquery of a table's valid ratings, joined to the movie title and genres."""
    return f"""(
    SELECT r.*, m.title, m.genres FROM {table} r LEFT JOIN movies m USING (movie_id)
    WHERE r.user_id IS NOT NULL AND r.movie_id IS NOT NULL AND r.rating BETWEEN 0 AND 5)"""


def rmse(error_expr: str) -> str:
    """Build the SQL for the root mean square of an error expression."""
    return f"sqrt(avg(pow({error_expr}, 2)))"


def predictions_sql(relation: str) -> str:
    """Build a subquery adding the `FIT_CTES` model's terms and its prediction after each stage."""
    return f"""(
    SELECT r.*, mu, n_movie, b_movie, basic_movie, n_user, b_user, basic_user,
           n_genre, b_genre, basic_genre,
           mu + coalesce(b_movie, 0) AS p_movie,
           p_movie + coalesce(b_user, 0) AS p_user,
           p_user + coalesce(b_genre, 0) AS prediction,
           b_movie IS NOT NULL AND b_user IS NOT NULL AS warm
    FROM (SELECT *, (SELECT mu FROM mean) AS mu FROM {relation}) r
    LEFT JOIN movie_effect m ON m.movie_id = r.movie_id
    LEFT JOIN user_effect u ON u.user_id = r.user_id
    LEFT JOIN genre_effect g ON g.user_id = r.user_id AND g.genres IS NOT DISTINCT FROM r.genres)"""


DATASET_CTES = f"""
train AS {valid("ratings")},
tune AS {valid("tuning_ratings")},
validation AS {valid("validation_ratings")}"""

EFFECT_CTES = """
mean AS (SELECT avg(rating) AS mu FROM train),
after_mean AS (SELECT *, rating - (SELECT mu FROM mean) AS residual FROM train),
movie_effect AS (
    SELECT movie_id, count(*) AS n_movie, avg(residual) AS basic_movie,
           sum(residual) / (count(*) + 2) AS b_movie
    FROM after_mean GROUP BY ALL),
after_movie AS (
    SELECT r.* REPLACE (residual - b_movie AS residual)
    FROM after_mean r JOIN movie_effect USING (movie_id)),
user_effect AS (
    SELECT user_id, count(*) AS n_user, avg(residual) AS basic_user,
           sum(residual) / (count(*) + 5) AS b_user
    FROM after_movie GROUP BY ALL),
after_user AS (
    SELECT r.* REPLACE (residual - b_user AS residual)
    FROM after_movie r JOIN user_effect USING (user_id)),
genre_effect AS (
    SELECT user_id, genres, count(*) AS n_genre, avg(residual) AS basic_genre,
           sum(residual) / (count(*) + 9) AS b_genre
    FROM after_user GROUP BY ALL)"""

FIT_CTES = f"{DATASET_CTES}, {EFFECT_CTES}"

MOVIE_LABELS = """
pieces AS (
    SELECT DISTINCT movie_id, trim(piece, ' ') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)),
movie_labels AS (SELECT * FROM pieces SEMI JOIN genre_labels USING (genre))"""

LABEL_EFFECT = """
label_effect AS (
    SELECT user_id, genre, count(*) AS n, sum(residual) / (count(*) + 9) AS b_label
    FROM after_user JOIN movie_labels USING (movie_id) GROUP BY ALL)"""

RELEASE_YEAR = r"try_cast(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INTEGER)"

AGE = f"CAST(year(rated_at) - {RELEASE_YEAR} AS INTEGER)"

FEED_CTES = f"""
events AS (SELECT DISTINCT * FROM rating_feed),
new_ratings AS (
    SELECT *, received_at > rated_at + INTERVAL 7 DAY AS late
    FROM {valid("events")} WHERE event_kind = 'rate'),
usable_events AS (
    SELECT user_id, movie_id, event_id, rated_at, rating FROM new_ratings
    UNION ALL
    SELECT user_id, movie_id, event_id, rated_at, NULL FROM events
    WHERE event_kind = 'retract' AND user_id IS NOT NULL AND movie_id IS NOT NULL)"""

RATING_FIELDS = r"""
judged_lines AS (
    SELECT *, CASE
        WHEN trim(text, ' ') = '' THEN 'blank'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], ' *[0-9]{1,18} *') THEN 'user_id'
        WHEN NOT regexp_full_match(f[2], ' *[0-9]{1,18} *') THEN 'movie_id'
        WHEN NOT regexp_full_match(f[3], ' *[0-9]+(\.[0-9]+)? *') THEN 'rating'
        WHEN NOT coalesce(try_cast(f[3] AS DOUBLE) <= 5, false) THEN 'rating_range'
        WHEN NOT regexp_full_match(f[4], ' *[0-9]{1,10} *') THEN 'timestamp' END AS reason
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS text, string_split(text, '::') AS f
          FROM rating_lines)),
rating_fields AS (
    SELECT line_id, file_name, line, reason,
           CAST(good[1] AS BIGINT) AS user_id, CAST(good[2] AS BIGINT) AS movie_id,
           CAST(good[3] AS DOUBLE) AS rating,
           make_timestamp(CAST(good[4] AS BIGINT) * 1000000) AS rated_at
    FROM (SELECT *, CASE WHEN reason IS NULL THEN f END AS good FROM judged_lines))"""

MOVIE_ENTRIES = r"""
movie_entries AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(f[1], ' *[0-9]{1,18} *') THEN CAST(f[1] AS BIGINT) END
               AS movie_id,
           coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), '::') AS f FROM movie_lines)),
merged_movies AS (
    SELECT movie_id, title, genres
    FROM (SELECT * FROM movie_entries UNION ALL BY NAME SELECT * FROM movies)
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC NULLS LAST) = 1)"""
