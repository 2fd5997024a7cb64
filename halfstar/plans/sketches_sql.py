"""DuckDB reference queries for the exact values that the `sketches` jobs approximate."""

from halfstar.plans.common_sql import MOVIE_LABELS, DATASET_CTES

EXACT_CARDINALITIES = f"WITH {DATASET_CTES}" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(DISTINCT [genres]) AS n_genres,
       count(DISTINCT (user_id, genres)) AS n_cells, count(DISTINCT (user_id, movie_id)) AS n_pairs
FROM {relation}
"""
    for name, relation in {
        "ratings": "train",
        "tuning_ratings": "tune",
        "validation_ratings": "validation",
        "all": "(FROM train UNION ALL FROM tune UNION ALL FROM validation)",
    }.items()
)

EXACT_AUDIENCES = f"""
WITH {DATASET_CTES}, {MOVIE_LABELS},
numbered AS (
    SELECT *, CAST(year(rated_at) AS INTEGER) AS rating_year, row_number() OVER () AS number
    FROM train WHERE rated_at IS NOT NULL)
SELECT genre, rating_year, count(DISTINCT number) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM numbered JOIN movie_labels USING (movie_id)
GROUP BY CUBE (genre, rating_year) HAVING count(*) > 0
"""

FREQUENT_TITLES = """
SELECT title, count(*) AS n_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
FROM ratings JOIN movies USING (movie_id) WHERE title IS NOT NULL
GROUP BY title QUALIFY n_estimate >= 0.0015 * n_total
"""
