"""DuckDB reference queries for the `trends` jobs."""

from halfstar.plans.common_sql import AGE, MOVIE_LABELS, DATASET_CTES

MONTHLY_TREND = f"""
WITH {DATASET_CTES},
dated AS (
    SELECT *, CAST(date_trunc('month', rated_at) AS DATE) AS month_start,
           min(rated_at) OVER (PARTITION BY user_id) = rated_at AS is_first
    FROM train WHERE rated_at IS NOT NULL)
SELECT month_start, count(*) AS n, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (is_first) AS n_new_users, avg(rating) AS mean_rating,
       avg(CAST(rating = floor(rating) AS INTEGER)) AS whole_share,
       sum(sum(rating)) OVER last_year / sum(count(*)) OVER last_year AS trailing_mean
FROM dated GROUP BY month_start
WINDOW last_year AS (ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
"""


def loess_sql(curves: str, by: str, x: str, y: str) -> str:
    """Build a subquery that adds a `smoothed` column (local quadratic fit) to `curves`."""
    return f"""(
    WITH offsets AS (
        SELECT a.{by}, a.{x}, b.{x} - a.{x} AS d, b.{y} AS y,
               row_number() OVER (PARTITION BY a.{by}, a.{x} ORDER BY abs(b.{x} - a.{x})) AS nth,
               count(*) OVER (PARTITION BY a.{by}, a.{x}) AS k
        FROM {curves} a JOIN {curves} b USING ({by})),
    reaches AS (
        SELECT *, max(if(nth = floor(0.75 * k), abs(d), NULL)) OVER (PARTITION BY {by}, {x}) AS h
        FROM offsets),
    moments AS (
        SELECT {by}, {x}, sum(w) AS s0, sum(w * u) AS s1, sum(w * u ^ 2) AS s2,
               sum(w * u ^ 3) AS s3, sum(w * u ^ 4) AS s4,
               sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u ^ 2 * y) AS t2
        FROM (SELECT *, d / h AS u, (1 - abs(u) ^ 3) ^ 3 AS w FROM reaches WHERE abs(d) < h)
        GROUP BY {by}, {x} HAVING count(*) >= 3)
    SELECT c.*,
           (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2))
           / (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2))
           AS smoothed
    FROM {curves} c LEFT JOIN moments USING ({by}, {x}))"""


TREND_BY_AGE = f"""
WITH {DATASET_CTES}, {MOVIE_LABELS},
curves AS (
    SELECT genre, {AGE} AS age, count(*) AS n, avg(rating) AS mean_rating
    FROM train JOIN movie_labels USING (movie_id) WHERE {AGE} >= 0 GROUP BY ALL)
SELECT * FROM {loess_sql("curves", "genre", "age", "mean_rating")}
"""
