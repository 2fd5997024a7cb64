"""DuckDB reference queries for the jobs in `quality`."""

from halfstar.plans.common_sql import AGE, MOVIE_LABELS, RELEASE_YEAR, DATASET_CTES

PARSED_CATALOGUE = rf"""
WITH {MOVIE_LABELS},
listed AS (
    SELECT movie_id, list(genre ORDER BY genre) FILTER (known) AS known_labels,
           list(genre ORDER BY genre) FILTER (NOT known) AS unknown_labels
    FROM (SELECT *, genre IN (SELECT genre FROM genre_labels) AS known FROM pieces)
    WHERE genre <> '' GROUP BY movie_id)
SELECT movie_id, trim(regexp_replace(title, '\([0-9]{{4}}\) *$', ''), ' ') AS bare_title,
       {RELEASE_YEAR} AS release_year,
       coalesce(known_labels, []) AS known_labels, coalesce(unknown_labels, []) AS unknown_labels,
       count(title) OVER (PARTITION BY title) AS n_same_title
FROM movies LEFT JOIN listed USING (movie_id)
"""

RATING_QUALITY_CHECKS = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS n_rows,
       count(*) - count(user_id) AS null_user, count(*) - count(r.movie_id) AS null_movie,
       count(*) - count(rating) AS null_rating, count(*) - count(rated_at) AS null_time,
       count(*) FILTER (rating NOT BETWEEN 0 AND 5) AS off_scale,
       count(*) FILTER (rating BETWEEN 0 AND 5 AND 2 * rating <> floor(2 * rating)) AS off_step,
       count(r.movie_id) - count(m.movie_id) AS unlisted,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS extra_copies,
       (SELECT count(*) FROM (
            SELECT 1 FROM {table} WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
            GROUP BY user_id, movie_id HAVING count(*) > 1)) AS repeated_pairs,
       count(*) FILTER ({AGE} < 0) AS before_release
FROM {table} r LEFT JOIN movies m ON m.movie_id = r.movie_id
""" for table in ("ratings", "tuning_ratings", "validation_ratings"))

HOLDOUT_FAIRNESS = f"WITH {DATASET_CTES}" + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS n,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM train)) AS n_new_user,
       count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM train)) AS n_new_movie,
       (SELECT count(*) FROM {cte} h ANTI JOIN train t
        ON t.user_id = h.user_id AND t.genres IS NOT DISTINCT FROM h.genres) AS n_new_cell,
       (SELECT count(*) FROM {cte} SEMI JOIN train USING (user_id, movie_id)) AS n_shared_pair,
       avg(rating) - (SELECT avg(rating) FROM train) AS mean_shift,
       CASE WHEN count(*) > 0 AND EXISTS (FROM train) THEN (
           SELECT sum(abs(difference)) / 2 FROM (
               SELECT sum(weight) AS difference FROM (
                   SELECT rating, 1 / count(*) OVER () AS weight FROM {cte}
                   UNION ALL SELECT rating, -1 / count(*) OVER () FROM train)
               GROUP BY rating)) END AS distribution_gap
FROM {cte}
""" for table, cte in (("tuning_ratings", "tune"), ("validation_ratings", "validation"))
)

RERATING_CONSISTENCY = f"""
WITH {DATASET_CTES},
steps AS (
    SELECT user_id, movie_id, rating - lag(rating) OVER pair AS change,
           (epoch_us(rated_at) - epoch_us(lag(rated_at) OVER pair)) // 86400000000 AS days
    FROM (SELECT DISTINCT * FROM train WHERE rated_at IS NOT NULL)
    WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY rated_at, rating))
SELECT CASE WHEN days < 1 THEN 'day' WHEN days < 30 THEN 'month' WHEN days < 365 THEN 'year'
            ELSE 'longer' END AS gap,
       count(*) AS n, count(DISTINCT (user_id, movie_id)) AS n_pairs, avg(change) AS mean_change,
       sqrt(avg(change * change)) AS rms_change,
       avg(CAST(round(abs(change), 9) <= 1 AS INTEGER)) AS within_one_share
FROM steps WHERE change IS NOT NULL GROUP BY gap
"""
