"""DuckDB reference queries for the `tuning` jobs, with a separate fit for every penalty."""

from halfstar.plans.common_sql import DATASET_CTES, rmse

# Stage name -> (previous stage, grouping keys).
_STAGES = {
    "movie": ("mean", "movie_id"),
    "user": ("movie", "user_id"),
    "genre": ("user", "user_id, genres"),
}

_JOIN_CONDITIONS = {
    "movie": "e.movie_id = r.movie_id",
    "user": "e.user_id = r.user_id",
    "genre": "e.user_id = r.user_id AND e.genres IS NOT DISTINCT FROM r.genres",
}


def _curve(cte_name: str, stage: str, grid: str) -> str:
    """Build CTEs that compute a stage's tuning RMSE for each penalty in `grid`."""
    eligible, join_type = (
        ("lam > 0", "LEFT JOIN") if stage == "genre" else ("true", "JOIN")
    )
    prev_stage, keys = _STAGES[stage]
    return f"""
{cte_name}_trials AS (SELECT *, CAST(unnest({grid}) AS DOUBLE) AS lam FROM after_{prev_stage}),
{cte_name}_errors AS (
    SELECT r.lam, {rmse("residual - coalesce(b, 0)")} AS rmse, count(*) AS n_scored
    FROM {cte_name}_trials r {join_type} (
        SELECT {keys}, lam, sum(residual) / (count(*) + lam) AS b
        FROM {cte_name}_trials WHERE NOT held GROUP BY {keys}, lam) e
    ON {_JOIN_CONDITIONS[stage]} AND e.lam = r.lam
    WHERE held GROUP BY r.lam),
{cte_name} AS MATERIALIZED (
    SELECT lam, rmse, coalesce(n_scored, 0) AS n_scored, {eligible} AS eligible,
           row_number() OVER (ORDER BY eligible DESC, round(rmse, 13), lam) = 1 AS chosen
    FROM (SELECT CAST(unnest({grid}) AS DOUBLE) AS lam) LEFT JOIN {cte_name}_errors USING (lam))"""


def _stage(stage: str, grid: str, lam: float | None = None) -> str:
    """Build a stage's curve, effect and residual CTEs, refitting at `lam` or the best penalty."""
    prev_stage, keys = _STAGES[stage]
    penalty = f"(SELECT lam FROM {stage}_curve WHERE chosen)" if lam is None else lam
    return f"""{_curve(f"{stage}_curve", stage, grid)},
{stage}_effect AS (
    SELECT {keys}, sum(residual) / (count(*) + {penalty}) AS b FROM after_{prev_stage} GROUP BY {keys}),
after_{stage} AS (
    SELECT r.* REPLACE (residual - b AS residual)
    FROM after_{prev_stage} r JOIN {stage}_effect e ON {_JOIN_CONDITIONS[stage]})"""


def _probing_stage_sql(stage: str, step: float) -> str:
    """Build the `_stage` CTEs for a fine grid between the best coarse grid point's neighbours."""
    return f"""{_curve(f"{stage}_probes", stage, "[0, 1, 2, 4, 8, 16, 32, 64]")},
{stage}_range AS (
    SELECT [i * {step} FOR i IN generate_series((low / {step})::INT, (high / {step})::INT)] AS lams
    FROM (SELECT chosen, lag(lam, 1, lam) OVER w AS low, lead(lam, 1, lam) OVER w AS high
          FROM {stage}_probes WINDOW w AS (ORDER BY lam))
    WHERE chosen),
{_stage(stage, f"(SELECT lams FROM {stage}_range)")},
{stage}_points AS (
    SELECT '{stage}' AS stage, lam, rmse, true AS in_range, chosen FROM {stage}_curve
    UNION ALL SELECT '{stage}', lam, rmse, false, false
    FROM {stage}_probes ANTI JOIN {stage}_curve USING (lam))"""


_DEV_CTES = f"""{DATASET_CTES},
dev AS (SELECT *, false AS held FROM train UNION ALL SELECT *, true FROM tune),
after_mean AS (SELECT *, rating - (SELECT avg(rating) FROM dev) AS residual FROM dev)"""


def _tuning_sql(lam_movie: float | None = None, lam_user: float | None = None) -> str:
    return f"""{_DEV_CTES},
{_stage("movie", "[i / 2 FOR i IN range(11)]", lam_movie)},
{_stage("user", "range(11)", lam_user)},
{_stage("genre", "[0, 6, 7, 8, 9, 10, 11, 12]")}"""


_RESULT_CTES = f"""
curves AS (
    SELECT 'movie' AS stage, * FROM movie_curve
    UNION ALL SELECT 'user', * FROM user_curve
    UNION ALL SELECT 'genre', * FROM genre_curve),
validated AS (
    SELECT e0, e0 - m.b AS e1, e1 - u.b AS e2, e2 - coalesce(e.b, 0) AS e3
    FROM (SELECT *, rating - (SELECT avg(rating) FROM dev) AS e0 FROM validation) r
    JOIN movie_effect m ON m.movie_id = r.movie_id
    JOIN user_effect u ON u.user_id = r.user_id LEFT JOIN genre_effect e ON {_JOIN_CONDITIONS["genre"]}),
errors AS (
    SELECT unnest(['mean', 'movie', 'user', 'genre']) AS stage, unnest(errors) AS rmse, n_scored
    FROM (SELECT [{rmse("e0")}, {rmse("e1")}, {rmse("e2")}, {rmse("e3")}] AS errors,
                 count(*) AS n_scored FROM validated))"""

TUNED_CTES = f"{_tuning_sql()}, {_RESULT_CTES}"

LAMBDA_RANGES = f"""
WITH {_DEV_CTES}, {_probing_stage_sql("movie", 0.5)}, {_probing_stage_sql("user", 1)},
{_probing_stage_sql("genre", 1)}, {_RESULT_CTES}
SELECT stage, lam, p.rmse AS tuning_rmse, in_range, chosen,
       chosen AND lam IN (64, if(stage = 'genre', 1, 0)) AS at_edge,
       CASE WHEN chosen THEN e.rmse END AS validation_rmse
FROM (FROM movie_points UNION ALL FROM user_points UNION ALL FROM genre_points) p
JOIN errors e USING (stage)
"""

TUNED_MODEL_ERRORS = f"""
WITH {TUNED_CTES}
SELECT stage, lam, c.rmse AS tuning_rmse, e.rmse AS validation_rmse, e.n_scored
FROM errors e LEFT JOIN (SELECT * FROM curves WHERE chosen) c USING (stage)
"""

_CHOSEN = "chosen AND rmse IS NOT NULL AS chosen"

MOVIE_CURVE = (
    f"WITH {_tuning_sql()} SELECT lam, rmse, n_scored, {_CHOSEN} FROM movie_curve"
)

USER_CURVE = (
    f"WITH {_tuning_sql(2)} SELECT lam, rmse, n_scored, {_CHOSEN} FROM user_curve"
)

GENRE_CURVE = f"WITH {_tuning_sql(2, 5)} SELECT * REPLACE ({_CHOSEN}) FROM genre_curve"

JOINT_GRID = f"""
WITH {DATASET_CTES},
grid AS (
    SELECT i, CAST([0, 2, 5][i // 9 + 1] AS DOUBLE) AS lam_movie,
           CAST([0, 5, 10][i // 3 % 3 + 1] AS DOUBLE) AS lam_user,
           CAST([6, 9, 12][i % 3 + 1] AS DOUBLE) AS lam_genre
    FROM range(27) points(i)),
trials AS (
    SELECT *, unnest(range(27)) AS i, rating - (SELECT avg(rating) FROM train) AS e0
    FROM (SELECT user_id, movie_id, genres, rating, true AS fitted FROM train
          UNION ALL SELECT user_id, movie_id, genres, rating, false FROM tune)),
after_movie AS (
    SELECT *, e0 - coalesce(sum(e0) FILTER (fitted) OVER w
                            / (count(*) FILTER (fitted) OVER w + lam_movie), 0) AS e1
    FROM trials JOIN grid USING (i) WINDOW w AS (PARTITION BY i, movie_id)),
after_user AS (
    SELECT *, e1 - coalesce(sum(e1) FILTER (fitted) OVER w
                            / (count(*) FILTER (fitted) OVER w + lam_user), 0) AS e2
    FROM after_movie WINDOW w AS (PARTITION BY i, user_id)),
after_genre AS (
    SELECT i, fitted, e2 - coalesce(sum(e2) FILTER (fitted) OVER w
                                    / (count(*) FILTER (fitted) OVER w + lam_genre), 0) AS e3
    FROM after_user WINDOW w AS (PARTITION BY i, user_id, genres)),
errors AS (
    SELECT i, {rmse("e3")} AS rmse, count(*) AS n FROM after_genre WHERE NOT fitted GROUP BY i)
SELECT lam_movie, lam_user, lam_genre, rmse, coalesce(n, 0) AS n_scored,
       rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 13), i) = 1 AS chosen
FROM grid LEFT JOIN errors USING (i)
"""
