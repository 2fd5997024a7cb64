"""DuckDB reference queries for the jobs in `report`."""

from halfstar.plans.common_sql import DATASET_CTES
from halfstar.plans.profile_sql import summary_sql
from halfstar.plans.trends_sql import loess_sql
from halfstar.plans.tuning_sql import TUNED_CTES

ACTIVITY_CURVES = f"""
WITH {DATASET_CTES},
ids AS (
    SELECT 'user' AS entity, count(*) AS n FROM train GROUP BY user_id
    UNION ALL SELECT 'movie', count(*) FROM train GROUP BY movie_id)
SELECT entity, n, count(*) AS frequency, n < 200 AS charted,
       row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, n) = 1 AS is_mode
FROM ids GROUP BY entity, n
"""

TUNING_CURVES = f"""
WITH {TUNED_CTES}, charted AS (SELECT * EXCLUDE (eligible) FROM curves WHERE eligible)
SELECT * FROM {loess_sql("charted", "stage", "lam", "rmse")}
"""

_STAGES_CTE = """
stages AS (
    SELECT stage, max(lam) FILTER (chosen) AS "lambda",
           round_even(max(rmse) FILTER (lam = 0), 5) AS rmse_zero,
           round_even(min(rmse), 5) AS rmse_best
    FROM curves GROUP BY stage)"""

STAGE_SUMMARY = f"WITH {TUNED_CTES}, {_STAGES_CTE} SELECT * FROM stages"

REPORT_METRICS = f"""
WITH {TUNED_CTES}, {_STAGES_CTE},
overview AS (SELECT * REPLACE (round_even(mu, 4) AS mu) FROM {summary_sql("dev")})
SELECT metric, number, CAST(NULL AS VARCHAR) AS title
FROM (SELECT CAST(COLUMNS(* EXCLUDE (most_rated, least_rated)) AS DOUBLE) FROM overview)
UNPIVOT INCLUDE NULLS (number FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'most_rated', NULL, most_rated FROM overview
UNION ALL SELECT 'least_rated', NULL, least_rated FROM overview
UNION ALL SELECT 'lambda_' || stage, "lambda", NULL FROM stages
UNION ALL SELECT 'rmse_zero_' || stage, rmse_zero, NULL FROM stages
UNION ALL SELECT 'rmse_best_' || stage, rmse_best, NULL FROM stages
UNION ALL SELECT 'rmse_' || stage, round_even(rmse, 4), NULL FROM errors
UNION ALL SELECT 'error_band', 2 * round_even(rmse, 1), NULL FROM errors WHERE stage = 'genre'
"""
