"""DuckDB SQL equivalents of the jobs in `holdout`."""

from halfstar.plans.common_sql import DATASET_CTES

QUANTILE_STRATA = f"""
WITH {DATASET_CTES},
quartiles AS (
    SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS cuts
    FROM train),
placed AS (
    SELECT rating, cuts,
           CAST(greatest(len([cut FOR cut IN cuts IF cut < rating]), 1) AS INTEGER) AS stratum
    FROM (SELECT rating, (SELECT cuts FROM quartiles) AS cuts FROM train))
SELECT stratum, cuts[stratum] AS lower_bound, coalesce(cuts[stratum + 1], cuts[1]) AS upper_bound,
       count(*) AS n, avg(rating) AS mean_rating, (count(*) + 9) // 10 AS quota
FROM placed GROUP BY ALL
"""

REPAIRED_HOLDOUT = """
WITH judged AS (
    SELECT *, EXISTS (SELECT 1 FROM ratings r WHERE r.user_id IS NOT DISTINCT FROM v.user_id)
          AND EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id IS NOT DISTINCT FROM v.movie_id)
          AS warm
    FROM validation_ratings v)
SELECT *, 'dev' AS subset, false AS moved FROM ratings
UNION ALL
SELECT * EXCLUDE (warm), if(warm, 'validation', 'dev'), NOT warm FROM judged
"""
