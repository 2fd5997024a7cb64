"""Jobs avoid redundant joins on large tables."""

import re

from halfstar.plans import deliveries, effects, evaluation, upkeep
from halfstar.sources.dataset import Dataset
from halfstar.sources.store import Store
from tests.compare import get_physical_plan

USER_GENRES_JOIN = re.compile(r"Join \[user_id#\w+, coalesce\(genres")


def test_backtest_does_not_join_user_genre_aggregates(spark, odd):
    assert not USER_GENRES_JOIN.search(
        get_physical_plan(evaluation.backtest_by_year(spark, odd))
    )


def test_age_effect_joins_genre_effect_once_for_both_tables(spark, odd, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_physical_plan(effects.effect_movie_age(spark, odd))
    assert len(USER_GENRES_JOIN.findall(plan)) == 1
    assert "/ratings.parquet" in plan and "/validation_ratings.parquet" in plan


def test_refit_does_not_merge_upserts_on_every_pass(spark, odd, monkeypatch):
    dataset = Dataset(spark, odd)
    store = Store(spark)
    original_fit = deliveries.fit_model
    plans = []
    table = upkeep.get_rating_table(dataset, store)
    table.upsert(table.read().limit(3), ["user_id", "movie_id"])

    def record_plan_and_fit(ratings, *stages, **options):
        plans.append(get_physical_plan(ratings))
        return original_fit(ratings, *stages, **options)

    monkeypatch.setattr(deliveries, "fit_model", record_plan_and_fit)
    deliveries._refit(dataset, store, "changed")
    assert "Join" in get_physical_plan(table.read()) and "Join" not in plans[0]
