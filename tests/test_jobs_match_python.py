"""Check jobs against plain Python reference implementations on ties, nulls and boundary values."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import partial
from itertools import pairwise, product
from statistics import fmean, median, stdev
from typing import NamedTuple

import numpy as np
import pytest

from halfstar.jobs import JOBS
from halfstar.operators.model import RangeSearch
from halfstar.sources.models import load_model
from halfstar.sources.store import Store
from tests.brute import PlainModel, parse_genre_labels, root_mean_square
from tests.compare import assert_rows_equal
from tests.tables import EDGE_CASE_LABELS, EDGE_CASE_MOVIES, generate_edge_case_tables

TITLES = {movie: title for movie, title, _ in EDGE_CASE_MOVIES}
GENRES = {movie: genres for movie, _, genres in EDGE_CASE_MOVIES}
YEAR_PATTERN = re.compile(r"\(([0-9]{4})\) *\Z")


class Rating(NamedTuple):
    user: int | None
    movie: int | None
    stars: float | None
    time: datetime | None

    @property
    def cell(self) -> tuple:
        return self.user, GENRES.get(self.movie)

    @property
    def labels(self) -> set[str]:
        return parse_genre_labels(GENRES.get(self.movie), EDGE_CASE_LABELS)

    @property
    def age(self) -> int | None:
        year = YEAR_PATTERN.search(TITLES.get(self.movie) or "")
        return year and self.time and self.time.year - int(year[1])


TABLES = generate_edge_case_tables()
RAW_RATINGS = {
    name: [Rating(*row) for row in TABLES[name]]
    for name in TABLES
    if name.endswith("ratings")
}
VALID_RATINGS = {
    name: [row for row in rows if None not in row[:3] and 0 <= row.stars <= 5]
    for name, rows in RAW_RATINGS.items()
}
FITTED, TUNING, HELD = VALID_RATINGS.values()
MODEL = PlainModel(FITTED, GENRES)

EXPECTED = {}


def expected(definition):
    EXPECTED[definition.__name__] = definition
    return definition


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[getattr(row, key) if isinstance(key, str) else key(row)].append(row)
    return groups


def stars(rows) -> list[float]:
    return [row.stars for row in rows]


def distinct(rows, field: str) -> int:
    return len(group_rows(rows, field))


def residual(row: Rating, depth: int = 3, model: PlainModel = MODEL) -> float:
    return row.stars - model.mu - sum(model.terms(row.user, row.movie)[:depth])


def rank_top_six(values) -> list[tuple]:
    counts = Counter(values)
    ranked = sorted(counts, key=lambda value: (-counts[value], value is None, value))
    return [(value, rank, counts[value]) for rank, value in enumerate(ranked[:6], 1)]


@expected
def audit_ratings():
    for name, rows in RAW_RATINGS.items():
        ratings = [row.stars for row in rows if row.stars is not None]
        pair_counts = Counter(row[:2] for row in rows if None not in row[:2])
        yield (
            *(name, len(rows)),
            *(column.count(None) for column in zip(*rows)),
            sum(not 0 <= value <= 5 for value in ratings),
            sum(0 <= value <= 5 and value % 0.5 != 0 for value in ratings),
            sum(row.movie not in [None, *TITLES] for row in rows),
            len(rows) - len(set(map(repr, rows))),
            sum(n > 1 for n in pair_counts.values()),
            sum((row.age or 0) < 0 for row in rows),
        )


@expected
def audit_holdout():
    for name in ("tuning_ratings", "validation_ratings"):
        rows, train_pairs = VALID_RATINGS[name], {row[:2] for row in FITTED}
        seen = {field: group_rows(FITTED, field) for field in ("user", "movie", "cell")}
        unseen_counts = (
            sum(getattr(row, field) not in seen[field] for row in rows)
            for field in seen
        )
        holdout, train = stars(rows), stars(FITTED)
        l1_distance = sum(
            abs(holdout.count(v) / len(holdout) - train.count(v) / len(train))
            for v in {*holdout, *train}
        )
        n_overlapping = sum(row[:2] in train_pairs for row in rows)
        yield name, len(rows), *unseen_counts, n_overlapping, fmean(holdout) - fmean(
            train
        ), l1_distance / 2


@expected
def parse_catalogue():
    for movie, title, genres in EDGE_CASE_MOVIES:
        year = YEAR_PATTERN.search(title or "")
        tokens = {token.strip(" ") for token in (genres or "").split("|")} - {""}
        labels = sorted(tokens & set(EDGE_CASE_LABELS)), sorted(
            tokens - set(EDGE_CASE_LABELS)
        )
        title_count = 0 if title is None else list(TITLES.values()).count(title)
        yield movie, title and YEAR_PATTERN.sub("", title).strip(" "), year and int(
            year[1]
        ), *labels, title_count


@expected
def rerating_consistency():
    day_limits = {"day": 1, "month": 30, "year": 365, "longer": 10**6}
    changes = defaultdict(list)
    for pair, rows in group_rows(
        {row for row in FITTED if row.time}, lambda row: row[:2]
    ).items():
        for old, new in pairwise(sorted(rows, key=lambda row: (row.time, row.stars))):
            bucket = next(
                name
                for name in day_limits
                if new.time - old.time < timedelta(day_limits[name])
            )
            changes[bucket].append((pair, new.stars - old.stars))
    for bucket, bucket_changes in changes.items():
        pairs, deltas = zip(*bucket_changes)
        share_within_one = fmean(abs(delta) <= 1 for delta in deltas)
        yield bucket, len(deltas), len(set(pairs)), fmean(deltas), root_mean_square(
            deltas
        ), share_within_one


@expected
def profile_ratings():
    rows = RAW_RATINGS["ratings"]
    sizes = len(rows), 6, distinct(rows, "movie"), distinct(rows, "user")
    yield from (
        (name, "", 0, n)
        for name, n in zip(["rows", "columns", "movies", "users"], sizes)
    )
    yield from (
        ("rating_equals", str(value), 0, stars(rows).count(value)) for value in (0, 3)
    )
    for genre in ("Drama", "Comedy", "Thriller", "Romance"):
        yield "genre", genre, 0, sum(genre in (row.cell[1] or "") for row in rows)
    yield from (
        ("top_title", *top)
        for top in rank_top_six(TITLES.get(row.movie) for row in rows)
    )
    yield from (
        ("top_rating", f"{value:.2f}", *rest)
        for value, *rest in rank_top_six(stars(rows))
    )
    whole_star_counts = Counter(
        None if v is None else str(v.is_integer()).lower() for v in stars(rows)
    )
    yield from (("whole", label, 0, n) for label, n in whole_star_counts.items())


@expected
def explore_ratings():
    users, movies = (Counter(row[index] for row in FITTED) for index in (0, 1))
    sparsity = round(100 * (1 - len(FITTED) / (len(users) * len(movies))), 1)
    sorted_counts = [sorted(counter.values()) for counter in (users, movies)]
    activity = (
        n
        for counts in sorted_counts
        for n in (counts[0], counts[-1], max(counts, key=counts.count))
    )
    extremes = (
        TITLES.get(agg(movies, key=lambda m: (movies[m], m))) for agg in (max, min)
    )
    sizes = len(FITTED), len(users), len(movies), len(set(map(GENRES.get, movies)))
    yield *sizes, MODEL.mu, sparsity, *activity, *extremes


def group_and_sort_by_activity(field: str) -> list[tuple]:
    return sorted(
        group_rows(FITTED, field).items(), key=lambda item: (len(item[1]), item[0])
    )


@expected
def user_activity():
    for rank, (user, rows) in enumerate(group_and_sort_by_activity("user"), 1):
        time_range = (
            agg((row.time for row in rows if row.time), default=None)
            for agg in (min, max)
        )
        yield user, len(rows), distinct(rows, "movie"), fmean(
            stars(rows)
        ), *time_range, rank


@expected
def movie_activity():
    for rank, (movie, rows) in enumerate(group_and_sort_by_activity("movie"), 1):
        ratings = stars(rows)
        stats = fmean(ratings), median(ratings), stdev(ratings) if ratings[1:] else None
        yield movie, TITLES.get(movie), len(rows), distinct(rows, "user"), *stats, rank


@expected
def activity_deciles():
    for entity in ("user", "movie"):
        ranked, running_total = (
            sorted(group_and_sort_by_activity(entity), key=lambda item: -len(item[1])),
            0,
        )
        for decile in range(10):
            groups = [
                rows
                for i, (_, rows) in enumerate(ranked)
                if 10 * i // len(ranked) == decile
            ]
            sizes = list(map(len, groups))
            ratings = [row.stars for rows in groups for row in rows]
            running_total += len(ratings)
            counts = len(groups), min(sizes), max(sizes), len(ratings)
            shares = len(ratings) / len(FITTED), running_total / len(FITTED)
            yield entity, decile + 1, *counts, *shares, fmean(ratings)


@expected
def report_activity_curves():
    for entity in ("user", "movie"):
        sizes = [len(rows) for _, rows in group_and_sort_by_activity(entity)]
        mode = max(sizes, key=sizes.count)
        yield from ((entity, n, sizes.count(n), n < 200, n == mode) for n in set(sizes))


@expected
def genre_cell_support():
    sizes = list(map(len, group_rows(FITTED, "cell").values()))
    yield len(sizes), sizes.count(1), max(sizes), len(FITTED)


@expected
def genre_profile():
    for label in EDGE_CASE_LABELS:
        matching = [
            genres
            for genres in GENRES.values()
            if label in parse_genre_labels(genres, EDGE_CASE_LABELS)
        ]
        rows = [row for row in FITTED if label in row.labels]
        stats = (fmean(stars(rows)), stdev(stars(rows))) if rows else (None, None)
        yield label, len(matching), len(set(matching)), len(rows), distinct(
            rows, "user"
        ), *stats


@expected
def rating_trend_by_month():
    dated_rows = (row for row in FITTED if row.time)
    seen_users = set()
    by_month = group_rows(
        dated_rows, lambda row: 12 * row.time.year + row.time.month - 1
    )
    for month, rows in sorted(by_month.items()):
        users = {row.user for row in rows}
        ratings = stars(rows)
        trailing_year = [
            row.stars for lag in range(12) for row in by_month.get(month - lag, [])
        ]
        means = (
            fmean(ratings),
            fmean(map(float.is_integer, ratings)),
            fmean(trailing_year),
        )
        yield date(month // 12, month % 12 + 1, 1), len(rows), len(users), len(
            users - seen_users
        ), *means
        seen_users |= users


@expected
def rating_trend_by_age():
    for label in EDGE_CASE_LABELS:
        rows_with_age = (
            row for row in FITTED if label in row.labels and row.age is not None
        )
        groups = group_rows((row for row in rows_with_age if row.age >= 0), "age")
        ages = np.array(list(groups))
        means = np.array([fmean(stars(g)) for g in groups.values()])
        for age, mean in zip(groups, means.tolist()):
            bandwidth = sorted(abs(ages - age))[math.floor(0.75 * len(ages)) - 1]
            in_window = abs(ages - age) < bandwidth
            smoothed = None
            if in_window.sum() >= 3:
                weights = (1 - (abs(ages[in_window] - age) / bandwidth) ** 3) ** 1.5
                smoothed = np.polyfit(
                    ages[in_window] - age, means[in_window], 2, w=weights
                )[-1]
            yield label, age, len(groups[age]), mean, smoothed


@expected
def split_quantile_strata():
    bounds = sorted(set(np.quantile(stars(FITTED), [0, 0.25, 0.5, 0.75, 1]).tolist()))
    for stratum, (low, high) in enumerate(pairwise(bounds), 1):
        ratings = [
            value
            for value in stars(FITTED)
            if value <= high and (value > low or stratum == 1)
        ]
        yield stratum, low, high, len(ratings), fmean(ratings), math.ceil(
            len(ratings) / 10
        )


def effects(field: str, depth: int):
    for key, rows in group_rows(FITTED, field).items():
        yield key, len(rows), fmean(
            residual(row, depth) for row in rows
        ), MODEL.effects[depth][key]


@expected
def effect_movie():
    return effects("movie", 0)


@expected
def effect_user():
    return effects("user", 1)


@expected
def effect_genre():
    return ((*cell, *rest) for cell, *rest in effects("cell", 2))


@expected
def effect_single_genre():
    for (user, rows), label in product(
        group_rows(FITTED, "user").items(), EDGE_CASE_LABELS
    ):
        if residuals := [residual(row, 2) for row in rows if label in row.labels]:
            yield user, label, len(residuals), sum(residuals) / (len(residuals) + 9)


@expected
def effect_movie_age():
    for age, rows in group_rows(
        (row for row in FITTED if row.age is not None), "age"
    ).items():
        effect = sum(map(residual, rows)) / (len(rows) + 9)
        residuals = [residual(row) for row in HELD if row.age == age]
        rmses = (
            root_mean_square(e - b for e in residuals) if residuals else None
            for b in (0, effect)
        )
        yield age, len(rows), effect, len(residuals), *rmses


@expected
def residualize_ratings():
    for row in FITTED:
        yield *row[:2], row.cell[1], row.stars, *(
            residual(row, depth) for depth in range(4)
        )


def sweep_regularization(field: str, depth: int, lams: list[float]):
    base_model = PlainModel(FITTED + TUNING, GENRES)
    train_groups = group_rows(FITTED, field)
    matched = [
        (row, train_groups[key])
        for row in TUNING
        if (key := getattr(row, field)) in train_groups
    ]

    def compute_rmse(lam: float) -> float:
        base_residual = partial(residual, depth=depth, model=base_model)
        row_effects = (
            (row, sum(map(base_residual, group)) / (len(group) + lam))
            for row, group in matched
        )
        return root_mean_square(
            base_residual(row) - effect for row, effect in row_effects
        )

    rmses = {float(lam): compute_rmse(lam) for lam in lams}
    return (
        (lam, rmses[lam], len(matched), lam == min(rmses, key=rmses.get))
        for lam in rmses
    )


@expected
def sweep_movie():
    return sweep_regularization("movie", 0, [step / 2 for step in range(11)])


@expected
def sweep_user():
    return sweep_regularization("user", 1, range(11))


@expected
def sweep_joint_grid():
    rmses = {}
    for lams in product([0.0, 2.0, 5.0], [0.0, 5.0, 10.0], [6.0, 9.0, 12.0]):
        model = PlainModel(FITTED, GENRES, lams)
        rmses[lams] = root_mean_square(residual(row, 3, model) for row in TUNING)
    best_lams = min(rmses, key=rmses.get)
    return (
        (*lams, rmse, len(TUNING), lams == best_lams) for lams, rmse in rmses.items()
    )


@expected
def compare_genre_models():
    label_effects = {
        (user, label): effect for user, label, _, effect in effect_single_genre()
    }
    total_effects = (
        sum(label_effects.get((row.user, label), 0) for label in row.labels)
        for row in HELD
    )
    residuals_by_model = {
        "none": (residual(row, 2) for row in HELD),
        "combination": map(residual, HELD),
        "labels": (
            residual(row, 2) - effect for row, effect in zip(HELD, total_effects)
        ),
    }
    return (
        (name, root_mean_square(residuals), len(HELD))
        for name, residuals in residuals_by_model.items()
    )


@expected
def error_by_support():
    for effect, field in {"movie": "movie", "user": "user", "genre": "cell"}.items():
        support = Counter(getattr(row, field) for row in FITTED)
        buckets = defaultdict(list)
        for row in HELD:
            n = support[getattr(row, field)]
            buckets[max(lower for lower in (0, 1, 2, 5, 20, 200) if lower <= n)].append(
                row
            )
        for bucket, rows in buckets.items():
            rmses = (
                root_mean_square(residual(row, depth) for row in rows)
                for depth in (3, 0)
            )
            yield effect, bucket, len(rows), *rmses


@expected
def prediction_calibration():
    warm_rows = [
        row
        for row in HELD
        if row.movie in MODEL.effects[0] and row.user in MODEL.effects[1]
    ]
    margin = 2 * round(root_mean_square(map(residual, warm_rows)), 1)
    for bin_start, rows in group_rows(
        warm_rows, lambda row: MODEL.predict(*row[:2]) // 0.5 / 2
    ).items():
        residuals = list(map(residual, rows))
        means = fmean(stars(rows)) - fmean(residuals), fmean(stars(rows))
        coverage = fmean(abs(error) <= margin for error in residuals)
        yield bin_start, len(rows), *means, root_mean_square(
            residuals
        ), margin, coverage


@expected
def ranking_quality():
    def dcg_at_10(gains: list[float]) -> float:
        return sum(gain / math.log2(rank + 2) for rank, gain in enumerate(gains[:10]))

    counts = Counter(row.movie for row in FITTED)
    rankers = {
        "popularity": lambda user, movie: counts[movie],
        "movie": lambda user, movie: MODEL.terms(user, movie)[0],
        "genre": lambda user, movie: sum(MODEL.terms(user, movie)[::2]),
    }
    for name, score in rankers.items():
        ndcg_scores = []
        for user, rows in group_rows(HELD, "user").items():
            gains = {
                movie: fmean(stars(group))
                for movie, group in group_rows(rows, "movie").items()
            }
            if len(gains) > 1 and any(gains.values()):
                ranked = sorted(
                    (-round(score(user, m), 9), m, gain) for m, gain in gains.items()
                )
                ideal_gains = sorted(gains.values(), reverse=True)
                ndcg_scores.append(
                    dcg_at_10([gain for *_, gain in ranked]) / dcg_at_10(ideal_gains)
                )
        yield name, len(ndcg_scores), fmean(ndcg_scores)


@expected
def best_movies():
    movies = group_rows(FITTED, "movie")
    effect = MODEL.effects[0]
    ranked = sorted(
        movies, key=lambda movie: (-round(MODEL.mu + effect[movie], 9), movie)
    )
    for genre in ["(all)", *EDGE_CASE_LABELS]:
        genre_movies = [
            movie for movie in ranked if genre in {"(all)", *movies[movie][0].labels}
        ]
        for rank, m in enumerate(genre_movies[:10], 1):
            yield genre, rank, m, TITLES.get(m), len(movies[m]), MODEL.mu + effect[m]


@expected
def rank_requested_movies():
    requests = {row[:3] for row in TABLES["score_requests"] if row[2] is not None}
    rated_pairs = {row[:2] for row in FITTED}
    for rows in group_rows(requests, lambda row: row[:2]).values():
        rows.sort(key=lambda row: (-round(MODEL.predict(*row[1:]), 9), row[2]))
        for rank, row in enumerate(rows, 1):
            yield *row, MODEL.predict(*row[1:]), row[1:] in rated_pairs, rank


@expected
def approx_frequent_titles():
    counts = Counter(TITLES.get(row.movie) for row in RAW_RATINGS["ratings"])
    del counts[None]
    total = counts.total()
    return ((title, n, total) for title, n in counts.items() if n >= 0.002 * total)


@pytest.fixture(scope="module")
def results(job_runs, odd):
    job_runs.run_all((job, odd) for job in EXPECTED)
    return lambda job: job_runs.result(job, odd)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_reference_implementation(results, job):
    assert_rows_equal(results(job), EXPECTED[job]())


@pytest.mark.parametrize(
    "job, measure",
    {
        "count_given_ratings": "rating_equals",
        "count_genre_mentions": "genre",
        "top_titles": "top_title",
        "top_ratings": "top_rating",
        "count_whole_stars": "whole",
    }.items(),
)
def test_single_measure_counts_match_full_profile(results, job, measure):
    counts = [n for name, *_, n in profile_ratings() if name == measure]
    assert sorted(results(job)["n"].to_pylist()) == sorted(counts)


def test_table_shape_matches_full_profile(results):
    assert_rows_equal(
        results("table_shape"), [[row[3] for row in profile_ratings()][:4]]
    )


def test_sweep_accepts_custom_grid_and_logs_optimum_at_boundary(spark, odd, caplog):
    lams = [300, 100, 200]
    assert_rows_equal(
        JOBS["sweep_movie"](spark, odd, lams), sweep_regularization("movie", 0, lams)
    )
    assert "The best movie penalty, 100, ends its range" in caplog.text


def test_lambda_ranges_can_be_probed_or_specified_per_stage(spark, odd, output):
    search = RangeSearch(
        probes_movie=[100, 110, 900], step_movie=4, range_user=[3, 4.5]
    )
    result_df = JOBS["find_lambda_ranges"](spark, odd, output, search)
    points = sweep_regularization("movie", 0, [100, 104, 108, 110, 900])
    expected_rows = [
        (lam, rmse, lam <= 110, is_best, is_best) for lam, rmse, _, is_best in points
    ]
    assert_rows_equal(
        result_df.filter("stage = 'movie'").drop("stage", "validation_rmse"),
        expected_rows,
    )
    assert_rows_equal(
        result_df.filter("stage = 'user' AND in_range").select("lam"),
        [(3.0,), (4.0,), (4.5,)],
    )
    assert load_model(Store(spark, output)).effect("movie").stage.lam == 100
