"""Tests for cross-validation, bootstrapping, blending, regression on genres, and smoothing."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from halfstar.operators.smoothing import smooth_loess
from halfstar.plans import effects, evaluation, evaluation_sql
from halfstar.session import create_small_df
from halfstar.sources.store import Store
from tests.brute import (
    PlainModel,
    read_movie_genres,
    parse_genre_labels,
    root_mean_square,
    read_valid_ratings,
)
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.tables import generate_edge_case_tables, read_rows, write_tables


def test_cross_validation_predictions_are_out_of_fold(spark, odd, output, monkeypatch):
    monkeypatch.setattr(evaluation, "MAX_FITS", 6)
    rows = rows_of(evaluation.cross_validate_model(spark, odd, output))
    assert Counter(row[:4] for row in rows) == Counter(read_valid_ratings(odd))
    assert len({row[:5] for row in rows}) == len({row[:4] for row in rows})
    errors = [(None, len(rows), root_mean_square(row[2] - row[5] for row in rows))]
    for fold in range(1, 11):
        held_out = [row for row in rows if row[4] == fold]
        reference = PlainModel(
            [row for row in rows if row[4] != fold], read_movie_genres(odd)
        )
        assert [row[5] for row in held_out] == pytest.approx(
            [reference.predict(*row[:2]) for row in held_out]
        )
        assert len(held_out) == pytest.approx(len(rows) / 10, rel=0.5)
        errors.append(
            (fold, len(held_out), root_mean_square(row[2] - row[5] for row in held_out))
        )
    assert_rows_equal(Store(spark, output).read("fold_errors"), errors)


def test_batched_multi_year_backtest_matches_sql(spark, odd, monkeypatch, as_if_large):
    monkeypatch.setattr(evaluation, "MAX_FITS", 4)
    assert_matches_sql(
        evaluation.backtest_by_year(spark, odd), odd, evaluation_sql.BACKTEST
    )


def test_bootstrap_interval_matches_normal_approximation_with_many_duplicates(
    spark, tmp_path
):
    tables = generate_edge_case_tables()
    tables["validation_ratings"] = (
        tables["validation_ratings"] * 4 + [(1, 2, 0.5)] * 400
    )
    folder = write_tables(tmp_path, **tables)
    reference = PlainModel(read_valid_ratings(folder), read_movie_genres(folder))
    rows = read_valid_ratings(folder, "validation_ratings")
    intervals = evaluation.bootstrap_rmse_interval(spark, folder).collect()
    assert [row.model for row in intervals] == ["mean", "movie", "user", "genre"]
    for num_effects, interval in enumerate(intervals):
        errors = [
            r - reference.mu - sum(reference.terms(u, m)[:num_effects])
            for u, m, r, _ in rows
        ]
        rmse = root_mean_square(errors)
        std_error = np.std(np.square(errors)) / (2 * rmse * math.sqrt(len(rows)))
        assert (interval.n, interval.rmse) == (len(rows), pytest.approx(rmse))
        assert interval.rmse_low == pytest.approx(
            rmse - 1.96 * std_error, abs=0.7 * std_error
        )
        assert interval.rmse_high == pytest.approx(
            rmse + 1.96 * std_error, abs=0.7 * std_error
        )
    assert_rows_equal(evaluation.bootstrap_rmse_interval(spark, folder), intervals)


def test_blend_weights_minimise_the_tuning_error(spark, odd, output):
    reference = PlainModel(read_valid_ratings(odd), read_movie_genres(odd))

    def build_features_and_target(table: str) -> tuple[np.ndarray, np.ndarray]:
        rows = read_valid_ratings(odd, table)
        features = np.array([[1, *reference.terms(*row[:2])] for row in rows])
        return features, np.array([row[2] - reference.mu for row in rows])

    weights = np.linalg.lstsq(*build_features_and_target("tuning_ratings"))[0]
    features, target = build_features_and_target("validation_ratings")
    errors = [
        root_mean_square(target - features @ coefs) for coefs in (weights, [0, 1, 1, 1])
    ]
    assert_rows_equal(
        evaluation.blend_effects(spark, odd, output), [(*weights, *errors, len(target))]
    )
    assert_rows_equal(Store(spark, output).read("blend_weights"), [weights])


def test_genres_predict_movie_effects_by_ridge_regression(spark, odd, output):
    genres = read_movie_genres(odd)
    labels = [label for (label,) in read_rows(odd, "genre_labels")]
    movie_effects = PlainModel(read_valid_ratings(odd), genres).effects[0]
    counts = Counter(row[1] for row in read_valid_ratings(odd))
    features = {
        m: [1, *(x in parse_genre_labels(g, labels) for x in labels)]
        for m, g in genres.items()
    }
    rated_movies = [movie for movie in genres if movie in movie_effects]
    design_matrix = np.vstack(
        [[features[movie] for movie in rated_movies], np.eye(len(labels) + 1)[1:]]
    )
    weights = np.linalg.lstsq(
        design_matrix, [*map(movie_effects.get, rated_movies), *[0] * len(labels)]
    )[0]
    expected = [
        (m, counts[m], movie_effects.get(m), weights @ features[m]) for m in genres
    ]
    assert_rows_equal(effects.predict_new_movie_effect(spark, odd, output), expected)
    assert_rows_equal(
        Store(spark, output).read("label_weights"), zip([None, *labels], weights)
    )


def test_loess_matches_weighted_polynomial_fit_at_each_point(spark):
    rng, rows, expected = random.Random(1), [], []
    for size in (1, 2, 4, 5, 6, 7, 11, 40):
        xs = np.array(rng.sample(range(-20, 60), size))
        ys = np.array([rng.uniform(0, 5) for _ in xs])
        for x, y in zip(xs.tolist(), ys.tolist()):
            distances = abs(xs - x)
            bandwidth = sorted(distances)[math.floor(0.75 * size) - 1]
            in_window, fitted = distances < bandwidth, None
            if in_window.sum() >= 3:
                weights = (1 - (distances[in_window] / bandwidth) ** 3) ** 3
                fitted = np.polyfit(
                    xs[in_window] - x, ys[in_window], 2, w=np.sqrt(weights)
                )[-1]
            rows.append((size, x, y))
            expected.append((size, x, y, fitted))
    curves_df = create_small_df(spark, rows, "curve int, x int, y double")
    assert_rows_equal(smooth_loess(curves_df, "x", "y", by=["curve"]), expected)
