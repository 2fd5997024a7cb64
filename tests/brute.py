"""Pure-Python reference implementation of the additive model, used to verify the Spark code."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from tests.tables import read_rows


def read_valid_ratings(data_dir: str, table_name: str = "ratings") -> list[tuple]:
    rows = read_rows(data_dir, table_name)
    return [row for row in rows if None not in row[:3] and 0 <= row[2] <= 5]


def read_movie_genres(data_dir: str) -> dict[int, str | None]:
    return {movie_id: genres for movie_id, _, genres in read_rows(data_dir, "movies")}


def parse_genre_labels(genres: str | None, labels: Iterable[str]) -> set[str]:
    return {genre.strip(" ") for genre in (genres or "").split("|")} & set(labels)


def root_mean_square(errors: Iterable[float]) -> float:
    squared_errors = [error * error for error in errors]
    return math.sqrt(sum(squared_errors) / len(squared_errors))


class PlainModel:
    """Additive model fitted on (user, movie, rating, ...) rows, with one pass per stage."""

    def __init__(
        self,
        rows: Sequence[tuple],
        genres: dict,
        reg_params: Sequence[float] = (2, 5, 9),
    ):
        self.genres = genres
        self.mu = sum(row[2] for row in rows) / len(rows)
        self.effects: list[dict] = []
        for stage, reg_param in enumerate(reg_params):
            residuals = defaultdict(list)
            for user_id, movie_id, rating, *_ in rows:
                residuals[self.keys(user_id, movie_id)[stage]].append(
                    rating - self.predict(user_id, movie_id)
                )
            self.effects.append(
                {key: sum(v) / (len(v) + reg_param) for key, v in residuals.items()}
            )

    def keys(self, user_id: int, movie_id: int) -> tuple:
        return movie_id, user_id, (user_id, self.genres.get(movie_id))

    def terms(self, user_id: int, movie_id: int) -> list[float]:
        return [
            effects.get(key, 0.0)
            for effects, key in zip(self.effects, self.keys(user_id, movie_id))
        ]

    def predict(self, user_id: int, movie_id: int) -> float:
        return self.mu + sum(self.terms(user_id, movie_id))
