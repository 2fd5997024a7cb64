"""Input tables, their declared schemas, and the common views used by most jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from halfstar.functions.ratings import is_valid
from halfstar.sources import filesystem
from halfstar.sources.landing import create_stream_reader
from halfstar.sources.store import Store, Table

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
RATING_SCHEMA = "user_id long, movie_id long, rating double, rated_at timestamp_ntz"
RATING_TABLES = ("ratings", "tuning_ratings", "validation_ratings")

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "tuning_ratings": RATING_SCHEMA,
    "validation_ratings": RATING_SCHEMA,
    "movies": "movie_id long, title string, genres string",
    "genre_labels": "genre string",
    "rating_archives": "archive_id long, file_name string, content binary",
    "rating_lines": "line_id long, file_name string, line string",
    "movie_lines": "line_id long, file_name string, line string",
    "rating_feed": f"event_id long, event_kind string, {RATING_SCHEMA}, received_at timestamp_ntz",
    "score_requests": "request_id long, user_id long, movie_id long, requested_at timestamp_ntz",
}

# Job output tables to fall back on when an input table is missing; the first that exists is used.
TABLE_FALLBACKS = {
    "ratings": ("train", "dev", "ratings", "loaded_ratings"),
    "tuning_ratings": ("tune",),
    "validation_ratings": ("validation",),
    "movies": ("catalogue",),
}

# Cap the genre vocabulary, because its labels become literals and columns in query plans.
MAX_LABELS = 1000


@dataclass(frozen=True)
class Dataset:
    """A folder that stores each table as `<name>.parquet`, either a file or a folder of files.

    The output folder of a job that loads or splits ratings is also accepted; see `TABLE_FALLBACKS`.
    """

    spark: SparkSession
    folder: str

    def _parquet(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def _stand_in(self, name: str) -> Table | None:
        if filesystem.exists(self.spark, self._parquet(name)):
            return None
        candidates = map(
            Store(self.spark, self.folder).table, TABLE_FALLBACKS.get(name, ())
        )
        return next((table for table in candidates if table.newest()), None)

    def paths(self, *names: str) -> list[str]:
        """Return the storage paths of the given tables."""
        fallbacks = {name: self._stand_in(name) for name in names}
        return [
            table.path if table else self._parquet(name)
            for name, table in fallbacks.items()
        ]

    def table(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        if fallback := self._stand_in(name):
            return fallback.read().select(*StructType.fromDDL(SCHEMAS[name]).names)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._parquet(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that processes each file once."""
        reader = create_stream_reader(self.spark, files_per_batch).schema(SCHEMAS[name])
        # File streams need a folder or a glob; the braces form a glob that also matches a single file.
        return reader.parquet(self._parquet("{" + name + "}"))

    def valid(self, name: str = "ratings") -> DataFrame:
        """Return the rows of a rating table that have a user ID, a movie ID and a valid rating."""
        return self.table(name).filter(is_valid())

    def all_ratings(self) -> DataFrame:
        """Union the three rating tables, recording each row's source in `table_name`."""
        rating_dfs = (
            self.table(name).withColumn("table_name", lit(name))
            for name in RATING_TABLES
        )
        return reduce(DataFrame.unionByName, rating_dfs)

    def genres(self) -> DataFrame:
        """Return each movie in the catalogue with its raw genres string."""
        return self.table("movies").select("movie_id", "genres")

    def titles(self) -> DataFrame:
        """Return each movie in the catalogue with its raw title."""
        return self.table("movies").select("movie_id", "title")

    def labels(self) -> list[str]:
        """Return the allowed genre labels in sorted order."""
        rows = self.table("genre_labels").take(MAX_LABELS + 1)
        if len(rows) > MAX_LABELS:
            raise ValueError(f"genre_labels may hold at most {MAX_LABELS} labels.")
        return sorted(row.genre for row in rows)
