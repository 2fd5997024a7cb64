"""Linear algebra on tall-and-skinny matrices: any number of Spark rows, few numeric columns."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from halfstar.session import get_shuffle_partitions


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix, one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // len(vectors))


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of arrays."""
    rows = pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
    return rows.cast(pa.list_(pa.float64()))


def serialise_arrays(*arrays: np.ndarray) -> bytes:
    """Serialise arrays into one binary value, which Spark can move without per-element overhead."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialise_arrays(value: pa.Scalar) -> list[np.ndarray]:
    """Deserialise the arrays written by `serialise_arrays`."""
    reader = pa.BufferReader(value.as_buffer())
    arrays = []
    while reader.tell() < reader.size():
        arrays.append(np.lib.format.read_array(reader))
    return arrays


def apply_to_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    tile_keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by tile and apply `function`. The caller must bound the tile size.

    Tiles are small in bytes but compute-intensive. The partition count is therefore explicit, which
    stops adaptive query execution from coalescing them by size into a few long-running tasks.
    """
    num_partitions = get_shuffle_partitions(left_df.sparkSession)
    left_grouped, right_grouped = (
        df.toDF(*df.columns).repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (left_df, right_df)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(function, schema)


def sum_over_rows(
    df: DataFrame,
    vector_col: Column | str,
    statistic: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum the small arrays that `statistic` computes from each batch of vectors.

    Each task emits one partial sum, and Spark aggregates them. The result is flattened, and is
    empty if `df` has no rows.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(statistic(as_matrix(batch.column(0))) for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    partial_sums_df = df.select(vector_col).mapInArrow(
        sum_partition, "cell long, value double"
    )
    return np.array(
        [
            value
            for _, value in sorted(
                partial_sums_df.groupBy("cell").sum("value").collect()
            )
        ]
    )


def gram_matrix(df: DataFrame, vector_col: Column | str, dim: int) -> np.ndarray:
    """Compute the Gram matrix `X.T @ X`, where each row of X is an array of `dim` doubles."""
    sums = sum_over_rows(df, vector_col, lambda block: block.T @ block)
    return sums.reshape(dim, dim) if len(sums) else np.zeros((dim, dim))


def fit_least_squares(
    df: DataFrame, features: Sequence[Column], target: Column, penalty: float = 0.0
) -> tuple[float, list[float]]:
    """Fit least squares with an L2 `penalty` on the weights, and return the intercept and weights.

    The normal equations are built in one pass. If the solution is not unique, as with empty input
    or a duplicated feature, the minimum-norm solution is returned.
    """
    vector_col = F.array(lit(1.0), *features, target).alias("vector")
    gram = gram_matrix(df, vector_col, len(features) + 2)
    normal_matrix = gram[:-1, :-1] + np.diag([0.0, *[penalty] * len(features)])
    intercept, *weights = np.linalg.lstsq(normal_matrix, gram[:-1, -1], rcond=1e-14)[
        0
    ].tolist()
    return intercept, weights


def multiply_by_matrix(df: DataFrame, vector_col: str, matrix: np.ndarray) -> DataFrame:
    """Replace each row's vector with its product with a small matrix."""

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product = as_vectors(as_matrix(batch[vector_col]) @ matrix)
            yield batch.drop_columns(vector_col).append_column(vector_col, product)

    return df.mapInArrow(
        multiply, f"{df.drop(vector_col).schema.toDDL()}, {vector_col} array<double>"
    )
