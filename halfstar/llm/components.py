"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number

from halfstar.llm.arrays import label_components
from halfstar.operators.joins import lookup_join
from halfstar.sources.scratch import materialize, release

EDGES_PER_TASK = 1_000_000


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each vertex to the minimum vertex it is connected to within this partition."""
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
        vertices, indices = np.unique(endpoints, return_inverse=True)
        roots = label_components(len(vertices), *indices.reshape(2, -1))
        yield pa.record_batch({"vertex": vertices, "root": vertices[roots]})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `vertex` with its `component`, identified by the component's minimum vertex.

    `edges` has long columns `a` and `b`. Self-loops and edges with a null endpoint are ignored.
    Edges are range-partitioned evenly, which colocates a vertex's edges unless there are too many
    for one task. Each task finds its local components. Only roots that share a vertex move on to
    the next iteration, so path lengths at least halve each time (Lulli et al., "Cracker", 2015).
    """
    edges = materialize(edges.select("a", "b").filter(col("a") != col("b")))
    levels = []
    while n_edges := edges.count():
        n_partitions = math.ceil(n_edges / edges_per_task)
        partitioned = edges.union(edges.select("b", "a")).repartitionByRange(
            n_partitions, "a", "b"
        )
        local_components = partitioned.mapInArrow(
            _find_local_components, "vertex long, root long"
        )
        # A vertex has at most one row per task.
        vertex_window = Window.partitionBy("vertex").orderBy("root")
        merged = materialize(
            local_components.withColumns(
                {
                    "parent": F.min("root").over(vertex_window),
                    "first": row_number().over(vertex_window) == 1,
                }
            )
        )
        levels.append(merged.filter("first").select("vertex", "parent"))
        release(edges)
        root_edges = merged.filter(col("root") != col("parent")).select(
            "root", "parent"
        )
        edges = materialize(root_edges.toDF("a", "b").distinct())
    components = (levels.pop() if levels else edges).toDF("vertex", "component")
    for parents in reversed(levels):
        joined = lookup_join(
            parents, ["parent"], components.toDF("parent", "component")
        )
        component = coalesce("component", "parent").alias("component")
        components = materialize(joined.select("vertex", component))
    return components


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each distinct `node_id`. An isolated node is its own component."""
    joined = nodes.join(components.toDF("node_id", "component"), "node_id", "left")
    return joined.withColumn("component", coalesce("component", "node_id"))
