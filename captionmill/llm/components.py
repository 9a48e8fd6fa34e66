"""Connected components of a graph stored as an edge list DataFrame."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from captionmill.llm.stages import Columns, map_partitions
from captionmill.llm.tables import join_materialized, keep

_EDGE_SCHEMA = "node bigint, component bigint"


def connected_components(
    pairs: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in the two id columns of ``pairs`` to its ``component``, the smallest id reachable from it.

    Root nodes, whose id is the component id, are omitted. Each iteration contracts the edges in every partition to
    stars, then points nodes at their grandparents (pointer jumping); if a node has several parents, those parents are
    connected instead. The number of iterations is logarithmic in the longest path, and high-degree nodes do not skew
    the partitions.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("component")
    )
    while True:
        n_tasks = max(
            pairs.sparkSession.sparkContext.defaultParallelism,
            math.ceil(edges.count() / edges_per_task),
        )
        stars = keep(
            map_partitions(
                edges.repartitionByRange(n_tasks, "component", "node"),
                _EDGE_SCHEMA,
                _contract_edges,
            ),
            "stars",
        )
        parents = keep(
            stars.groupBy("node").agg(F.min("component").alias("parent")), "parents"
        )
        ancestors = join_materialized(
            join_materialized(stars, parents, "node"),
            parents.toDF("component", "grandparent"),
            "component",
            "left",
        )
        is_parent = col("component") == col("parent")
        if ancestors.filter(~is_parent | col("grandparent").isNotNull()).isEmpty():
            return parents.toDF("node", "component")
        endpoints = [
            when(is_parent, col("node")).otherwise(col("parent")),
            coalesce("grandparent", "component"),
        ]
        next_edges = ancestors.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("component")
        )
        edges = keep(
            next_edges.filter(col("node") != col("component")).distinct(), "edges"
        )


def _contract_edges(src: pa.Array, dst: pa.Array) -> Iterator[Columns]:
    """Replace the edges with one edge from each non-root node to the smallest node in its local component."""
    nodes, endpoints = np.unique(
        np.concatenate([src.to_numpy(), dst.to_numpy()]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = parent != np.arange(len(nodes))
    yield nodes[non_root], nodes[parent[non_root]]
