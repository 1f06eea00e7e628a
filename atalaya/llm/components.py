"""Compute and look up connected components in graphs of documents or addresses."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from atalaya.filesystem import materialize
from atalaya.llm.batches import map_batches
from atalaya.operators.graph import connected_components
from atalaya.operators.joins import lookup_join


def find_components(edges_df: DataFrame) -> DataFrame:
    """Materialise a table mapping each linked ``node`` in a two-column edge list to its ``component`` (smallest node)."""
    non_loop_edges_df = edges_df.toDF("word1", "word2").filter("word1 != word2")
    return materialize(
        connected_components(non_loop_edges_df).toDF("node", "component")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the smallest node in its partition-local connected component."""
    edge_arrays = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    nodes, edges = np.unique(
        np.concatenate([np.empty((0, 2), np.int64), *edge_arrays]), return_inverse=True
    )
    parents = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})


def find_numeric_components(edges_df: DataFrame, edges_per_partition: int) -> DataFrame:
    """Like :func:`find_components`, but for numeric node IDs and in fewer iterations.

    Each partition of up to roughly ``edges_per_partition`` edges is first contracted into star graphs.
    The global iterations then only need to merge components that span partitions.
    """
    edges_df = materialize(edges_df)
    num_partitions = edges_df.count() // edges_per_partition + 1
    stars_df = materialize(
        map_batches(
            edges_df.repartition(num_partitions),
            _contract_to_stars,
            "node long, component long",
        )
    )
    return find_components(stars_df) if num_partitions > 1 else stars_df


def with_component(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Set ``component`` by joining on ``node_col``. An isolated node is its own component."""
    joined_df = lookup_join(
        df, components_df.toDF(node_col, "smallest"), [node_col], "left"
    )
    return joined_df.withColumn("component", coalesce("smallest", node_col)).drop(
        "smallest"
    )
