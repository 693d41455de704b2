"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, the
number of edges never grows, and no component is ever collected into a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from chatmood.operators.joins import HotKeys
from chatmood.scratch import materialize, release_materialized


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, component`` rows. A component's id is its smallest node, which has no row of its own."""
    current = materialize(
        _contract_batches(edges.select(src_col, dst_col).toDF("node", "parent"))
    )
    while not _is_star_forest(current):
        hot_parents = HotKeys(current, "parent")
        hot_nodes = HotKeys(current, "node")
        previous = current
        current = materialize(_small_star(_large_star(current, hot_parents), hot_nodes))
        release_materialized(previous)
    return current.withColumnRenamed("parent", "component")


def _contract_batches(edges: DataFrame) -> DataFrame:
    """Contract each Arrow batch of edges into equivalent star graphs, which saves iterations without a shuffle."""

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(batch.columns)
            nodes = endpoints.unique().sort()
            pairs = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[pairs[0]] != root[pairs[1]]).any():
                np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes.take(leaves), "parent": nodes.take(root[leaves])}
            )

    return edges.mapInArrow(to_stars, edges.schema.toNullable())


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame, hot_parents: HotKeys) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    joined = hot_parents.join(
        edges,
        _smallest_parents(edges).withColumnRenamed("node", "parent"),
        "node",
        "left",
    )
    return joined.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node, and all its other parents, to its smallest parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    new_edges = hot_nodes.join(edges, _smallest_parents(edges), "parent").select(
        child, "smallest"
    )
    return new_edges.toDF("node", "parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select("node", lit(1).alias("is_child")).union(
        edges.select("parent", lit(0))
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n_links")
    )
    return nodes.where("is_child = 1 AND n_links > 1").isEmpty()
