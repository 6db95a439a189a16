"""Connected components and ancestor closures, in a logarithmic number of passes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import join_lookup
from loanloom.session import materialize_as_parquet, materialize_with_metric

# Approximate limit on the edges a task contracts at once, to bound its memory use.
_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, the smallest reachable node id.

    `graph_df` is an edge list with two bigint columns. The large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), contract each component
    around its smallest node. Between rounds, each task contracts its local edges, like a combiner.
    Leaf nodes are pruned and labelled at the end, so the graph shrinks with every pass. No step
    increases the edge count or collects a node's adjacency list.
    """
    pairs_df = graph_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges_df = pairs_df.filter("high != low")
    pruned_dfs = []
    while True:
        leaves_df, core_df = _split_leaf_edges(
            materialize_as_parquet(_contract(edges_df))
        )
        pruned_dfs.append(leaves_df)
        core_df, edge_count = materialize_with_metric(core_df, F.count("*"))
        if not edge_count:
            break
        edges_df = _small_star(_large_star(core_df))

    labels_df = pruned_dfs.pop()
    for leaves_df in reversed(pruned_dfs):
        joined_df = join_lookup(leaves_df, labels_df.toDF("low", "root"), "low")
        labels_df = materialize_as_parquet(
            labels_df.union(joined_df.selectExpr("high", "nvl(root, low)"))
        )
    roots_df = labels_df.selectExpr("low AS high", "low").distinct()
    return labels_df.union(roots_df).toDF("node", "component")


def find_ancestors(parents_df: DataFrame) -> DataFrame:
    """Return each `node` with every `ancestor`, including itself, and the distance in `steps`.

    `parents_df` has one row per node, with its parent or null. The search depth doubles with each
    pass, and traversal of a cycle stops once all its nodes have been visited.
    """
    nodes_df = parents_df.toDF("node", "ancestor")
    paths_df = nodes_df.selectExpr("node", "node AS ancestor", "0 AS steps").union(
        nodes_df.filter("node != ancestor").selectExpr("node", "ancestor", "1 AS steps")
    )
    depth = max_steps = 1
    while max_steps == depth:
        frontier_df = paths_df.filter(F.col("steps") == depth).selectExpr(
            "node", "ancestor AS via"
        )
        extended_df = join_lookup(
            frontier_df, paths_df.withColumnRenamed("node", "via"), "via", how="inner"
        )
        shortest_paths_df = (
            paths_df.union(
                extended_df.selectExpr("node", "ancestor", f"steps + {depth}")
            )
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        paths_df, max_steps = materialize_with_metric(shortest_paths_df, F.max("steps"))
        depth *= 2
    return paths_df


def _min_neighbour(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = join_lookup(edges_df, _min_neighbour(edges_df, "low"), "low")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_lookup(edges_df, _min_neighbour(edges_df, "high"), "high")
    return joined_df.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _split_leaf_edges(edges_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split edges into those whose `high` node has degree 1 and the rest."""
    endpoints_df = edges_df.selectExpr("explode(array(high, low)) AS high")
    non_leaves_df = (
        endpoints_df.groupBy("high").count().filter("count > 1").select("high")
    )
    return tuple(
        join_lookup(edges_df, non_leaves_df, "high", how=how)
        for how in ("left_anti", "left_semi")
    )


def _contract(edges_df: DataFrame) -> DataFrame:
    return edges_df.hint("rebalance", "low").mapInArrow(
        _contract_partition, "high bigint, low bigint"
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= _MAX_EDGES_IN_MEMORY:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite edges so each node points directly to the smallest node in its local component."""
    ids, endpoints = np.unique(
        np.concatenate([edges["high"], edges["low"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        endpoint_roots = root[endpoints]
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = ids != ids[root]
    return pa.record_batch({"high": ids[is_leaf], "low": ids[root[is_leaf]]})
