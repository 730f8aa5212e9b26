"""Distributed connected components for graphs too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from rankcast.llm.arrays import coalesce_batches
from rankcast.llm.corpus import settle
from rankcast.operators.joins import skew_aware_join

EDGE_BATCH_SIZE = 2**20


def find_connected_components(
    input_edges: DataFrame, links_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    `input_edges` must have two non-null integer columns. Each task first contracts its local edges into
    stars, so a dense cluster is never stored or shuffled pairwise. Large-star and small-star steps
    (Kiveris et al., 2014) then merge the stars. Each step is a min aggregation and a many-to-one join,
    so a node's adjacency list is never collected in one place.
    """
    edges = settle(_contract_local_components(input_edges, links_at_once))
    while not _has_converged(edges):
        edges = settle(
            _contract_local_components(
                _small_star(_large_star(edges)).distinct(), links_at_once
            )
        )
    return edges


def _contract_local_components(edges: DataFrame, links_at_once: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, links_at_once):
            nodes, endpoints = np.unique(
                np.array(batch.columns, np.int64), return_inverse=True
            )
            roots = np.arange(len(nodes))
            while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
            is_leaf = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_leaf], "root": nodes[roots][is_leaf]}
            )

    return edges.mapInArrow(contract_partition, "node long, root long")


def _get_min_roots(edges: DataFrame, node_alias: str) -> DataFrame:
    return (
        edges.groupBy(col("node").alias(node_alias))
        .agg(F.min("root").alias("lowest"))
        .hint("merge")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined = skew_aware_join(edges, _get_min_roots(edges, "root"), ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    joined = skew_aware_join(edges, _get_min_roots(edges, "node"), ["node"])
    return joined.selectExpr("if(root = lowest, node, root) as node", "lowest as root")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    roles = edges.selectExpr("stack(2, node, 1, root, 0) as (node, is_leaf)")
    is_unresolved = (count("*") > 1) & (F.max("is_leaf") == 1)
    return (
        roles.groupBy("node")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
        .isEmpty()
    )
