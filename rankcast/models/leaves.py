"""Vectorised leaf lookup for batches of rows, using bitmasks instead of per-row tree traversal.

Each node is a bounding box in feature space. For every interval between two thresholds of a feature, a bitmask marks
the nodes whose box spans it. Among disjoint nodes, ANDing the masks for a row's values leaves exactly one bit set.
The lookup first finds a row's subtree, whose leaves fit in one 64-bit word, and then its leaf within that subtree.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from operator import iadd, iand

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from rankcast.session import run_concurrently
from rankcast.sources.storage import create_scratch_folder, scratch_scope

# Takes one array per feature. Returns each row's podium probability and one array of leaf indices per tree.
Scorer = Callable[[Sequence[np.ndarray]], tuple[np.ndarray, list[np.ndarray]]]

# Multiplying a single-bit mask by this de Bruijn sequence gives a unique slot in the top six bits. The lowest bit
# maps to slot 0, as does an empty mask, so it is left unused.
_DE_BRUIJN = 0x03F79D71B4CB0A89
_SLOTS = 64
_NODES_PER_WORD = _SLOTS - 1

_NODES_DDL = (
    "treeID int, nodeData struct<id: int, impurityStats: array<double>, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


def build_forest_scorer(
    spark: SparkSession, groves: Sequence[RandomForestClassificationModel]
) -> Scorer:
    """Build an executor-side scorer that matches MLlib's probabilities and leaf indices. Reads the trees eagerly."""
    with scratch_scope(spark):
        folder = create_scratch_folder(spark)
        node_tables = run_concurrently(
            spark,
            [
                partial(_nodes, spark, grove, f"{folder}/{grove.uid}")
                for grove in groves
            ],
        )
    scorers = [
        _build_subforest_scorer(nodes, grove.numFeatures)
        for nodes, grove in zip(node_tables, groves)
    ]

    def score(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        results = [scorer(columns) for scorer in scorers]
        leaf_indices = [
            tree_leaves
            for _, leaves_by_tree in results
            for tree_leaves in leaves_by_tree
        ]
        return (
            sum(probs * len(leaves_by_tree) for probs, leaves_by_tree in results)
            / len(leaf_indices),
            leaf_indices,
        )

    return score


def _nodes(
    spark: SparkSession, grove: RandomForestClassificationModel, path: str
) -> pd.DataFrame:
    """Return a subforest's nodes by tree, in preorder. MLlib exposes their class weights only in a saved model."""
    grove.save(path)
    nodes_df = (
        spark.read.schema(_NODES_DDL)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
    )
    nodes_df = nodes_df.selectExpr(
        "treeID as tree",
        "id",
        "leftChild as left",
        "rightChild as right",
        "split.featureIndex as feature",
        "get(split.leftCategoriesOrThreshold, 0) as threshold",
        "impurityStats[0] as others",
        "impurityStats[1] as podiums",
    )
    return nodes_df.toArrow().to_pandas().sort_values(["tree", "id"], ignore_index=True)


def _compute_node_bounds(
    nodes: pd.DataFrame, features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the exclusive lower bound and inclusive upper bound for each node and feature.

    The third array marks the roots of the largest subtrees whose leaves fit in one word.
    """
    roots = np.flatnonzero(nodes["id"] == 0)
    left, right = (
        nodes[side].to_numpy() + roots[nodes["tree"]] for side in ("left", "right")
    )
    feature = nodes["feature"].to_numpy()
    threshold = nodes["threshold"].to_numpy()
    is_split = left != right
    lower, upper = (
        np.full((len(nodes), features), bound) for bound in (-np.inf, np.inf)
    )
    level, levels = roots, []
    while (level := level[is_split[level]]).size:
        for children in (left[level], right[level]):
            lower[children], upper[children] = lower[level], upper[level]
        np.minimum.at(upper, (left[level], feature[level]), threshold[level])
        np.maximum.at(lower, (right[level], feature[level]), threshold[level])
        levels.append(level)
        level = np.concatenate([left[level], right[level]])
    sizes = np.ones(len(nodes))
    parent_sizes = np.full(len(nodes), np.inf)
    for level in reversed(levels):
        sizes[level] = parent_sizes[left[level]] = parent_sizes[right[level]] = (
            sizes[left[level]] + sizes[right[level]]
        )
    return lower, upper, (sizes <= _NODES_PER_WORD) & (parent_sizes > _NODES_PER_WORD)


def _places(groups: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its group. `groups` must be sorted in ascending order."""
    return np.arange(len(groups)) - groups.searchsorted(groups)


def _build_interval_bitmasks(
    lower: np.ndarray,
    upper: np.ndarray,
    thresholds: list[np.ndarray],
    words: np.ndarray,
    bits: np.ndarray,
) -> np.ndarray:
    """Build masks indexed by feature, word and interval, combining the `bits` of the nodes that span the interval."""
    masks = np.zeros(
        (len(thresholds), words[-1] + 1, max(map(len, thresholds)) + 1), np.uint64
    )
    for feature, edges in enumerate(thresholds):
        right_edges = np.append(edges, np.inf)
        is_spanned = (lower[:, feature, None] < right_edges) & (
            right_edges <= upper[:, feature, None]
        )
        masks[feature, :, : len(right_edges)] = np.add.reduceat(
            is_spanned * bits[:, None], np.flatnonzero(_places(words) == 0)
        )
    return masks


def _build_subforest_scorer(nodes: pd.DataFrame, features: int) -> Scorer:
    def to_slots(bits: np.ndarray) -> np.ndarray:
        return (bits * np.uint64(_DE_BRUIJN) >> np.uint64(58)).view(np.int64)

    lower, upper, is_subtree_root = _compute_node_bounds(nodes, features)
    tree_ids = nodes["tree"].to_numpy()
    splits = nodes[nodes["left"] >= 0]
    thresholds = [
        np.unique(splits["threshold"][splits["feature"] == feature])
        for feature in range(features)
    ]
    subtrees = np.flatnonzero(is_subtree_root)
    leaves = np.flatnonzero(nodes["left"] < 0)

    # A tree's subtrees occupy one or more words. In preorder, a leaf belongs to the most recent subtree root.
    subtree_positions = _places(tree_ids[subtrees]) % _NODES_PER_WORD
    subtree_words = np.cumsum(subtree_positions == 0) - 1
    leaf_words = np.cumsum(is_subtree_root)[leaves] - 1
    subtree_bits, leaf_bits = (
        np.uint64(2) << pos.astype(np.uint64)
        for pos in (subtree_positions, _places(leaf_words))
    )
    subtree_masks = _build_interval_bitmasks(
        lower[subtrees], upper[subtrees], thresholds, subtree_words, subtree_bits
    )
    leaf_masks = _build_interval_bitmasks(
        lower[leaves], upper[leaves], thresholds, leaf_words, leaf_bits
    ).reshape(features, -1)
    tree_words = [
        np.unique(subtree_words[tree_ids[subtrees] == tree]).tolist()
        for tree in range(tree_ids[-1] + 1)
    ]

    subtree_lookup = np.zeros((subtree_words[-1] + 1, _SLOTS), np.int64)
    subtree_lookup[subtree_words, to_slots(subtree_bits)] = np.arange(len(subtrees))
    leaf_lookup = np.zeros(len(subtrees) * _SLOTS, np.int32)
    probability_lookup = np.zeros((len(subtrees) * _SLOTS, 2))
    weights = nodes[["others", "podiums"]].to_numpy()[leaves].T
    leaf_slots = leaf_words * _SLOTS + to_slots(leaf_bits)
    leaf_lookup[leaf_slots] = _places(tree_ids[leaves])
    probability_lookup[leaf_slots] = (
        weights / np.where(weights.any(axis=0), weights.sum(axis=0), 1)
    ).T

    def find_slot(masks: np.ndarray, indices: Iterable[np.ndarray]) -> np.ndarray:
        return to_slots(
            reduce(
                iand,
                (mask.take(index, mode="wrap") for mask, index in zip(masks, indices)),
            )
        )

    def score(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
        intervals = [
            edges.searchsorted(column) for edges, column in zip(thresholds, columns)
        ]
        votes = np.zeros((len(columns[0]), 2))
        leaf_indices = []
        for words in tree_words:
            subtree = reduce(
                iadd,
                (
                    subtree_lookup[word].take(
                        find_slot(subtree_masks[:, word], intervals)
                    )
                    for word in words
                ),
            )
            offset = subtree * subtree_masks.shape[2]
            slot = subtree * _SLOTS + find_slot(
                leaf_masks, (offset + interval for interval in intervals)
            )
            # Sum votes tree by tree, in the same order as MLlib, so that the results are bit-identical.
            votes += probability_lookup.take(slot, axis=0)
            leaf_indices.append(leaf_lookup.take(slot))
        negative_votes, positive_votes = votes.T
        return positive_votes / (negative_votes + positive_votes), leaf_indices

    return score
