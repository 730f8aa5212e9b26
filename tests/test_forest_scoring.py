"""Test that vectorized forest scoring needs no shuffle and matches MLlib exactly."""

import re

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, expr, lit, when

from rankcast.domain import CAR_KEY
from rankcast.models import leaves
from rankcast.models.bundle import compare_scores, load_bundle
from rankcast.serving.requests import build_responses
from rankcast.serving.scoring import sweep_grid_positions
from rankcast.sources.storage import materialize
from tests.support import get_executed_plan


def get_scoring_operators(df):
    return re.findall(r"\b(?:Sort|UDF|ArrowEvalPython)\b", get_executed_plan(df))


def test_batch_scoring_matches_mllib_probabilities_and_leaf_indices(forest, features):
    edge_value = expr(
        "array(double('nan'), double('inf'), double('-inf'), -0d, 5.5d)[int(driver_id % 5)]"
    )
    df = features.withColumn(
        "grid", when(col("race_id") % 3 == 0, edge_value).otherwise(col("grid") + 0.5)
    )
    prob_cols = [subforest.getProbabilityCol() for subforest in forest.groves]
    sizes = [25] * 8
    mllib_df = forest.pipeline.transform(
        df,
        {
            subforest.leafCol: f"{name}_at"
            for subforest, name in zip(forest.groves, prob_cols)
        },
    )
    expected = {
        (row.race_id, row.driver_id): (
            sum(row[name][1] * size for name, size in zip(prob_cols, sizes))
            / sum(sizes),
            [int(leaf) for name in prob_cols for leaf in row[f"{name}_at"]],
        )
        for row in mllib_df.collect()
    }
    scored_df = forest.score(df, leaves="leaves").select(
        *CAR_KEY, "probability", "leaves"
    )
    assert {row[:2]: row[2:] for row in scored_df.collect()} == expected
    assert get_scoring_operators(scored_df) == ["ArrowEvalPython"]


def test_comparison_with_reloaded_forest_uses_batch_scoring(
    spark, forest, model_folder, features
):
    counts = compare_scores(forest, load_bundle(spark, model_folder), features)
    assert "Sort" not in get_scoring_operators(
        counts
    ) and "UDF" not in get_scoring_operators(counts)
    assert counts.collect() == [(features.count(), 0)]


def test_grid_sweep_is_scored_without_a_shuffle(forest, features):
    sweep_df = sweep_grid_positions(materialize(features.limit(20)), forest)
    assert get_scoring_operators(sweep_df) == ["ArrowEvalPython"]
    assert "Exchange" not in get_executed_plan(sweep_df).partition("Generate")[0]


def test_request_is_scored_once_for_all_response_fields(forest, features):
    decoded_df = features.withColumns(
        {"request_id": col("race_id"), "valid": lit(True)}
    )
    responses = build_responses(decoded_df, forest)
    assert get_scoring_operators(responses) == ["ArrowEvalPython"]
    assert get_executed_plan(responses).count("look_up(") == 1


def build_grid_tree(tree_id, grid_size):
    """Return the nodes of a tree with one leaf per cell of a square grid. Podium counts increase in row-major order."""
    nodes = []

    def build_subtree(start, end):
        node = {
            "tree": tree_id,
            "id": len(nodes),
            "left": -1,
            "right": -1,
            "feature": -1,
            "threshold": np.nan,
        }
        nodes.append(node | {"others": grid_size**2 - start, "podiums": start})
        if end - start > 1:
            middle = (start + end) // 2
            feature = int(end - start <= grid_size)
            split = {
                "feature": feature,
                "threshold": divmod(middle, grid_size)[feature] - 0.5,
            }
            nodes[node["id"]].update(
                split,
                left=build_subtree(start, middle),
                right=build_subtree(middle, end),
            )
        return node["id"]

    build_subtree(0, grid_size**2)
    return nodes


def test_row_is_compared_only_with_leaves_in_its_subtree(monkeypatch):
    cells, mask_sizes = np.arange(128**2), []
    monkeypatch.setattr(
        leaves, "iand", lambda acc, mask: mask_sizes.append(mask.size) or acc & mask
    )
    score = leaves._build_subforest_scorer(
        pd.DataFrame(build_grid_tree(0, 128) + build_grid_tree(1, 1)), 2
    )
    probabilities, (grid_leaf_ids, stump_leaf_ids) = score(np.divmod(cells, 128))
    assert grid_leaf_ids.tolist() == cells.tolist() and not stump_leaf_ids.any()
    assert probabilities.tolist() == (cells / len(cells) / 2).tolist()
    assert sum(mask_sizes) <= 12 * len(cells)
