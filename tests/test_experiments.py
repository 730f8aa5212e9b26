"""Test multi-model experiments against exact reference fits on the same rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import least, lit

from rankcast.domain import FEATURES
from rankcast.features.sql import FEATURE_ROWS
from rankcast.models import queries
from rankcast.operators.grouped_logistic import fit_per_group
from tests.brute_force import ReferenceLogisticRegression

TOLERANCE = 1e-4


def test_groups_exceeding_task_row_limit_match_reference_fit(features, feature_rows):
    grouped_df = features.withColumn("group", least("round_no", lit(2)))
    models = dict(
        fit_per_group(grouped_df, "group", FEATURES, "podium", task_rows=500)
        .select("group", "terms")
        .collect()
    )
    for group, group_pdf in feature_rows.groupby(feature_rows.round_no.clip(upper=2)):
        assert models[group] == pytest.approx(
            np.roll(ReferenceLogisticRegression(group_pdf).terms, 1), abs=1e-7
        )


def test_fit_converges_on_separable_imbalanced_and_heavy_tailed_groups(spark):
    rng, groups = np.random.default_rng(0), []
    for group in range(60):
        size = rng.choice([2, 5, 50, 5000])
        pdf = pd.DataFrame(
            rng.standard_t(rng.choice([0.5, 1, 30]), (size, 3)), columns=["x", "y", "z"]
        )
        podiums = (pdf.x + rng.choice([0, 1]) * rng.normal(size=size)).nlargest(
            rng.choice([1, size // 2])
        )
        groups.append(
            pdf.assign(group=group, podium=pdf.index.isin(podiums.index).astype(int))
        )
    models = fit_per_group(
        spark.createDataFrame(pd.concat(groups)), "group", ["x", "y", "z"], "podium"
    ).collect()
    assert len(models) == len(groups)
    for model in models:
        assert model.terms == pytest.approx(
            np.roll(ReferenceLogisticRegression(groups[model.group], "xyz").terms, 1),
            abs=1e-6,
        )
