"""Bootstrap counts are aggregated over ranges of rows and still account for every positive-negative pair."""

import numpy as np
from pyspark.sql.functions import array, lit

from rankcast.functions.numbers import uniform
from rankcast.operators.redraws import (
    REPLICATES_PER_BLOCK,
    POISSON_CDF,
    bootstrap_label_counts,
)
from tests.support import settings


def test_compact_counts_match_brute_force_pair_counts_per_replicate(spark):
    df = spark.range(1500).selectExpr(
        "id % 2 as group",
        "if(id % 3 = 0, 150, id div 5) as band",
        "id % 97 as cluster",
        "xxhash64(42, id % 97) as cluster_hash",
        "int(pmod(xxhash64(id), 4) = 0) as label",
        "2 as blocks",
    )
    blocks = [lit(block).cast("long") for block in (1, 2)]
    uniform_draws = array(
        [
            uniform(42, "cluster", block, lit(offset))
            for block in blocks
            for offset in range(REPLICATES_PER_BLOCK)
        ]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        counts = bootstrap_label_counts(df).toPandas().sort_values("band")
    assert (
        len(counts)
        < 2 * REPLICATES_PER_BLOCK * df.select("group", "band").distinct().count() / 10
    )
    for group, group_rows in (
        df.withColumn("lots", uniform_draws).toPandas().groupby("group")
    ):
        band = group_rows.band.to_numpy()
        label = group_rows.label.to_numpy()
        pair_scores = (
            (np.sign(band[:, None] - band) + 1) / 2 * np.outer(label, 1 - label)
        )
        for replicate, weights in enumerate(
            np.searchsorted(POISSON_CDF, np.stack(group_rows.lots).T, "right")
        ):
            actual = counts[(counts.group == group) & (counts.replicate == replicate)]
            concordant_pairs = (
                actual.positives * (actual.negatives.cumsum() - actual.negatives / 2)
                + actual.surplus
            )
            assert (actual.positives.sum(), actual.negatives.sum()) == (
                weights @ label,
                weights @ (1 - label),
            )
            assert concordant_pairs.sum() == weights @ pair_scores @ weights
