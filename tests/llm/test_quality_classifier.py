from itertools import cycle

import numpy as np
import pytest

from rankcast.llm.quality_classifier import QualityModel, estimate_class_prior
from rankcast.sources.tables import create_small_dataframe
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text

# Synthetic corruptions that turn clean text into low-quality examples.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:6] * 15),
]


def create_doc_ids_df(spark, doc_ids):
    return create_small_dataframe(spark, zip(doc_ids), "doc_id long")


@pytest.fixture(scope="module")
def web(spark):
    """Create a corpus in which 30% of the documents are low quality."""
    texts = (generate_text(doc_id, 40 + doc_id % 111) for doc_id in range(3000))
    transforms = cycle([*TEXT_CORRUPTIONS, *[str] * 7])
    return create_corpus_df(
        spark, enumerate(transform(text) for transform, text in zip(transforms, texts))
    )


@pytest.fixture(scope="module")
def trusted(spark):
    return create_doc_ids_df(
        spark, [doc_id for doc_id in range(900) if doc_id % 10 >= 3]
    )


def compute_accuracy(model, documents_df):
    held_out_scores = model.score(documents_df.where("doc_id >= 900")).toPandas()
    return (
        (held_out_scores["score"] >= 0.7) == (held_out_scores["doc_id"] % 10 >= 3)
    ).mean()


def test_learns_classifier_and_prior_without_negative_labels(web, trusted):
    model = QualityModel.fit(web, trusted)
    assert (
        model.prior == pytest.approx(0.7, abs=0.03)
        and compute_accuracy(model, web) > 0.99
    )


def test_overestimated_prior_keeps_weights_and_error_bounded(web, trusted):
    model = QualityModel.fit(web, trusted, prior=0.8)
    assert (
        np.abs(model.weights).max() < 20
        and 1 - compute_accuracy(model, web) <= 0.8 - 0.7
    )


def test_estimates_prior_from_positive_only_bins():
    assert estimate_class_prior(
        np.array([0, 100, 4950, 4950]), np.array([3000, 1060, 2970, 2970])
    ) == pytest.approx(0.6)


@pytest.mark.parametrize(
    "values", [[], [None, 5], [9001, 9006, 9008, 9008, 9009, None]]
)
def test_scores_edge_case_rows_and_assigns_zero_to_empty_text(spark, values):
    documents_df = create_corpus_df(spark, make_edge_case_rows())
    for row in (
        QualityModel.fit(documents_df, create_doc_ids_df(spark, values))
        .score(documents_df)
        .collect()
    ):
        assert (
            row.score == 0
            if not row.text
            else 0 <= row.score <= 1 if 9006 in values else row.score == 0.5
        )
