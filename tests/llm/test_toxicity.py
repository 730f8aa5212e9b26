import random

import numpy as np
import pytest

from rankcast.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    generate_counterfactuals,
)
from rankcast.sources.tables import create_small_dataframe
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text

INSULTS = ["dimwit", "nitwit", "oaf"]
IDENTITY_TERMS = ["women", "muslims", "gay"]


def labelled(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def biased(spark):
    """Synthetic comments and labels in which identity terms appear almost only in toxic examples."""
    rng, rows, labels = random.Random(11), [], []
    for doc_id in range(900):
        is_toxic = doc_id % 3 == 0
        identity_term = (
            rng.choice(IDENTITY_TERMS)
            if rng.random() < (0.95 if is_toxic else 0.01)
            else ""
        )
        insult = rng.choice(INSULTS) if is_toxic and rng.random() < 0.9 else ""
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 8)} {identity_term} {insult}. {generate_text(f'more {doc_id}', 8)}",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    return create_corpus_df(spark, rows), labelled(spark, labels)


def compute_toxicity_scores(spark, model, words):
    texts = [
        f"{generate_text(f'unseen {seed}', 16)} {word}"
        for seed in range(20)
        for word in words
    ]
    return model.score(create_corpus_df(spark, enumerate(texts))).toPandas()["score"]


def test_counterfactual_penalty_removes_identity_false_positives_and_still_flags_insults(
    spark, biased
):
    unpenalized_model = ToxicityModel.fit(
        *biased, ToxicitySettings(counterfactual_weight=0)
    )
    model = ToxicityModel.fit(*biased)
    assert (
        compute_toxicity_scores(spark, unpenalized_model, IDENTITY_TERMS) >= 0.7
    ).mean() > 0.8
    assert compute_toxicity_scores(spark, model, [*IDENTITY_TERMS, ""]).max() < 0.5
    assert compute_toxicity_scores(spark, model, INSULTS).min() > 0.7


def test_counterfactuals_swap_only_whole_identity_terms_per_sentence():
    pairs = list(
        generate_counterfactuals(
            b"Women, they say. Womenfolk! Nobody", ["women men people"]
        )
    )
    assert pairs == [
        (b"women they say", b"men they say"),
        (b"women they say", b"people they say"),
    ]


def test_capped_training_sample_is_independent_of_partitioning(biased):
    documents, labels = biased
    config = ToxicitySettings(max_labelled=300)
    first, second = (
        ToxicityModel.fit(documents.repartition(n), labels.repartition(n), config)
        for n in (1, 5)
    )
    assert np.array_equal(first.terms, second.terms) and np.allclose(
        first.weights, second.weights, atol=1e-6
    )


@pytest.mark.parametrize(
    ("labels", "share"),
    [
        ([], 1 / 2),
        (
            [
                (9001, 0),
                (9008, 0),
                (9008, 0),
                (9002, None),
                (None, 1),
                (9004, 7),
                (5, 1),
            ],
            1 / 4,
        ),
    ],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    documents = create_corpus_df(spark, make_edge_case_rows())
    model = ToxicityModel.fit(documents, labelled(spark, labels))
    assert np.allclose(model.score(documents).toPandas()["score"], share)


def test_fit_handles_edge_case_texts_and_conflicting_labels(spark):
    documents = create_corpus_df(spark, make_edge_case_rows())
    labels = [(9001, 1), (9002, 0), (9006, 0), (9009, 0), (9009, 1)]
    model = ToxicityModel.fit(documents, labelled(spark, labels))
    assert np.allclose(model.score(documents).toPandas()["score"], 0.5)
