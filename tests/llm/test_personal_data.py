"""Tests for PII detection. All names, numbers, addresses and credentials are synthetic."""

import random

import numpy as np
import pytest

from rankcast.llm.personal_data import PersonalDataModel, estimate_reliabilities
from tests.llm import plain
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text

PII_EXAMPLES = [
    ("name", "please ask ", "Maria Garcia"),
    ("name", "Dear ", "John Smith"),
    ("phone", "call ", "555-010-4477"),
    ("email", "write to ", "jo [at] example [dot] org"),
    ("ssn", "ssn: ", "123-45-6789"),
    ("iban", "pay to ", "DE89 3704 0044 0532 0130 00"),
    ("secret", 'token = "', "f3a9c1d07b5e4a2f8c6d0e1b3a5c7d9f"),
    ("birthdate", "born on ", "1984-03-12"),
    ("address", "she lives at ", "12 Mill Road"),
]
NON_PII_EXAMPLES = [
    "over the Golden Gate",
    "commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
    "published 2019-05-06",
    "order 555-010-4477",
    "version 300.1.2.3",
    "serial 9999 9999 9999 9999",
    "the 3 Little Pigs",
]


def find_pii_spans(spark, texts):
    documents_df = create_corpus_df(spark, enumerate(texts))
    return [
        row.spans
        for row in PersonalDataModel.fit(documents_df)
        .find(documents_df)
        .orderBy("doc_id")
        .collect()
    ]


def test_spans_marked_certain_match_reference_patterns(spark):
    rng = random.Random(12)
    parts = [
        *"a@..- +()1",
        "é🙂",
        "25",
        "256",
        "007",
        "b.c",
        "1.2",
        "+1 555",
        "4111 1111 1111 1111",
        "0" * 7,
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(2000)] + [
        text for _, text in make_edge_case_rows()[:6]
    ]
    expected = list(map(plain.certain_personal_data, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert [
        [span[:3] for span in spans if span.certain]
        for spans in find_pii_spans(spark, texts)
    ] == expected


def test_voting_detects_ambiguous_pii_without_false_positives(spark):
    phrases = [
        *(prefix + value for _, prefix, value in PII_EXAMPLES),
        *NON_PII_EXAMPLES,
    ]
    texts = [
        f"{generate_text(seed, 9)} {phrase} {generate_text(-seed, 9)}"
        for seed in range(30)
        for phrase in phrases
    ]
    texts_with_spans = zip(texts, find_pii_spans(spark, texts))
    detected = [
        [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in texts_with_spans
    ]
    assert (
        detected
        == (
            [[(kind, value)] for kind, _, value in PII_EXAMPLES]
            + [[]] * len(NON_PII_EXAMPLES)
        )
        * 30
    )


def test_long_near_matches_avoid_quadratic_runtime(spark):
    texts = [
        "a" * 10**6 + "@",
        "7" * 10**6,
        "+1" + " " * 10**6,
        "a." * 10**5 + " x [at]",
        "0" * 10**5 + ".1.1.1",
    ]
    assert [
        [span.kind for span in spans] for spans in find_pii_spans(spark, texts)
    ] == [[], [], [], [], ["ip"]]


def test_estimates_reliabilities_from_unlabelled_votes():
    rng = np.random.default_rng(13)
    reliabilities = np.array([0.95, 0.8, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.25, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((50_000, 3)) < reliabilities, 1, -1)
        * (rng.random((50_000, 3)) < 0.7)
    )
    prior, estimated_reliabilities = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert prior == pytest.approx(
        0.25, abs=0.03
    ) and estimated_reliabilities == pytest.approx(reliabilities, abs=0.03)
