import random

import numpy as np
import pytest

from rankcast.llm.suffix_dedup import SuffixSettings, remove_repeated_bytes
from rankcast.llm.suffix_sort import PrefixHashes, sort_suffixes
from tests.llm import plain
from tests.llm.corpora import (
    LARGE_TABLE_CONF,
    create_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, settings


def make_overlapping_rows():
    rng = random.Random(6)
    shared_text = generate_text("shared", 200)
    rows = [
        (doc_id, apply_random_edits(generate_text(doc_id % 5, 150), doc_id, doc_id % 7))
        for doc_id in range(40)
    ]
    for doc_id in rng.sample(range(100, 220), 120):
        start = rng.randrange(100)
        substring = shared_text[start : start + rng.randrange(35, 90)]
        rows.append(
            (
                doc_id,
                generate_text(doc_id, rng.randrange(9))
                + substring
                + generate_text(-doc_id, 2),
            )
        )
    rows += [(300 + size, "=" * size) for size in (49, 50, 51, 400)]
    rows += [(800, "ab" * 90), (801, "b" + "ab" * 60), (802, "One")]
    rows += [
        (900 + doc_id, "".join(rng.choices("ab", [9, 1], k=300)))
        for doc_id in range(20)
    ]
    return rows + make_edge_case_rows() + [(9900, generate_text("long", 30_000)[1000:])]


@pytest.mark.parametrize(
    "search",
    [
        SuffixSettings(),
        SuffixSettings(crowd=3, block_bytes=30_000),
        SuffixSettings(21, crowd=1),
    ],
    ids=repr,
)
def test_removes_only_substrings_seen_in_earlier_documents(spark, search):
    with settings(
        spark,
        LARGE_TABLE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "170"},
    ):
        deduplicated_df = remove_repeated_bytes(
            create_corpus_df(spark, make_overlapping_rows()), search
        ).drop("text")
        assert_rows_equal(
            deduplicated_df,
            plain.without_repeated_bytes(make_overlapping_rows(), search.length),
        )


def test_deduplicates_substrings_across_different_texts_with_same_id(spark):
    rows = [(1, f"{generate_text(0, 30)} {suffix}") for suffix in "ab"]
    assert (
        remove_repeated_bytes(create_corpus_df(spark, rows))
        .filter("size(removed_spans) > 0")
        .count()
        == 1
    )


@pytest.mark.parametrize("base", [1, 1_000_003])
def test_suffix_sort_handles_hash_collisions(base):
    rng = np.random.default_rng(7)
    data = rng.choice(np.uint8([0, 255]), 3000)
    starts = np.arange(2990)
    buckets = rng.geometric(0.3, len(starts))
    order, equals_previous = sort_suffixes(data, starts, buckets, 11, base)
    sort_keys = [
        (buckets[start], data[start : start + 11].tobytes()) for start in order
    ]
    assert sorted(order) == list(starts) and sort_keys == sorted(sort_keys)
    assert equals_previous.tolist() == [
        False,
        *(key == previous_key for key, previous_key in zip(sort_keys[1:], sort_keys)),
    ]


def test_base_one_causes_hash_collisions():
    hashes = PrefixHashes(np.frombuffer(b"abcbac", np.uint8), 1)
    assert hashes.common_extension(np.array([0]), np.array([3]), 3) == 3
