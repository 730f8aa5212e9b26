import random

import numpy as np
import pytest

from rankcast.llm.bloom import broadcast_filter, might_contain
from rankcast.llm.line_dedup import (
    LineDedupSettings,
    drop_repeated_lines,
    find_candidate_duplicate_lines,
)
from tests.llm import plain
from tests.llm.corpora import (
    LARGE_TABLE_CONF,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, settings


def make_page_rows():
    rng = random.Random(1)
    common_lines = [
        "Home",
        " HOME\r",
        "é",
        "É",
        "",
        "  ",
        " home",
        *(generate_text(seed, 6) for seed in range(40)),
    ]
    pages = [
        [
            *rng.choices(common_lines, k=rng.randrange(9)),
            generate_text(f"own {doc_id}", 8),
        ]
        for doc_id in range(120)
    ]
    return [
        (doc_id, "\n".join(rng.sample(lines, len(lines))))
        for doc_id, lines in enumerate(pages)
    ] + make_edge_case_rows()


@pytest.mark.parametrize(
    ("min_documents", "min_chars", "filter_bytes"),
    [(10, 1, 2**20), (2, 2, 200), (10, 1, 1)],
)
def test_line_dedup_matches_reference_regardless_of_filter_size(
    spark, min_documents, min_chars, filter_bytes
):
    dedup_settings = LineDedupSettings(
        min_documents, min_chars, max_filter_bytes=filter_bytes
    )
    with settings(spark, LARGE_TABLE_CONF):
        deduplicated_df = drop_repeated_lines(
            create_corpus_df(spark, make_page_rows()), dedup_settings
        )
        assert_rows_equal(
            deduplicated_df,
            plain.remove_repeated_lines(make_page_rows(), min_documents, min_chars),
        )


def test_counts_each_line_once_per_document(spark):
    rows = [(1, "again\n" * 30), *((doc_id, "again") for doc_id in range(2, 10))]
    assert (
        drop_repeated_lines(create_corpus_df(spark, rows))
        .filter("n_dropped > 0")
        .isEmpty()
    )


def test_keep_first_preserves_first_occurrence(spark):
    rows = [(None, "menu"), (7, "b\nMenu"), (3, "a\nMENU\nmenu")]
    deduplicated_df = drop_repeated_lines(
        create_corpus_df(spark, rows),
        LineDedupSettings(min_documents=2, keep_first=True),
    )
    assert_rows_equal(
        deduplicated_df, [(None, "", 1, 1), (7, "b", 2, 1), (3, "a\nMENU", 3, 1)]
    )


def test_duplicate_candidates_have_few_false_positives(spark):
    rows = [(doc_id, f"footer\n{generate_text(doc_id, 8)}") for doc_id in range(2000)]
    assert (
        2000
        <= find_candidate_duplicate_lines(create_corpus_df(spark, rows)).count()
        < 2040
    )


def test_bloom_filters_distinguish_unique_and_duplicate_hashes_across_partitions(spark):
    hashes_df = (
        spark.range(0, 60_000, numPartitions=3).union(spark.range(5000)).toDF("hash")
    )
    seen_filter, duplicate_filter = (
        broadcast_filter(hashes_df, mode).value for mode in ("once", "twice")
    )
    assert (
        might_contain(seen_filter, np.arange(60_000)).all()
        and might_contain(duplicate_filter, np.arange(5000)).all()
    )
    assert might_contain(seen_filter, np.arange(60_000, 99_000)).mean() < 0.02
    assert might_contain(duplicate_filter, np.arange(5000, 60_000)).mean() < 0.02
