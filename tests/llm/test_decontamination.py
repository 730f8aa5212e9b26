import random

import pytest

from rankcast.llm.decontamination import drop_contaminated, mark_contamination
from tests.llm import plain
from tests.llm.corpora import (
    LARGE_TABLE_CONF,
    create_benchmark_df,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, settings

BENCHMARK_ITEMS = [
    *(
        (item_id, generate_text(f"item {item_id}", size))
        for item_id, size in enumerate([1, 2, 5, 6, 9, 10, 11, 40, 40])
    ),
    (20, "la " * 30),
    (20, generate_text("same id", 12)),
    (21, generate_text("item 7", 40)),
    (None, generate_text("no id", 12)),
    (22, None),
    (23, "?!"),
]
COLUMNS = ["doc_id", "n_words", "n_hit", "hit_spans", "item_ids"]


def make_contaminated_rows():
    rng = random.Random(2)
    rows = make_edge_case_rows()
    for doc_id in range(200):
        words = (rng.choice(BENCHMARK_ITEMS)[1] or "").split()
        passage = rng.choice([" ", ", ", "\n"]).join(
            words[rng.choice([0, 0, 1, 7]) :][: rng.randrange(7, 25)]
        )
        prefix, suffix = (
            generate_text(rng.random(), rng.randrange(8)) for _ in range(2)
        )
        rows.append((doc_id, f"{prefix} {passage.title()} {suffix}"))
    return rows


@pytest.mark.parametrize(
    ("window", "gram", "filter_bytes"), [(10, 5, 2**20), (10, 10, 1), (7, 2, 64)]
)
def test_contamination_matches_reference(spark, window, gram, filter_bytes):
    with settings(spark, LARGE_TABLE_CONF):
        marked_df = mark_contamination(
            create_corpus_df(spark, make_contaminated_rows()),
            create_benchmark_df(spark, BENCHMARK_ITEMS),
            window,
            gram,
            filter_bytes,
        )
        assert_rows_equal(
            marked_df.select(COLUMNS),
            plain.compute_contamination(
                make_contaminated_rows(), BENCHMARK_ITEMS, window
            ),
        )


def test_finds_all_matching_windows_when_hashes_tie(spark):
    rng = random.Random(3)
    rows, benchmark_items = (
        [(row_id, " ".join(rng.choices("ab", k=40))) for row_id in range(count)]
        for count in (80, 6)
    )
    marked_df = mark_contamination(
        create_corpus_df(spark, rows), create_benchmark_df(spark, benchmark_items)
    )
    assert_rows_equal(
        marked_df.select(COLUMNS), plain.compute_contamination(rows, benchmark_items)
    )


def test_windows_do_not_cross_document_boundaries(spark):
    documents_df = (
        create_corpus_df(spark, [(1, "a b c d e"), (2, "f g h i j")])
        .orderBy("doc_id")
        .coalesce(1)
    )
    assert (
        mark_contamination(
            documents_df, create_benchmark_df(spark, [(1, "a b c d e f g h i j")])
        )
        .filter("n_hit > 0")
        .isEmpty()
    )


def test_drops_only_contaminated_documents(spark):
    rows = [
        *make_contaminated_rows(),
        (None, BENCHMARK_ITEMS[7][1]),
        (9009, BENCHMARK_ITEMS[7][1]),
    ]
    clean_rows = [
        row
        for row, contamination in zip(
            rows, plain.compute_contamination(rows, BENCHMARK_ITEMS)
        )
        if not contamination[2]
    ]
    assert_rows_equal(
        drop_contaminated(
            create_corpus_df(spark, rows), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ),
        clean_rows,
    )


def test_empty_benchmark_drops_no_rows(spark):
    assert_rows_equal(
        drop_contaminated(
            create_corpus_df(spark, make_edge_case_rows()),
            create_benchmark_df(spark, []),
        ),
        make_edge_case_rows(),
    )
