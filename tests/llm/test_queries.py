"""Validate the reports and pipeline on stored tables against SQL, Python references or held-out labels."""

import os
from hashlib import sha256
from zlib import crc32

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from rankcast.llm import queries, sql
from rankcast.llm.vocabulary import default_model_path
from tests.llm import plain
from tests.support import query_duckdb, assert_matches_sql, assert_rows_equal


def read_table_rows(folder, table_name):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet")
            .select([0, 1])
            .to_pydict()
            .values()
        )
    )


def compute_component_ids(rows):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in rows}
    components = plain.components(
        fingerprints,
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3,
    )
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(components[doc_id]))
        for doc_id in fingerprints
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.rule_verdicts, sql.RULE_VERDICTS),
        (queries.repeated_lines, sql.REPEATED_LINES),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
    ],
    ids=["rules", "lines", "overlap"],
)
def test_report_matches_sql(spark, small_folder, query, statement):
    assert_matches_sql(query(spark, small_folder), small_folder, statement)


def test_simhash_report_matches_reference(spark, small_folder):
    assert_rows_equal(
        queries.simhash_components(spark, small_folder),
        compute_component_ids(read_table_rows(small_folder, "documents")),
    )


def test_repeated_bytes_report_matches_reference(spark, small_folder):
    expected = []
    for doc_id, spans, kept_bytes in plain.without_repeated_bytes(
        read_table_rows(small_folder, "documents")
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows_equal(queries.repeated_bytes(spark, small_folder), expected)


def test_removed_word_count_is_bounded_by_long_and_short_ngram_overlap(
    spark, small_folder
):
    removed_counts = dict(
        queries.repeated_passages(spark, small_folder)
        .select("doc_id", "n_removed")
        .collect()
    )
    first_doc_by_window = {}
    for doc_id, text in sorted(read_table_rows(small_folder, "documents")):
        repeated_positions = {5: set(), 50: set()}
        for size, positions in repeated_positions.items():
            for start, window in enumerate(
                plain.sliding_windows(plain.extract_alphanumeric_words(text), size)
            ):
                if first_doc_by_window.setdefault(window, doc_id) != doc_id:
                    positions.update(range(start, start + size))
        assert (
            len(repeated_positions[50])
            <= removed_counts[doc_id]
            <= 2 * len(repeated_positions[5])
        )


def test_pii_report_contains_expected_spans(spark, small_folder):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, small_folder).collect()
    }
    for doc_id, text in read_table_rows(small_folder, "documents"):
        spans = plain.certain_personal_data(text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        extra_spans = set(rows_by_id[doc_id].spans.split(",")) - {"", *formatted_spans}
        assert set(formatted_spans) <= set(rows_by_id[doc_id].spans.split(","))
        assert len(extra_spans) == (text or "").count('token = "')


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.toxicity_scores, "toxic", 1, 3),
        (queries.quality_scores, "quality", 2, 4),
    ],
)
def test_classifier_predicts_held_out_labels_without_leakage(
    spark, tmp_path, query, label, fold, folds
):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    is_held_out = labels.doc_id.map(
        lambda doc_id: crc32(str(doc_id).encode()) % folds == fold
    )
    flipped_labels = labels.assign(
        **{label: labels[label].mask(is_held_out, 1 - labels[label])}
    )
    pq.write_table(pa.table(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")

    scores = query(spark, str(tmp_path)).toPandas()
    assert (
        len(scores) == len(read_table_rows(folder, "documents"))
        and scores.score.between(0, 1).all()
    )
    assert list(scores.predicted) == list(scores.score >= 0.7)
    held_out_scores = scores[scores.held_out].merge(labels)
    assert set(held_out_scores.doc_id) == set(labels.doc_id[is_held_out])
    assert (held_out_scores.predicted == held_out_scores[label]).groupby(
        held_out_scores[label]
    ).mean().min() > 0.9


def test_pipeline_matches_reference_end_to_end(spark, small_folder, tmp_path, capsys):
    passes_rules = (
        query_duckdb(small_folder, sql.RULE_VERDICTS)
        .to_pandas()
        .set_index("doc_id")
        .kept
    )
    filtered_rows = [
        row
        for row in read_table_rows(small_folder, "documents")
        if passes_rules[row[0]]
    ]
    line_deduplicated_rows = [
        row[:2] for row in plain.remove_repeated_lines(filtered_rows)
    ]
    unique_rows = [
        row
        for row, assignment in zip(
            line_deduplicated_rows, compute_component_ids(line_deduplicated_rows)
        )
        if assignment[2] == row[0]
    ]
    contamination_rows = plain.compute_contamination(
        unique_rows, read_table_rows(small_folder, "benchmark")
    )
    clean_rows = [
        row
        for row, contamination in zip(unique_rows, contamination_rows)
        if not contamination[2]
    ]
    assert (
        len(passes_rules) > len(filtered_rows) > len(unique_rows) > len(clean_rows)
        and line_deduplicated_rows != filtered_rows
    )

    reference_tokenizer = SentencePieceProcessor(model_file=default_model_path())
    corpus_pipeline.main(["--input", small_folder, "--output", str(tmp_path)])
    assert (
        f"simhash_near_dedup: {len(unique_rows)} documents" in capsys.readouterr().out
    )
    result_df = spark.read.parquet(f"{tmp_path}/sentencepiece").select(
        "doc_id", "text", "n_chars", "token_ids"
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, text, len(text), reference_tokenizer.encode(text))
            for doc_id, text in clean_rows
        ],
    )
