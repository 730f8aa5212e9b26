"""Test that every operator and pipeline stage handles empty input, edge-case rows and extra columns."""

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from rankcast.llm.decontamination import mark_contamination
from rankcast.llm.line_dedup import drop_repeated_lines
from rankcast.llm.passage_dedup import remove_repeated_passages
from rankcast.llm.personal_data import PersonalDataModel
from rankcast.llm.quality_classifier import QualityModel
from rankcast.llm.quality_rules import apply_rules
from rankcast.llm.simhash import group_near_duplicates
from rankcast.llm.suffix_dedup import remove_repeated_bytes
from rankcast.llm.tokenizer import tokenize
from rankcast.llm.toxicity import ToxicityModel
from rankcast.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_corpus_df,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal

# Each operator with the columns that it adds.
OPERATORS = {
    "toxicity": (
        lambda df: ToxicityModel.fit(
            df, df.selectExpr("doc_id", "doc_id % 2 as label")
        ).score(df),
        "score",
    ),
    "simhash": (group_near_duplicates, "fingerprint component_id"),
    "personal_data": (lambda df: PersonalDataModel.fit(df).find(df), "spans"),
    "quality": (
        lambda df: QualityModel.fit(df, df.filter("doc_id > 9005")).score(df),
        "score",
    ),
    "suffixes": (remove_repeated_bytes, "removed_spans kept_bytes"),
    "rules": (apply_rules, "n_words rejected_by kept"),
    "tokens": (
        lambda df: tokenize(df, Vocabulary.load()),
        "token_ids n_tokens round_trip",
    ),
    "lines": (drop_repeated_lines, "n_lines n_dropped"),
    "contamination": (
        lambda df: mark_contamination(
            df, df.filter("doc_id != 9006").selectExpr("doc_id as item_id", "text")
        ),
        "n_words n_hit hit_spans item_ids",
    ),
    "passages": (remove_repeated_passages, "n_words passages n_removed"),
}

# Expected row count per stage for the edge-case rows. Seven are too short. Those without words are near
# duplicates of each other, as are the three with identical text.
ROW_COUNTS_BY_STAGE = [8, 15, 10, 15, 15]


def create_df_with_extra_columns(spark, column_names):
    """Create the edge-case DataFrame with an all-null column and extra columns set to their own names."""
    extra_columns = {"lang": lit(None).cast("string")} | {
        name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, *column_names]
    }
    return create_corpus_df(spark, make_edge_case_rows()).withColumns(extra_columns)


def assert_extra_columns_preserved(rows, column_names=()):
    assert all(
        row.lang is None and row[name] == name
        for row in rows
        for name in [*CONFLICTING_COLUMN_NAMES, *column_names]
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_overwrites_only_output_columns(spark, name):
    operator = OPERATORS[name][0]
    output_columns = OPERATORS[name][1].split()
    documents_df = create_df_with_extra_columns(spark, output_columns)
    result_df = operator(documents_df)
    rows = result_df.collect()
    assert result_df.columns == documents_df.columns
    assert_rows_equal(
        [row[:1] for row in rows], [row[:1] for row in make_edge_case_rows()]
    )
    assert_extra_columns_preserved(rows)
    assert all(row[column] != column for row in rows for column in output_columns)
    assert all(
        row[column] is not None
        for row in rows
        for column in set(output_columns) - {"rejected_by"}
    )
    first, second = (row for row in rows if row.doc_id == 9008)
    assert first == second


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_empty_output_for_empty_input(spark, name):
    operator, output_columns = OPERATORS[name]
    result_df = operator(create_corpus_df(spark, []))
    assert (
        result_df.columns == ["doc_id", "text", *output_columns.split()]
        and result_df.collect() == []
    )


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(dict(STAGES).values(), ROW_COUNTS_BY_STAGE))
)
def test_stage_preserves_extra_columns_and_handles_empty_input(
    spark, small_folder, stage, kept
):
    extra_columns = ["kept", "n_words", "n_lines", "fingerprint", "component_id"]
    documents_df = create_df_with_extra_columns(spark, extra_columns).withColumn(
        "n_chars", lit(None).cast("long")
    )
    result_df = stage(spark, documents_df, small_folder)
    assert result_df.columns[: len(documents_df.columns)] == documents_df.columns
    assert stage is STAGES[-1][1] or result_df.dtypes == documents_df.dtypes
    assert len(rows := result_df.collect()) == kept
    assert_extra_columns_preserved(rows, extra_columns)
    assert stage(spark, documents_df.limit(0), small_folder).collect() == []
