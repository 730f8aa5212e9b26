"""Per-document reports for each operator, run with production settings on the tables in a folder.

Long outputs are reported as SHA-256 digests so that runs can be compared without storing the texts again.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from rankcast.llm.corpus import text_or_empty
from rankcast.llm.decontamination import mark_contamination
from rankcast.llm.line_dedup import drop_repeated_lines
from rankcast.llm.passage_dedup import remove_repeated_passages
from rankcast.llm.personal_data import PersonalDataModel
from rankcast.llm.quality_classifier import QualityModel
from rankcast.llm.quality_rules import BASE_RULES, apply_rules
from rankcast.llm.simhash import group_near_duplicates
from rankcast.llm.spans import total_span_length
from rankcast.llm.suffix_dedup import remove_repeated_bytes
from rankcast.llm.tokenizer import tokenize
from rankcast.llm.toxicity import ToxicityModel
from rankcast.llm.vocabulary import Vocabulary
from rankcast.operators.partitions import ensure_parallelism

DECISION_THRESHOLD = 0.7


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(spark.read.parquet(f"{folder}/documents.parquet"))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    documents = read_documents(spark, folder)
    held_out = _in_fold(1, of=3)
    labels = (
        _read_labels(spark, folder)
        .filter(~held_out)
        .select("doc_id", col("toxic").alias("label"))
    )
    return _select_predictions(
        ToxicityModel.fit(documents, labels).score(documents), held_out
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, using high-quality documents outside the held-out quarter as positives."""
    documents = read_documents(spark, folder)
    held_out = _in_fold(2, of=4)
    positives = _read_labels(spark, folder).filter(~held_out & (col("quality") == 1))
    return _select_predictions(
        QualityModel.fit(documents, positives).score(documents), held_out
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans as text, with counts by kind and a digest of those marked `certain`."""
    documents = read_documents(spark, folder)
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def serialize(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(certain_spans, lambda span: span["kind"] == kind), f"n_{kind}"
        )

    counts = map(count_spans, ["email", "ip", "card", "phone"])
    detections = PersonalDataModel.fit(documents).find(documents)
    return detections.select(
        "doc_id",
        *counts,
        _digest(serialize(certain_spans), "base"),
        serialize("spans").alias("spans"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remainder."""
    return remove_repeated_bytes(read_documents(spark, folder)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length(col("removed_spans")).alias("n_removed"),
        _array_size("removed_spans", "n_spans"),
        _digest("kept_bytes", "kept"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near duplicates of earlier passages (50+ words) and its deduplicated text."""
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        _array_size("passages", "n_passages"),
        to_json("passages").alias("passages"),
        "text",
    )


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SentencePiece token ids and whether they decode back to the original text."""
    encoded = tokenize(read_documents(spark, folder), Vocabulary.load())
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and the smallest id in its near-duplicate component."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return group_near_duplicates(read_documents(spark, folder)).select(
        "doc_id", fingerprint, "component_id"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's basic measures, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_rules(read_documents(spark, folder), report=measures)
    base_failed = reduce(or_, (rule.rejects(results) for rule in BASE_RULES))
    return results.select("doc_id", *measures, base_failed.alias("base_failed"), "kept")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's lines that occur in at least ten documents, and hash the remaining text."""
    cleaned = drop_repeated_lines(read_documents(spark, folder))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _digest(text_or_empty(), "kept")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    return mark_contamination(
        read_documents(spark, folder), read_benchmark(spark, folder)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids", "n_items"),
        _digest(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), "items"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC-32 of `doc_id` as a string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _digest(content: Column | str, name: str) -> Column:
    return sha2(content, 256).alias(f"{name}_sha256")


def _array_size(values: Column | str, name: str) -> Column:
    return size(values).cast("long").alias(name)
