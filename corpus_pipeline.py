"""Turn raw documents into training tokens: filter, remove boilerplate, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. See each stage's operator for how it handles nulls,
empty and long texts, duplicate ids, duplicate rows, empty tables and extra columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rankcast.llm.decontamination import drop_contaminated
from rankcast.llm.line_dedup import without_repeated_lines
from rankcast.llm.quality_rules import drop_rejected
from rankcast.llm.queries import read_benchmark, read_documents
from rankcast.llm.simhash import drop_near_duplicates
from rankcast.llm.tokenizer import tokenize
from rankcast.llm.vocabulary import Vocabulary
from rankcast.session import start_session
from rankcast.sources.storage import create_scratch_folder, scratch_scope, store


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are rejected as too short."""
    return drop_rejected(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents and recompute `n_chars`."""
    return without_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item in `sf_dir`."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding `token_ids`, `n_tokens` and a round-trip decoding check."""
    return tokenize(docs, Vocabulary.load())


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each result is written under its stage's name in `output` (a scratch folder by default) and read back.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = output or create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="where the documents and the benchmark are",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where each stage puts its result",
    )
    args = parser.parse_args(argv)
    spark = start_session("corpus-pipeline")
    run(spark, args.input, args.output)
    for name, _ in STAGES:
        print(
            f"{name}: {spark.read.parquet(f'{args.output}/{name}').count()} documents"
        )


if __name__ == "__main__":
    main()
