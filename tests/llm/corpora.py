"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import product

from rankcast.sources.tables import create_small_dataframe

SYLLABLES = ["ka", "lo", "mi", "ré", "su", "tan", "vo", "ße", "ni", "dor", "ul", "pe"]
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]

# Force large-table query plans on small inputs: shuffle joins, multiple tasks and multiple batches per task.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key hash block number repeats _row0 _found0 _result0 _lookup__row1 a.b".split()
)


def generate_text(seed, n_words):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def apply_random_edits(text, seed, n_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [rng.choice(VOCABULARY)], [rng.choice(VOCABULARY), words[index]]]
        )
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering nulls, empty and very long texts, non-Latin scripts, and duplicate IDs and rows."""
    shared_text = generate_text("odd", 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "One"),
        (9005, "ÉCOLE İstanbul 漢字 🙂 no break \x00 \x1c ▁\x85"),
        (9006, generate_text("long", 30_000)),
        (9007, "x" * 20_000),
        (9008, shared_text),
        (9008, shared_text),
        (9009, generate_text("tie", 40)),
        (9009, generate_text("other tie", 40)),
        (None, shared_text),
        (None, None),
        (-(2**63), generate_text("lowest", 30)),
        (2**63 - 1, generate_text("highest", 30)),
    ]


def create_corpus_df(spark, rows):
    """Create a (doc_id, text) DataFrame with three partitions."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def create_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")
