import random

from pyspark.sql.functions import (
    array,
    array_max,
    concat_ws,
    lit,
    raise_error,
    sequence,
    sha2,
    transform,
)

from rankcast.llm.quality_rules import (
    RULES,
    Rule,
    apply_rules,
    build_cascade,
    drop_rejected,
    plan_cascade,
)
from tests.llm import plain
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, get_executed_plan

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = generate_text("clean", 60)

# Synthetic low-quality texts, keyed by the rule expected to reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 12)} {CLEAN_TEXT} {generate_text(2, 12)} {generate_text(2, 12)}",
    "symbols": CLEAN_TEXT.replace(" ", " | "),
    "capitals": CLEAN_TEXT.upper(),
    "digits": " ".join(map(str, range(1000, 1060))),
    "exclamations": CLEAN_TEXT.replace(" ", "! "),
    "word_length": " ".join(
        generate_text(seed, 6).replace(" ", "") for seed in range(30)
    ),
    "repeated_lines": CLEAN_TEXT + "\nread more" * 4,
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
}


def test_quality_metrics_match_reference(spark):
    rng = random.Random(4)
    parts = ["a ", "a ", "b ", "b ", "#é\n", "\n", " \t", "A\r\n"]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=doc_id))) for doc_id in range(200)
    ] + make_edge_case_rows()
    rows += [(300 + size, "a " * size) for size in range(7, 11)]
    result_df = apply_rules(create_corpus_df(spark, rows), report=METRIC_COLUMNS)
    assert_rows_equal(
        result_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *plain.compute_quality_metrics(text)) for doc_id, text in rows],
    )


def test_rules_reject_low_quality_text_and_keep_clean_text(spark):
    documents_df = create_corpus_df(
        spark,
        enumerate([CLEAN_TEXT, generate_text(1, 20), *LOW_QUALITY_TEXTS.values()]),
    )
    rejections_by_text = dict(
        documents_df.select(
            "text", array(*(build_cascade([rule])["rejected_by"] for rule in RULES))
        ).collect()
    )
    assert all(
        rule.name in rejections_by_text[LOW_QUALITY_TEXTS[rule.name]] for rule in RULES
    )
    assert_rows_equal(
        drop_rejected(documents_df), [(0, CLEAN_TEXT), (1, generate_text(1, 20))]
    )


def test_rules_are_ordered_by_rejections_per_second(spark):
    def slow_predicate(columns):
        salts = sequence(lit(1), lit(1000))
        digests = transform(
            salts, lambda salt: sha2(concat_ws("", columns["text"], salt), 512)
        )
        return (array_max(digests) != "") & (columns["n_words"] % 2 == 0)

    rules = [
        Rule("never", lambda columns: columns["n_words"] < 0),
        Rule("slow", slow_predicate),
        Rule("quick", lambda columns: columns["n_words"] % 3 == 0),
    ]
    profiles = plan_cascade(
        create_corpus_df(
            spark,
            [(doc_id, generate_text(doc_id, doc_id % 60)) for doc_id in range(600)],
        ),
        rules,
    )
    rejection_rates = [
        (profile.rule.name, profile.rejected_share) for profile in profiles
    ]
    assert rejection_rates == [("quick", 1 / 3), ("slow", 0.5), ("never", 0)]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        Rule("all", lambda columns: columns["n_words"] >= 0),
        Rule("fails", lambda columns: raise_error(columns["text"]).isNull()),
    ]
    assert_rows_equal(
        create_corpus_df(spark, [(1, CLEAN_TEXT)]).select(
            build_cascade(rules)["rejected_by"]
        ),
        [("all",)],
    )


def test_plan_has_no_python_udfs_or_shuffles(spark, small_folder):
    plan = get_executed_plan(
        apply_rules(spark.read.parquet(f"{small_folder}/documents.parquet")).select(
            "doc_id", "kept"
        )
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
