"""Rejecting junk by a cascade of rules, written in built-in expressions only."""

import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    btrim,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from rankcast.llm.corpus import let, text_or_empty, with_struct_fields
from rankcast.sources.storage import materialize

WHITESPACE = " \t\n\v\f\r"
REPEAT_WINDOW_WORDS = 8
SAMPLE_ROWS = 2000
SAMPLE_SEED = 42

# Timings below this are noise, and count as this.
MIN_SECONDS = 0.005


def _regex_counter(pattern: str) -> Callable[[Mapping[str, Column]], Column]:
    return lambda of: regexp_count(of["text"], lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: btrim(line, lit(WHITESPACE)) != "")


def _count_duplicates(values: Column) -> Column:
    """How many values equal an earlier one."""
    return let(values, lambda bound: F.size(bound) - F.size(array_distinct(bound)))


def _count_consecutive_repeats(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, place: word == get(words, place - 1)))


def _window_hashes(words: Column) -> Column:
    """A polynomial of the 32-bit word hashes of each window, built by doubling. It stays far below 2^63."""

    def doubled(width: int, hashes: Column) -> Column:
        halves = (
            F.slice(hashes, start, F.size(hashes) - width) for start in (1, 1 + width)
        )
        return zip_with(*halves, lambda first, second: first * 5**width + second)

    hashes = transform(words, lambda word: F.hash(word).cast("long"))
    for level in range(REPEAT_WINDOW_WORDS.bit_length() - 1):
        hashes = let(hashes, partial(doubled, 2**level))
    return hashes


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Hashes show cheaply that most texts repeat no window. The others have their windows sorted and compared."""
    size = REPEAT_WINDOW_WORDS

    def window_at(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, size), " ").alias("words"),
            start.alias("start"),
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window["words"].isin(
                get(ordered, place - 1)["words"], get(ordered, place + 1)["words"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        new_words = transform(
            starts,
            lambda start, place: least(start - get(starts, place - 1), lit(size)),
        )
        return aggregate(new_words, lit(0), lambda total, more: total + more)

    windows = transform(sequence(lit(1), F.size(words) - size + 1), window_at)
    exact = let(let(sort_array(windows), repeated_starts), covered)
    return (
        when(F.size(words) <= size, 0)
        .when(_count_duplicates(_window_hashes(words)) == 0, 0)
        .otherwise(exact)
    )


# What rules may ask about a text. Words are split at ASCII white space, and lines count if they hold one.
MEASURES: dict[str, Callable[[Mapping[str, Column]], Column]] = {
    "n_words": lambda of: F.size(of["words"]),
    "word_chars": lambda of: length(array_join(of["words"], "")),
    "n_code_points": lambda of: length(of["text"]),
    "n_symbols": _regex_counter(r"[#*$%&|<>]"),
    "n_capitals": _regex_counter("[A-Z]"),
    "n_digits": _regex_counter("[0-9]"),
    "n_exclamations": _regex_counter("!"),
    "n_worded_lines": lambda of: F.size(_non_blank_lines(of["text"])),
    "n_dup_lines": lambda of: _count_duplicates(_non_blank_lines(of["text"])),
    "n_stutters": lambda of: _count_consecutive_repeats(of["words"]),
    "n_repeat_words": lambda of: _count_words_in_repeated_windows(of["words"]),
}


class _MeasureResolver(dict):
    """Holds what is computed already, and gives the expression for any other measure."""

    def __missing__(self, name: str) -> Column:
        return MEASURES[name](self).cast("long")


class Rule(NamedTuple):
    """`rejects` gets the `text`, its `words` and the `MEASURES` by name. Where it gives null, the text passes."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda of: of["n_words"] < 20),
    Rule(
        "repeated_passages", lambda of: 100 * of["n_repeat_words"] > 30 * of["n_words"]
    ),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda of: 100 * of["n_symbols"] > 10 * of["n_words"]),
    Rule("capitals", lambda of: 100 * of["n_capitals"] > 30 * of["n_code_points"]),
    Rule("digits", lambda of: 100 * of["n_digits"] > 40 * of["n_code_points"]),
    Rule("exclamations", lambda of: 100 * of["n_exclamations"] > 30 * of["n_words"]),
    Rule(
        "word_length",
        lambda of: ~let(
            of["word_chars"], lambda n: n.between(2 * of["n_words"], 15 * of["n_words"])
        ),
    ),
    Rule(
        "repeated_lines", lambda of: 100 * of["n_dup_lines"] > 50 * of["n_worded_lines"]
    ),
    Rule("stuttering", lambda of: 100 * of["n_stutters"] > 25 * of["n_words"]),
)


class RuleProfile(NamedTuple):
    """The share of a sample that a rule rejects by itself, and how long it takes over that sample."""

    rule: Rule
    rejected_share: float
    seconds: float


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept`, the rule that a text was `rejected_by`, `n_words`, and the `MEASURES` named in `report`.

    Rules run in the order of `plan_cascade` and stop at the first rejection. A measure that is not reported
    is computed only for texts that reach its rule. The order may change `rejected_by`, but never `kept`.

    A null or empty text has no words, so all its measures are 0 and it is too short. Long texts are read
    whole. Each row is judged by its text alone, whatever its id and however often it comes. Other columns
    pass through unless a result replaces them, and an empty table gives an empty table.
    """
    ordered = [profile.rule for profile in plan_cascade(documents, rules, sample_rows)]
    return with_struct_fields(documents, build_cascade(ordered, report)).withColumn(
        "kept", col("rejected_by").isNull()
    )


def drop_rejected(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The rows that `apply_rules` keeps, unchanged."""
    ordered = [profile.rule for profile in plan_cascade(documents, rules, sample_rows)]
    return documents.filter(build_cascade(ordered)["rejected_by"].isNull())


def plan_cascade(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleProfile]:
    """Run each rule alone on about `sample_rows` random texts, and put most rejections per second first."""
    share = min(1.0, sample_rows / max(documents.count(), 1))
    sample = materialize(
        documents.select(text_or_empty().alias("text"))
        .sample(share, SAMPLE_SEED)
        .repartition(1)
    )

    def trial(tried: Sequence[Rule]) -> tuple[float, float]:
        rejected = sample.agg(
            avg(build_cascade(tried)["rejected_by"].isNotNull().cast("int"))
        )
        start = time.perf_counter()
        return rejected.collect()[0][0] or 0.0, time.perf_counter() - start

    # Reading and splitting a text is paid for once in a cascade. The first trial also warms the code up.
    overhead = min(trial([])[1] for _ in range(2))
    profiles = []
    for rule in rules:
        rejected_share, seconds = trial([rule])
        profiles.append(
            RuleProfile(rule, rejected_share, max(seconds - overhead, MIN_SECONDS))
        )
    return sorted(
        profiles,
        key=lambda profile: (
            -profile.rejected_share / profile.seconds,
            profile.seconds,
        ),
    )


def build_cascade(rules: Sequence[Rule], report: Sequence[str] = ()) -> Column:
    """A struct of `n_words`, the reported measures and `rejected_by`, the first of `rules` to reject the text."""
    reported = list(dict.fromkeys(["n_words", *report]))

    def measure(words: Column) -> Column:
        given = _MeasureResolver(text=text_or_empty(), words=words)

        def judge(known: Column) -> Column:
            measures = _MeasureResolver(
                given, **{name: known[name] for name in reported}
            )
            verdicts = [when(rule.rejects(measures), rule.name) for rule in rules]
            return known.withField(
                "rejected_by", coalesce(*verdicts, lit(None).cast("string"))
            )

        return let(struct(*(given[name].alias(name) for name in reported)), judge)

    return let(
        regexp_extract_all(text_or_empty(), lit(f"[^{WHITESPACE}]+"), 0), measure
    )
