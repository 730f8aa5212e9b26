"""A toxicity classifier trained with counterfactual examples to be insensitive to identity terms."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rankcast.llm.arrays import find, to_list_array, find_runs, sigmoid, to_struct_array
from rankcast.llm.corpus import (
    map_chunks,
    join_one_row_per_key,
    apply_chunked_udf,
    settle,
    text_bytes,
)
from rankcast.llm.words import ALPHANUMERIC, Words, split_words, count_terms

# Groups of interchangeable terms. Each ends with a neutral word, so identity terms score the same as a neutral one.
IDENTITY_GROUPS = (
    "women men girls boys muslims christians jews hindus buddhists sikhs atheists gays lesbians immigrants refugees"
    " africans arabs asians europeans latinos mexicans americans people",
    "woman man girl boy jew lesbian immigrant refugee person",
    "female male muslim christian jewish hindu buddhist sikh atheist gay bisexual queer straight transgender nonbinary"
    " black white african arab asian european latino mexican indian chinese american disabled deaf blind elderly local",
)

# Word prefixes of these byte lengths are also terms, so that unseen forms of a known stem are recognised.
STEM_BYTES = (4, 6)

# Added to a text's word count, so that a single word cannot dominate the score of a very short text.
SMOOTHING_WORDS = 50

# Maximum words per sentence. Longer sentences are split.
SENTENCE_WORDS = 64

SAMPLE_SEED = 42
COUNTERFACTUAL_BATCH_SIZE = 256
EXAMPLES_PER_TASK = 10_000
EXAMPLE_SCHEMA = StructType().add("label", "double").add("features", VectorUDT())


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    Training uses at most `max_labelled` documents, sampled by a seeded hash, and their `max_terms` most
    informative terms. `counterfactual_weight` is the total weight of the counterfactual examples, relative to
    a total of 1 for the labelled examples.
    """

    max_labelled: int = 50_000
    max_terms: int = 2**14
    min_chi_squared: float = 15.0
    counterfactual_weight: float = 10.0
    penalty: float = 1e-7
    identity_groups: Sequence[str] = IDENTITY_GROUPS


class ToxicityModel(NamedTuple):
    """Logistic regression on the square roots of term frequencies. The last weight is the intercept."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on `labels`, which has `doc_id` and a `label` of 0 or 1, using balanced class weights.

        Every labelled sentence with an identity term is rewritten with the alternative terms, and the change
        in log-odds is penalised. The model is linear, so that change equals the log-odds of the difference
        between the two feature vectors. Training on the difference with both labels adds a loss of
        log cosh(change / 2), a smooth absolute value, which lets MLlib minimise loss and penalty together.

        Null ids and invalid labels are ignored. A document with conflicting labels counts as toxic, and for
        duplicate ids an arbitrary text is used. If either class is missing, the model predicts the smoothed
        base rate for every text.
        """
        sample = settle(
            _sample_labelled_documents(documents, labels, settings.max_labelled)
        )
        n_toxic, n_clean = sample.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not n_toxic or not n_clean:
            return cls(np.zeros(0, np.uint64), np.log([(n_toxic + 1) / (n_clean + 1)]))
        terms = _select_terms_by_chi_squared(sample, n_toxic, n_clean, settings)
        labelled = map_chunks(
            sample, partial(_build_labelled_examples, terms=terms), EXAMPLE_SCHEMA
        )
        counterfactuals = settle(
            map_chunks(
                sample,
                partial(
                    _build_counterfactual_examples,
                    terms=terms,
                    groups=settings.identity_groups,
                ),
                EXAMPLE_SCHEMA,
            )
        )
        n_pairs = counterfactuals.count()
        pair_weight = settings.counterfactual_weight / (2 * n_pairs) if n_pairs else 0.0
        examples = labelled.withColumn(
            "weight", when(col("label") == 1, 0.5 / n_toxic).otherwise(0.5 / n_clean)
        ).union(
            counterfactuals.select(
                explode(lit([0.0, 1.0])), "features", lit(pair_weight)
            )
        )
        # The intercept is a column of ones, which cancels in a difference. MLlib ignores it if it is constant.
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=settings.penalty,
            fitIntercept=not pair_weight,
            standardization=False,
            tol=1e-5,
        )
        model = estimator.fit(
            settle(examples.repartition((n_toxic + n_clean) // EXAMPLES_PER_TASK + 1))
        )
        *weights, intercept = model.coefficients.toArray()
        return cls(terms, np.array([*weights, intercept + model.intercept]))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a toxicity `score` between 0 and 1, computed from the full text alone.

        Null or empty text scores the same as text with no known terms. Ids are ignored, so duplicate rows get
        equal scores. Other columns pass through, an existing `score` is replaced, and empty input produces
        empty output.
        """
        terms, weights = self

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            rows, columns, values = _build_feature_matrix(texts, terms)
            return pa.array(sigmoid(np.bincount(rows, weights[columns] * values)))

        return documents.withColumn(
            "score", apply_chunked_udf(predict_probabilities, "double", text_bytes())
        )


def generate_counterfactuals(
    text: bytes, groups: Sequence[str] = IDENTITY_GROUPS
) -> Iterator[tuple[bytes, bytes]]:
    """Yield normalised (original, counterfactual) sentence pairs, one per substitution of an identity term."""
    substitutes = {
        term: group
        for group in map(bytes.split, map(str.encode, groups))
        for term in group
    }
    if substitutes.keys().isdisjoint(split_words(text, ALPHANUMERIC)):
        return
    for sentence in re.split(rb"[.!?\n]", text):
        for words in batched(split_words(sentence, ALPHANUMERIC), SENTENCE_WORDS):
            for index, term in enumerate(words):
                for substitute in substitutes.get(term, ()):
                    if substitute != term:
                        yield b" ".join(words), b" ".join(
                            [*words[:index], substitute, *words[index + 1 :]]
                        )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("double").alias("label")
    )
    sample_key = xxhash64("doc_id", lit(SAMPLE_SEED)) / 2.0**64 + 0.5
    # Downsample first so that each task sends fewer rows to the final top-k merge.
    candidates = deduped_labels.filter(
        sample_key <= (2 * limit + 100) / max(deduped_labels.count(), 1)
    )
    sampled_labels = broadcast(candidates.orderBy(sample_key, "doc_id").limit(limit))
    matches_by_id = (
        documents.select("doc_id")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    labels_with_counts = broadcast(
        settle(matches_by_id.agg(count("*").alias("repeats")))
    )
    return join_one_row_per_key(
        documents.select("doc_id", text_bytes()), labels_with_counts, "doc_id"
    )


def _compute_term_frequencies(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (term, text index, frequency) arrays for the distinct words and stems of each text."""
    words = Words(texts, ALPHANUMERIC)
    hashes = np.concatenate(
        [
            words.hashes(),
            *(words.hashes(size) * np.uint64(2 * size + 1) for size in STEM_BYTES),
        ]
    )
    terms, text_indices, occurrences = count_terms(
        hashes, np.tile(words.owners, 1 + len(STEM_BYTES))
    )
    return (
        terms,
        text_indices,
        occurrences / (words.counts[text_indices] + SMOOTHING_WORDS),
    )


def _select_terms_by_chi_squared(
    sample: DataFrame, n_toxic: int, n_clean: int, settings: ToxicitySettings
) -> np.ndarray:
    """Return the sorted terms whose presence is most associated with the label, by the chi-squared test."""

    def count_documents_per_term(chunk: pa.RecordBatch) -> dict:
        terms, text_indices, _ = _compute_term_frequencies(chunk["text"])
        starts, sizes = find_runs(terms)
        toxic_counts = np.add.reduceat(chunk["label"].to_numpy()[text_indices], starts)
        return {
            "term": terms[starts].view(np.int64),
            "texts": sizes,
            "toxic": toxic_counts,
        }

    counts = map_chunks(
        sample, count_documents_per_term, "term long, texts int, toxic int"
    ).groupBy("term")
    doc_freq = F.sum("texts")
    toxic_rate = n_toxic / (n_toxic + n_clean)
    deviation = greatest(F.abs(F.sum("toxic") - doc_freq * toxic_rate) - 0.5, lit(0))
    chi_squared = try_divide(
        deviation**2,
        doc_freq * (1 - doc_freq / (n_toxic + n_clean)) * toxic_rate * (1 - toxic_rate),
    )
    significant = counts.agg(chi_squared.alias("chi_squared")).filter(
        col("chi_squared") >= settings.min_chi_squared
    )
    top_terms = (
        significant.orderBy(desc("chi_squared"), "term")
        .limit(settings.max_terms)
        .collect()
    )
    return np.sort(np.array([row.term for row in top_terms], np.int64).view(np.uint64))


def _build_feature_matrix(
    texts: pa.Array, known_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse feature matrix as (rows, columns, values), with a final column of ones for the intercept."""
    terms, text_indices, frequencies = _compute_term_frequencies(texts)
    columns = find(known_terms, terms)
    all_rows = np.arange(len(texts))
    is_known = columns >= 0
    return (
        np.concatenate([text_indices[is_known], all_rows]),
        np.concatenate([columns[is_known], np.full(len(texts), len(known_terms))]),
        np.concatenate([np.sqrt(frequencies[is_known]), np.ones(len(texts))]),
    )


def _to_sparse_vectors(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> pa.Array:
    """Convert a sparse COO matrix to MLlib vectors, summing duplicate entries."""
    flat_indices, inverse = np.unique(rows * shape[1] + columns, return_inverse=True)
    sums = np.bincount(inverse, values)
    rows, columns = np.divmod(flat_indices[sums != 0], shape[1])
    sizes = np.bincount(rows, minlength=shape[0])
    return to_struct_array(
        type=np.zeros(shape[0], np.int8),
        size=np.full(shape[0], shape[1]),
        indices=to_list_array(columns, sizes),
        values=to_list_array(sums[sums != 0].astype(float), sizes),
    )


def _build_labelled_examples(chunk: pa.RecordBatch, terms: np.ndarray) -> dict:
    features = _to_sparse_vectors(
        *_build_feature_matrix(chunk["text"], terms), (len(chunk), len(terms) + 1)
    )
    return {"label": chunk["label"], "features": features}


def _build_counterfactual_examples(
    chunk: pa.RecordBatch, terms: np.ndarray, groups: Sequence[str]
) -> dict:
    """Build examples from the feature difference between each sentence and each of its counterfactuals."""

    def compute_differences(pairs: Sequence[tuple[bytes, bytes]]) -> pa.Array:
        rows, columns, values = _build_feature_matrix(
            pa.array(chain.from_iterable(pairs), pa.binary()), terms
        )
        return _to_sparse_vectors(
            rows // 2,
            columns,
            np.where(rows % 2, -values, values),
            (len(pairs), len(terms) + 1),
        )

    sentence_pairs = (
        pair
        for text in chunk["text"].to_pylist()
        for pair in generate_counterfactuals(text, groups)
    )
    features = pa.concat_arrays(
        [
            compute_differences([]),
            *map(
                compute_differences, batched(sentence_pairs, COUNTERFACTUAL_BATCH_SIZE)
            ),
        ]
    )
    return {"label": np.zeros(len(features)), "features": features}
