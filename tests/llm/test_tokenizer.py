import random
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from rankcast.llm.tokenizer import decode, encode_texts, tokenize
from rankcast.llm.vocabulary import SPACE_MARK, Vocabulary, default_model_path
from rankcast.sources.tables import create_small_dataframe
from tests.llm.corpora import create_corpus_df, make_edge_case_rows
from tests.support import assert_rows_equal

BYTE_TOKENS = [bytes([value]) for value in range(256)]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def test_token_ids_match_sentencepiece_and_round_trip(
    spark, small_folder, vocabulary, library
):
    rng = random.Random(9)
    pieces = [
        library.id_to_piece(token_id).replace(SPACE_MARK, " ")
        for token_id in range(259, len(library))
    ]
    alphabets = [pieces, pieces[:500], " \n\r\t;a", "ab ", "=-* ", "漢字🙂\x00é<s>"]
    random_rows = [
        (doc_id, "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(40))))
        for doc_id in range(4000)
    ]
    whitespace_rows = [(size, " " * size + "a" * (size % 2)) for size in range(70)]
    documents_df = spark.read.parquet(f"{small_folder}/documents.parquet").select(
        "doc_id", "text"
    )
    rows = tokenize(
        documents_df.union(
            create_corpus_df(
                spark, random_rows + whitespace_rows + make_edge_case_rows()
            )
        ),
        vocabulary,
    ).collect()
    assert len(rows) == documents_df.count() + len(
        random_rows + whitespace_rows + make_edge_case_rows()
    )
    for row in rows:
        assert row.round_trip and library.decode(row.token_ids) == (row.text or "")
        assert row.n_tokens == len(row.token_ids)
        assert SPACE_MARK in (row.text or "") or row.token_ids == library.encode(
            row.text or ""
        )


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    word_id = library.piece_to_id(f"{SPACE_MARK}the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, word_id, word_id, 2], "the the"),
        ([-1, None, 10**6], "�" * 3),
        ([lead_byte_id], "�"),
    ]
    cases_df = create_small_dataframe(spark, cases, "ids array<int>, expected string")
    assert_rows_equal(cases_df.select("ids", decode(col("ids"), vocabulary)), cases)


def test_unigram_encoding_selects_most_likely_segmentation():
    rng = random.Random(10)
    scores = {
        "".join(rng.choices("abc", k=rng.randrange(2, 6))): -rng.uniform(1, 9)
        for _ in range(80)
    }
    scores |= dict.fromkeys("abc", -3.5)
    pieces = [*scores, *BYTE_TOKENS]
    vocabulary = Vocabulary(
        pieces,
        [scores.get(piece, 0.0) for piece in pieces],
        by_merges=False,
        leading_space=False,
    )

    @cache
    def compute_best_score(text):
        return max(
            (
                scores[piece] + compute_best_score(text[len(piece) :])
                for piece in scores
                if text.startswith(piece)
            ),
            default=0,
        )

    texts = ["".join(rng.choices("abc", k=rng.randrange(14))) for _ in range(300)]
    for text, token_ids in zip(
        texts, encode_texts(vocabulary, pa.array(texts, pa.binary())).to_pylist()
    ):
        assert "".join(pieces[token_id] for token_id in token_ids) == text
        assert sum(scores[pieces[token_id]] for token_id in token_ids) == pytest.approx(
            compute_best_score(text)
        )


@pytest.mark.parametrize("pieces", [["a"], ["a b", *BYTE_TOKENS]])
def test_rejects_vocabulary_without_byte_fallback_or_with_multiword_pieces(pieces):
    with pytest.raises(ValueError, match="byte fallback"):
        Vocabulary(pieces, [0.0] * len(pieces), by_merges=True)
