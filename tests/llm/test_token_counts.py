import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from copydesk.llm.queries import token_counts
from copydesk.llm.token_counts import count_tokens
from copydesk.llm.vocabularies import vocabulary_loader
from copydesk.session import create_small_dataframe
from tests.compare import assert_rows, collect_sorted_rows, run_sql
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    generate_prose,
    with_clashing_columns,
)

TOKENIZER_FILES = "piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"
PIECES, BYTES, WORDS = (
    f"{os.environ['TOKENIZER_DIR']}/{name}" for name in TOKENIZER_FILES
)


def load_reference_token_counter(path):
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def expected(rows, path=PIECES):
    token_counter = load_reference_token_counter(path)
    return [
        (doc_id, len((text or "").encode()), token_counter(text or ""))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("path", [PIECES, BYTES, WORDS])
def test_pre_token_piece_counts_sum_to_reference_token_count(path):
    vocabulary = vocabulary_loader(path)()
    token_counter = load_reference_token_counter(path)
    parts = st.sampled_from(
        [
            "the",
            "The",
            "'s",
            ";",
            " ",
            "   ",
            "\n",
            "\r",
            "\t",
            "▁",
            "12",
            "<|endoftext|>",
        ]
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(parts | st.text(max_size=3)).map("".join), min_size=1, max_size=4
        )
    )
    def assert_counts_match(texts):
        pre_tokens = vocabulary.pre_tokens(pa.array(texts)).to_pylist()
        assert [
            sum(vocabulary.count_pieces(text_pre_tokens))
            for text_pre_tokens in pre_tokens
        ] == list(map(token_counter, texts))

    assert_counts_match()


@pytest.mark.parametrize(
    ("path", "max_broadcast"), [(PIECES, 0), (PIECES, 700), (BYTES, 1 << 18)]
)
def test_counts_edge_case_and_long_texts_regardless_of_broadcast_limit(
    spark, path, max_broadcast
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 60_000), "the " * 50]
    assert_rows(
        count_tokens(create_documents(spark, texts), path, max_broadcast),
        expected(enumerate(texts), path),
    )


def test_deduplicates_rows_and_counts_texts_sharing_an_id_separately(spark):
    rows = [
        (1, "the rare zyxt the"),
        (1, "the other"),
        (None, "no id"),
        (None, None),
        (2, "the rare zyxt the"),
    ]
    documents = with_clashing_columns(
        create_small_dataframe(spark, rows + rows[:1] * 2 + rows[3:4], DOCUMENT_SCHEMA)
    )
    assert_rows(count_tokens(documents, PIECES, max_broadcast=1), expected(rows))


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither a .model nor a .json"):
        vocabulary_loader("ranks.tiktoken")


def test_query_matches_reference_tokenizer(spark, small_portal):
    rows = expected(
        collect_sorted_rows(run_sql(small_portal, "SELECT doc_id, text FROM documents"))
    )
    assert_rows(
        token_counts(spark, small_portal), [(*row, row[2] > 4096) for row in rows]
    )
