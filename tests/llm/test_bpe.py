"""Tests for BPE by tree concatenation, against full-text encoding with the tokenizers library."""

import os
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from stallbook.llm import bpe
from stallbook.llm.queries import TOKENIZER_FILE
from stallbook.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    read_tokenizer_definition,
)
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    random_text,
    table,
)
from tests.support import assert_same_rows, collect_rows

# Synthetic fragments whose tokenization depends on the adjacent text.
FRAGMENTS = [
    *(" ", "  ", "\n", "\n\n", "\t", "\u00a0", "\u0085", "\x1c", "\u3000"),
    *(
        "'",
        "'s",
        "'ll",
        "s",
        "a",
        "ab",
        "the",
        "é",
        "e\u0301",
        "漢",
        "😀",
        "0",
        "19",
        "-",
        "=",
        "!",
    ),
    *("<|endoftext|>", "<|", "endoftext", "|>"),
]
TEXTS = st.lists(
    st.builds(
        str.__mul__,
        st.sampled_from(FRAGMENTS),
        st.sampled_from([1, 1, 1, 2, 3, 40, 333]),
    ),
    max_size=60,
).map("".join)


def get_tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@cache
def vocabulary() -> Vocabulary:
    return Vocabulary(*read_tokenizer_definition(get_tokenizer_path()))


def reference_token_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(TEXTS, st.lists(st.floats(0, 1), max_size=7))
def test_concatenating_arbitrary_splits_matches_full_text_encoding(
    text, split_fractions
):
    offsets = [
        0,
        *sorted(int(fraction * len(text)) for fraction in split_fractions),
        len(text),
    ]
    leaves = [vocabulary().encode(text[start:end]) for start, end in pairwise(offsets)]
    assert vocabulary().concatenate(leaves).tolist() == reference_token_ids(text)


def test_encode_matches_reference_across_unicode_code_points():
    for code_point in [
        *range(0xD800),
        *range(0xE000, 0x1_0000),
        *range(0x1_0000, 0x3_4000, 7),
    ]:
        text = f"{chr(code_point)}'s  {chr(code_point)}"
        assert np.frombuffer(
            vocabulary().encode(text), TOKEN_ID_DTYPE
        ).tolist() == reference_token_ids(text)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(50_250, 50_260))))
def test_decode_matches_reference_for_arbitrary_token_ids(token_ids):
    packed_ids = pa.array([b"", np.array(token_ids, TOKEN_ID_DTYPE).tobytes()])
    assert vocabulary().decode(packed_ids) == [
        "",
        library().decode(token_ids, skip_special_tokens=False),
    ]


def test_long_and_edge_case_rows_round_trip_through_shuffled_leaves(spark):
    rows = [
        (1, "a" * 9001),
        (2, random_text(2, 900).replace(" ", "")),
        (2, "😀漢字" * 700),
        (3, "<|endoftext|> x" * 200),
        (4, " " * 3000 + "end"),
        *edge_case_documents(),
    ]
    encoded_df = bpe.encode(
        create_documents_df(spark, rows),
        get_tokenizer_path(),
        leaf_bytes=200,
        round_trip=True,
    )
    decoded_df = bpe.decode(encoded_df, get_tokenizer_path())
    expected = [
        (
            doc_id,
            len(ids := reference_token_ids(text)),
            np.array(ids, TOKEN_ID_DTYPE).tobytes(),
            text or "",
            text or "",
        )
        for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(decoded_df), expected)


def test_unpack_token_ids_converts_binary_to_array(spark):
    id_lists = [[], [0, 255, 256, 50_256]]
    rows = [(np.array(ids, TOKEN_ID_DTYPE).tobytes(),) for ids in id_lists]
    packed_df = table(spark, "ids binary", [*rows, (None,)])
    assert [
        ids for (ids,) in packed_df.select(bpe.unpack_token_ids(col("ids"))).collect()
    ] == [*id_lists, None]


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            create_documents_df(spark, []), get_tokenizer_path("word_bpe_49k.json")
        )


def test_empty_input_returns_empty_result(spark):
    assert bpe.encode(create_documents_df(spark, []), get_tokenizer_path()).isEmpty()
