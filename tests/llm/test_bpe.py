"""Test speculative BPE against naive merging, and the codec against the tokenizers library."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from samefirm.functions.ragged import Ragged
from samefirm.llm.bpe import BpeCodec
from samefirm.llm.merges import MergeTable
from samefirm.llm.pieces import PieceCache, tokenizer_path
from samefirm.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from samefirm.llm.words import as_lists
from tests.compare import assert_rows
from tests.llm.corpora import (
    TEXT_STRATEGY,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
    words,
)


@pytest.fixture(scope="module")
def codec():
    return BpeCodec(tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


def apply_merges_naive(word, merges):
    word = list(word)
    for left, right, merged_id in merges:
        for i in range(len(word)):
            if word[i : i + 2] == [left, right]:
                word[i : i + 2] = [merged_id]
    return word


@pytest.mark.parametrize("seed", range(8))
def test_verification_flags_exactly_the_incorrect_speculations(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(range(len(vocabulary)), k=2)
        token = vocabulary[left] + vocabulary[right]
        if token not in vocabulary and len(token) < 7:
            merges.append((left, right, len(vocabulary)))
            vocabulary.append(token)
    input_words = [
        word for length in range(1, 10) for word in product((0, 1), repeat=length)
    ]
    input_words += [rng.choices((0, 1), k=length) for length in (65, 200, 700)] + [
        [0] * 301
    ]
    lengths = np.array([len(word) for word in input_words])
    symbols = Ragged.from_lengths(lengths, np.concatenate(input_words))
    merge_table = MergeTable(np.array(merges), len(vocabulary))

    expected = [apply_merges_naive(word, merges) for word in input_words]
    assert as_lists(merge_table.encode(symbols)).to_pylist() == expected
    speculated = merge_table.speculate(symbols)
    is_mismatch = [a != b for a, b in zip(as_lists(speculated).to_pylist(), expected)]
    assert merge_table.failing(speculated).tolist() == is_mismatch and not all(
        is_mismatch
    )


@given(st.lists(TEXT_STRATEGY, max_size=4))
@settings(deadline=None, max_examples=300)
def test_encoding_matches_reference_tokenizer(codec, library, texts):
    cache = PieceCache(codec.encode_pieces, capacity=200)
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        assert (
            as_lists(cache.encode(pa.array(texts, pa.string()))).to_pylist() == expected
        )


def test_document_round_trip_matches_reference_tokenizer(spark, codec, library):
    long_texts = [
        generate_text(150_000, 0, "bb"),
        "".join(words(10_000, 1)),
        "a" * 30_001,
    ]
    rows = with_edge_case_rows(
        [
            generate_text(50, 0),
            generate_text(50, 1, "cc"),
            "The 12 lazy dogs.",
            *long_texts,
        ]
    )
    expected = []
    for doc_id, text in rows:
        token_ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, token_ids, library.decode(token_ids, skip_special_tokens=False))
        )
    documents_df = create_documents_df(spark, rows)
    assert_rows(codec.round_trip(documents_df), expected)
    assert_rows(
        codec.decode(codec.encode(documents_df)), [(row[0], row[2]) for row in expected]
    )


def test_word_decoding_skips_unknown_and_null_token_ids(spark, codec, library):
    token_ids = library.encode(
        "Grüße,  WELT <|endoftext|> 😀", add_special_tokens=False
    ).ids
    rows = [(1, [-1, *token_ids, None, 10**6]), (2, None), (3, [])]
    decoded_df = codec.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), True
    )
    assert_rows(decoded_df, [(1, "grüße , welt <|endoftext|> 😀"), (2, ""), (3, "")])


def test_empty_input_returns_no_rows(spark, codec):
    assert codec.round_trip(create_documents_df(spark, [])).count() == 0


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError):
        BpeCodec(tokenizer_path(BYTE_TOKENIZER))
    with pytest.raises(ValueError):
        MergeTable(np.array([(3, 0, 2), (0, 1, 3)]), 4)
