"""Tests for byte-pair encoding: round trips and parity with the tokenizers library."""

import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chalkmart.llm import bpe
from chalkmart.llm.token_ids import id_array
from chalkmart.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents_df,
    edge_case_documents,
    get_executed_plan,
    tricky_texts,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return bpe.BytePairCodec(path)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_lowest_rank_pair_merges_first_and_invalidates_overlapping_pairs():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (3, 4): (2, 34), (23, 4): (3, 234)}
    assert bpe.merge_symbols([1, 2, 3, 4], merges) == [1, 234]


def test_leftmost_pair_merges_first_on_rank_tie():
    assert bpe.merge_symbols([1] * 5, {(1, 1): (0, 11)}) == [11, 11, 1]
    assert bpe.merge_symbols([], {}) == []


@settings(max_examples=500, deadline=None, database=None)
@given(text=tricky_texts)
def test_encode_matches_reference_tokenizer_and_round_trips(codec, library, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [
        pack_token_ids(library.encode(text, add_special_tokens=False).ids)
    ]
    assert codec.decode(ids).to_pylist() == [text]


@settings(max_examples=300, deadline=None, database=None)
@given(
    ids=strategies.lists(
        strategies.integers(94, 200) | strategies.integers(50_200, 50_300)
    )
)
def test_decode_matches_reference_tokenizer(codec, library, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert codec.decode(pa.array([pack_token_ids(ids)])).to_pylist() == [expected]


def test_edge_cases_round_trip_in_fused_and_separate_steps(spark, path, library):
    rows = edge_case_documents()
    expected = [
        (doc_id, pack_token_ids(library.encode(text or "").ids), text or "")
        for doc_id, text in rows
    ]
    docs_df = make_documents_df(spark, rows)
    for result_df in (
        bpe.round_trip(docs_df, path),
        bpe.decode(bpe.encode(docs_df, path), path),
    ):
        assert "Exchange" not in get_executed_plan(result_df)
        assert_same_rows(collect_rows(result_df, "doc_id", "ids", "decoded"), expected)


def test_packed_ids_unpack_to_arrays_and_null_is_empty(spark, path):
    packed_df = spark.createDataFrame(
        pa.table({"ids": [pack_token_ids([15496, 2**32 - 1]), None]})
    )
    unpacked_df = bpe.decode(packed_df, path).select(id_array(F.col("ids")), "decoded")
    assert collect_rows(unpacked_df) == [([], ""), ([15496, 2**32 - 1], "Hello")]


def test_other_columns_pass_through(spark, path):
    result_df = bpe.round_trip(
        with_colliding_columns(make_documents_df(spark, [(1, "a b")])), path
    )
    assert_colliding_columns_preserved(result_df, ("ids", "decoded"))


def test_empty_input_returns_no_rows(spark, path):
    assert bpe.round_trip(make_documents_df(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(tokenizer_path("word_bpe_49k.json"))
