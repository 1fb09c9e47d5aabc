"""Test token counts against encoding whole texts with each tokenizer's own library."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chalkmart.llm.pretokens import PreTokens
from chalkmart.llm.token_counts import count_tokens, frequent_pre_tokens
from chalkmart.llm.tokenizer_files import LibraryTokenizer, tokenizer_path
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents_df,
    edge_case_documents,
    get_executed_plan,
    tricky_texts,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOKENIZER_FILES = [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]

read_tokenizer_cached = cache(LibraryTokenizer.read)


@cache
def library_encoder(path: str):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def assert_counts_match_library(spark, path, **options):
    rows = edge_case_documents()
    counts_df = count_tokens(make_documents_df(spark, rows), path, **options)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    encode = library_encoder(path)
    expected = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    ]
    assert_same_rows(collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens"), expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, database=None)
@given(text=tricky_texts.filter(bool))
@example(text="J\u030c T\u0308")
@example(text="<|ENDOFTEXT|> A\nB")
def test_pre_token_encoding_matches_whole_text_encoding(name, text):
    path = tokenizer_path(name)
    tokenizer = read_tokenizer_cached(path)
    pre_tokens = PreTokens.of(tokenizer.simplified(pa.array([tokenizer.prefix + text])))
    token_ids = tokenizer.encode(pre_tokens.distinct.take(pre_tokens.codes))
    assert tokenizer.may_cut and sum(token_ids, []) == library_encoder(path)(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_counts_match_library(spark, name):
    assert_counts_match_library(spark, tokenizer_path(name))


@pytest.mark.parametrize("table_size", [0, 20])
def test_lookup_table_size_does_not_affect_counts(spark, table_size):
    assert_counts_match_library(
        spark, tokenizer_path(SENTENCEPIECE_MODEL), table_size=table_size
    )


def test_lookup_table_holds_most_frequent_pre_tokens(spark):
    documents_df = make_documents_df(
        spark, [(1, "x" + " often" * 9 + " twice twice once")]
    )
    assert frequent_pre_tokens(documents_df, "text", 1).to_pylist() == [b" often"]


def test_falls_back_to_whole_texts_when_splitting_is_unsafe(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(tokenizer_path("byte_bpe_50k.json")).read_bytes()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_config["truncation"] = {
        "max_length": 5,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    path = tmp_path / "prefixing.json"
    path.write_text(json.dumps(tokenizer_config))
    assert not LibraryTokenizer.read(str(path)).may_cut
    assert_counts_match_library(spark, str(path))


def test_count_tokens_avoids_shuffle_and_preserves_other_columns(spark):
    counts_df = count_tokens(
        with_colliding_columns(make_documents_df(spark, [(1, "a b")])),
        tokenizer_path(SENTENCEPIECE_MODEL),
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    assert_colliding_columns_preserved(counts_df, ("n_bytes", "n_tokens"))


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), tokenizer_path(SENTENCEPIECE_MODEL)
        ).collect()
        == []
    )
