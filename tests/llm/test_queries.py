"""Test the corpus queries on sample tables against SQL, reference libraries or held-out rows."""

import hashlib
import struct
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chalkmart.llm import queries
from chalkmart.llm.__main__ import QUERIES, main
from chalkmart.llm.plain_sql import statement_for
from chalkmart.llm.simhash import fingerprint
from chalkmart.llm.tokenizer_files import tokenizer_path
from tests.llm.support import make_documents_df, with_colliding_columns, words_of
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def documents(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def texts(documents):
    return {doc_id: row["text"] or "" for doc_id, row in documents.items()}


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("query", [queries.line_dedup, queries.contamination])
def test_queries_match_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement_for(query)).to_arrow_table()
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_rows(result_df), zip(*expected.to_pydict().values()))


def test_token_counts_match_sentencepiece(spark, data_dir, texts):
    model = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_TOKENIZER))
    counts = [
        (doc_id, len(text.encode()), len(model.encode(text)))
        for doc_id, text in texts.items()
    ]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert collect_rows(queries.token_counts(spark, data_dir)) == expected


def test_token_files_match_library_token_ids(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected, offset = [], 0
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        )
        offset += len(token_ids)
    assert collect_rows(queries.token_files(spark, data_dir)) == expected


def test_bpe_round_trip_digests_match_library(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(payload).hexdigest()
            for payload in (pack_token_ids(token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_rows(queries.bpe_round_trip(spark, data_dir)) == expected


def test_fingerprints_are_unsigned_hex_and_duplicates_share_a_group(
    spark, data_dir, texts
):
    group_by_text = {}
    for doc_id, hex_fingerprint, group_id in collect_rows(
        queries.simhash_groups(spark, data_dir)
    ):
        assert (
            hex_fingerprint == f"{fingerprint(texts[doc_id].encode(), 4) % 2**64:016x}"
        )
        assert group_by_text.setdefault(texts[doc_id], group_id) == group_id <= doc_id
    assert len(set(group_by_text.values())) < len(group_by_text) < len(texts)


def test_language_id_is_accurate_on_held_out_rows(spark, data_dir, documents):
    rows = collect_rows(
        queries.language_id(spark, data_dir), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in rows] == [
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in documents
    ]
    assert (
        np.mean(
            [
                documents[doc_id]["lang"] == lang_pred
                for doc_id, held_out, lang_pred in rows
                if held_out
            ]
        )
        > 0.97
    )


def test_lattice_scores_fit_only_on_training_folds(spark, data_dir, texts):
    token_counts = {doc_id: len(words_of(text)) + 1 for doc_id, text in texts.items()}
    n_train_tokens = sum(
        count for doc_id, count in token_counts.items() if assign_fold(doc_id, 7) != 2
    )
    rows = queries.lattice_scores(spark, data_dir).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == token_counts
    assert {row.train_tokens for row in rows} == {n_train_tokens}
    assert {row.held_out for row in rows if row.n_known < row.n_tokens} == {True}
    assert all(-np.inf < row.score < 0 for row in rows)


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    ground_truth = set()
    for query_id, query_vector in zip(ids[ids % 20 == 0], vectors[ids % 20 == 0]):
        ranked_ids = ids[np.argsort(-vectors @ query_vector)]
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:20]
        }
    neighbours_df = queries.nearest_neighbours(spark, str(data_root / "sf0.1"))
    pairs = collect_rows(neighbours_df, "query_id", "vec_id")
    assert len(pairs) == len(ground_truth) and len(
        ground_truth.intersection(pairs)
    ) >= 0.9 * len(ground_truth)


def test_shard_sizes_are_within_one_document_of_the_mean(spark, data_dir, texts):
    sharded_df = queries.balanced_shards(spark, data_dir)
    text_bytes = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(text_bytes[doc_id]) + 1,
            zlib.crc32(text_bytes[doc_id]),
            "bytes",
            None,
        )
        for doc_id in text_bytes
    ]
    assert collect_rows(sharded_df.drop("shard", "slot")) == expected
    sizes = np.array(collect_rows(sharded_df.groupBy("shard").sum("size")))[:, 1]
    assert (
        len(sizes) == 8
        and np.abs(sizes - sizes.mean()).max() <= max(map(len, text_bytes.values())) + 1
    )


@pytest.fixture(scope="module", params=[0, 3], ids=["no rows", "only nulls"])
def hollow_folder(request, spark, tmp_path_factory):
    """Write empty or all-null tables with colliding columns; return the path and document count."""
    directory = tmp_path_factory.mktemp("hollow")
    documents = with_colliding_columns(
        make_documents_df(spark, [()] * request.param, "lang")
    )
    tables = {
        "documents": documents,
        "benchmark": documents.withColumn("item_id", documents["doc_id"]),
        "embeddings": documents.selectExpr(
            "*", "doc_id AS vec_id", "array(float(NULL)) embedding"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(directory / f"{name}.parquet"))
    return str(directory), request.param


@pytest.mark.parametrize("query", QUERIES)
def test_empty_or_all_null_tables_return_expected_row_count(
    spark, hollow_folder, query
):
    directory, n_documents = hollow_folder
    expected = 0 if query is queries.nearest_neighbours else n_documents
    assert len(query(spark, directory).collect()) == expected


def test_cli_writes_query_result(spark, data_dir, texts, tmp_path):
    main(["balanced_shards", data_dir, str(tmp_path / "shards")])
    assert pq.read_table(tmp_path / "shards").num_rows == len(texts)
