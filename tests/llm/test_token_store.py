"""Test that token shards round-trip the tokenizers library's output, ordered by document ID."""

import struct
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chalkmart.llm.token_shards import ShardReader, ShardWriter
from chalkmart.llm.token_store import TokenStore
from chalkmart.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_rows, settings

EOS_ID = 2
ROWS = [
    *edge_case_documents(),
    *((100 + seed, random_text(seed, 25)) for seed in range(400)),
]


def write(documents, output_dir, end_id=EOS_ID, **options):
    path = tokenizer_path("word_bpe_49k.json")
    return TokenStore.write(documents, str(output_dir), path, end_id, **options)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    with settings(spark, LARGE_DATA_CONF):
        documents = with_colliding_columns(make_documents_df(spark, ROWS))
        return write(documents, tmp_path_factory.mktemp("tokens"), shard_bytes=2000)


def test_stored_token_ids_match_library(store):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, EOS_ID]) for doc_id, text in ROWS
    ]
    expected = [
        (doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        for doc_id, ids in encoded
    ]
    assert_same_rows(collect_rows(store.read(), "doc_id", "n_tokens", "ids"), expected)


def test_documents_are_contiguous_and_sorted_by_id_across_shards(store):
    offsets, doc_ids, lengths = zip(
        *collect_rows(store.read(), "start", "doc_id", "n_tokens")
    )
    assert store.shards().count() > store.shards().select("part").distinct().count() > 4
    assert list(offsets) == [0, *accumulate(lengths[:-1])]
    assert list(doc_ids) == [None] * 3 + sorted(
        doc_id for doc_id, _ in ROWS if doc_id is not None
    )


def test_reads_selected_documents_by_id(store):
    requested_ids = [0, 5, 321, 9999]
    expected = [row for row in collect_rows(store.read()) if row[0] in requested_ids]
    assert len(expected) == 4 and collect_rows(store.read(requested_ids)) == expected
    assert store.read([]).collect() == []


def test_shared_dictionary_improves_compression_of_short_documents(store, tmp_path):
    uint32_buffers = [bytes(row.ids) for row in store.read(range(100, 500)).collect()]
    uint16_buffers = [
        pa.array(memoryview(buffer).cast("I"), pa.uint16()).buffers()[1]
        for buffer in uint32_buffers
    ]
    sizes = []
    for name, dictionary in (("shared", store.dictionary), ("none", b"")):
        writer = ShardWriter(str(tmp_path / name), dictionary, 2)
        for doc_id, buffer in enumerate(uint16_buffers):
            writer.add(doc_id, buffer.to_pybytes())
        sizes.append(writer.finish()["size"].sum())
    assert sizes[0] < 0.9 * sizes[1]


def test_shard_reader_rejects_mismatched_dictionary(store):
    with pytest.raises(ValueError, match="dictionary"):
        ShardReader(
            f"{store.path}/{store.shards().first().file}", store.dictionary + b"x", 2
        )


def test_read_ignores_orphan_files_from_failed_attempts(store):
    expected = collect_rows(store.read())
    (Path(store.path) / "shards" / "000000-0000-abandoned.ids").write_bytes(b"cut sho")
    assert collect_rows(TokenStore(store.spark, store.path).read()) == expected


def test_write_raises_when_store_already_exists(spark, store):
    with pytest.raises(FileExistsError):
        write(make_documents_df(spark, []), store.path)


def test_token_ids_above_uint16_range_round_trip(spark, tmp_path):
    store = write(
        make_documents_df(spark, [(1, None)]), tmp_path.as_uri(), end_id=70_000
    )
    assert collect_rows(store.read()) == [(1, 0, 1, struct.pack("<I", 70_000))]


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert write(make_documents_df(spark, []), tmp_path).read().collect() == []
