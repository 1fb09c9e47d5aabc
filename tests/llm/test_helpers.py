"""Test the columnar helpers, the worker cache and hash sampling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies

from chalkmart.llm import string_tables
from chalkmart.llm.buffers import iter_block_slices, sum_segments
from chalkmart.llm.pretokens import PreTokens
from chalkmart.llm.sampling import hash_sample
from chalkmart.llm.string_tables import Cache, StringTable
from tests.support import collect_rows

short_strings = strategies.binary(max_size=3)


@settings(deadline=None, database=None)
@given(strategies.lists(short_strings, unique=True), strategies.lists(short_strings))
def test_string_table_lookup_matches_list_index(stored_keys, extra_keys):
    lookup_keys = [*extra_keys, *stored_keys]
    indices = StringTable(pa.array(stored_keys, pa.binary())).find(
        pa.array(lookup_keys, pa.binary())
    )
    assert indices.tolist() == [
        stored_keys.index(key) if key in stored_keys else -1 for key in lookup_keys
    ]


def test_string_table_lookup_is_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        string_tables, "_hash", lambda keys: np.full(len(keys), 2**64 - 1, "u8")
    )
    table = StringTable(pa.array([b"a", b"b", b"c"]))
    assert table.find(pa.array([b"c", b"x", b"a"])).tolist() == [2, -1, 0]


def test_block_slices_cover_all_strings_without_splitting_any():
    strings = pa.array([b"skipped", b"", b"abcdefghij", b"k", b"lm", b""])[1:]
    assert [strings[block].to_pylist() for block in iter_block_slices(strings, 4)] == [
        [b"", b"abcdefghij"],
        [b"k", b"lm"],
        [b""],
    ]


def test_empty_segments_sum_to_zero():
    offsets = np.array([0, 0, 2, 2, 3, 3])
    assert sum_segments(np.array([1, 2, 3]), offsets).tolist() == [0, 3, 0, 3, 0]


def test_pre_tokenization_splits_before_spaces_and_punctuation():
    pre_tokens = PreTokens.of(pa.array(["One,  two\xa0 é 3.5.\nx", ""]))
    pieces = [
        piece.decode()
        for piece in pre_tokens.distinct.take(pre_tokens.codes).to_pylist()
    ]
    assert pieces == ["One", ",", "  two\xa0 é", " 3.5.\nx"]
    assert pre_tokens.bounds.tolist() == [0, 4, 4]


def test_full_cache_stays_bounded_and_retains_earliest_keys():
    cache_misses, cache = [], Cache(capacity=24)

    def record_misses(keys):
        cache_misses.extend(keys.to_pylist())
        return keys

    for i in range(100):
        keys = [b"%d" % i, b"x" * 65, b"", b"%d" % (i + 1)]
        assert (
            cache.get(pa.array(keys), record_misses).to_pylist() == keys
            and len(cache) <= 24
        )
    assert (cache_misses.count(b""), cache_misses.count(b"x" * 65)) == (1, 100)


def test_hash_sample_is_bounded_and_ignores_row_order_and_duplicates(spark):
    df = spark.range(5000).selectExpr("id % 2 AS kind", "id AS value")
    sample = collect_rows(hash_sample(df, "value", 16, by=("kind",)))
    with_duplicates_df = (
        df.selectExpr("0L AS kind", "0L AS value").union(df).repartition(5)
    )
    assert len(sample) == 32
    assert (
        collect_rows(hash_sample(with_duplicates_df, "value", 16, by=("kind",)))
        == sample
    )
