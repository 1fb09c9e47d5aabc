"""Test SimHash fingerprints against a reference, and groups against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from chalkmart.llm.hamming_join import grid_masks, hamming_links
from chalkmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents_df,
    edge_case_documents,
    random_text,
    with_colliding_columns,
    words_of,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_rows, settings


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = words_of(text)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    majority_bits = (
        2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        for bit in range(64)
    )
    return to_signed_int64(
        sum(is_set << bit for bit, is_set in enumerate(majority_bits))
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_near_pairs(fingerprints, max_distance=4):
    bits = np.array(fingerprints, np.int64)
    is_close = np.bitwise_count((bits[:, None] ^ bits).view(np.uint64)) <= max_distance
    return bits[np.argwhere(np.triu(is_close, 1))].tolist()


@pytest.fixture(scope="module")
def corpus():
    """Return edge-case rows plus chains of near-duplicates that differ by one word per step."""
    rows = edge_case_documents(long_words=40_000)
    for seed in range(20, 26):
        words = random_text(seed, 400).split()
        for step in range(12):
            words[step * 31] = "Changed"
            rows.append((1000 * seed - step, " ".join(words)))
    return [*rows, (None, rows[-1][1]), *[(None, "twice, without an id")] * 2]


@pytest.mark.parametrize(
    ("distance", "segment_bits", "cell_size"),
    [(4, 2, 1024), (4, 2, 2), (3, 4, 8), (2, 8, 64)],
)
def test_hamming_join_components_match_brute_force(
    spark, distance, segment_bits, cell_size
):
    rng = random.Random(distance)
    fingerprints = set(range(64))
    for _ in range(300):
        bits = rng.getrandbits(64)
        for _ in range(4):
            bits ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
            fingerprints.add(to_signed_int64(bits))
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": sorted(fingerprints)})
    ).coalesce(2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        edges = collect_rows(
            hamming_links(fingerprints_df, distance, segment_bits, cell_size)
        )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_near_pairs(list(fingerprints), distance)
    )


def test_dense_cluster_edge_count_is_linear_in_cluster_size(spark):
    cluster_df = spark.range(4096).selectExpr("id AS fingerprint")
    assert 4095 <= hamming_links(cluster_df, 4).count() < 5 * 4096


def test_grid_mask_count_grows_with_corpus_size():
    assert [len(grid_masks(10**power, 4, 2, 1024)) for power in (5, 7, 8, 9)] == [
        5,
        15,
        35,
        70,
    ]


@pytest.mark.parametrize("plan", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"])
def test_groups_match_brute_force(spark, corpus, plan):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in corpus
    ]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = reference_components(
        fingerprints, brute_force_near_pairs(fingerprints)
    )
    assert max(map(len, components.values())) > 3

    def get_component_id(fingerprint):
        doc_ids = (
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint] and doc_id is not None
        )
        return min(doc_ids, default=None)

    with settings(spark, plan):
        groups_df = near_duplicate_groups(
            with_colliding_columns(make_documents_df(spark, corpus))
        )
        rows = collect_rows(groups_df, "doc_id", "fingerprint", "component_id")
    assert_same_rows(
        rows,
        [
            (doc_id, fingerprint, get_component_id(fingerprint))
            for doc_id, fingerprint in doc_fingerprints
        ],
    )


def test_keeps_exactly_one_row_per_group(spark):
    text = random_text(1, 3000)
    other_text = random_text(2, 50)
    rows = [(3, text), (2, f"{text} more"), (None, text)]
    rows += [(7, other_text), (7, other_text), (8, other_text.upper())]
    rows += [
        (5, " "),
        (4, None),
        (None, "no id"),
        (None, "no id"),
        (2, "same id, another text"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(make_documents_df(spark, rows))
    )
    expected = [rows[1], (7, other_text), (4, None), (None, "no id"), rows[-1]]
    assert_same_rows(collect_rows(deduplicated_df, "doc_id", "text"), expected)
    assert_colliding_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
