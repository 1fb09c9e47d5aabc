"""Near-duplicate document detection with SimHash (Charikar, STOC 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chalkmart.functions.expressions import aliased_columns
from chalkmart.llm.buffers import block_udf
from chalkmart.llm.expressions import ROW_KEY, TEXT, join_on_row_key, unique_column_name
from chalkmart.llm.hamming_join import hamming_links
from chalkmart.llm.workers import ship_library
from chalkmart.operators.components import connected_components
from chalkmart.operators.lookup import Lookup
from chalkmart.operators.reshape import first_per_key
from chalkmart.sources.folders import checkpoint

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (bigint), `component_id`, `row_key` and `is_first` per row.

    Two fingerprints are connected if their Hamming distance is at most `max_distance`.
    `component_id` is the smallest id in the document's connected component, and `is_first` flags
    the document with that id as the component's representative.

    Null, empty and blank texts get fingerprint zero and are matched like any other. Rows that share
    an id are each grouped by their own text. Ties for representative go to the lower `row_key`, so
    only duplicate rows can share `is_first` within a group. A row with a null id is the
    representative only if every id in its group is null, in which case `component_id` is null. Long
    texts are hashed without truncation, and a tied bit vote yields 0. Other columns are not read,
    and empty input returns an empty result.
    """
    ship_library(documents.sparkSession)
    simhash = block_udf(lambda texts: _fingerprint_batch(texts, shingle_words), "long")(
        F.expr(TEXT)
    )
    hashed_df = checkpoint(
        documents.select(
            "doc_id", *aliased_columns(row_key=ROW_KEY), simhash.alias("fingerprint")
        )
    )
    # Collapse any number of exact duplicates into a single graph node.
    first_expr = "min(struct(doc_id IS NULL AS lacks_id, doc_id, row_key))"
    distinct_df = checkpoint(
        hashed_df.groupBy("fingerprint").agg(
            *aliased_columns(first=first_expr, size="count(*)")
        )
    )
    components_df = connected_components(hamming_links(distinct_df, max_distance))
    members_df = checkpoint(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter("size > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    leaders_df = checkpoint(
        members_df.groupBy("component").agg(*aliased_columns(leader="min(first)"))
    )
    leader_lookup_df = (
        Lookup(leaders_df, ("component",))
        .join(members_df.drop("first"))
        .drop("component")
    )
    return (
        Lookup(checkpoint(leader_lookup_df), ("fingerprint",))
        .join(hashed_df, "left")
        .selectExpr(
            "doc_id",
            "fingerprint",
            "IF(leader IS NULL, doc_id, leader.doc_id) AS component_id",
            "row_key",
            "leader IS NULL OR row_key = leader.row_key AS is_first",
        )
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one representative row per `near_duplicate_groups` group, with all its columns.

    If several rows share the representative's id and text, a hash of all columns breaks the tie.
    """
    keep_col = unique_column_name(documents, "stays")
    groups_df = near_duplicate_groups(documents, shingle_words, max_distance)
    keep_flags_df = groups_df.groupBy("row_key").agg(
        *aliased_columns(**{keep_col: "any(is_first)"}, rows="count(*)")
    )
    duplicate_keys_df = checkpoint(
        keep_flags_df.filter(f"rows > 1 OR NOT {keep_col}").drop("rows")
    )
    flagged_df = join_on_row_key(documents, duplicate_keys_df)
    unique_df = flagged_df.filter(f"{keep_col} IS NULL").drop(keep_col)
    if duplicate_keys_df.filter(keep_col).isEmpty():
        return unique_df
    duplicates_df = (
        flagged_df.filter(keep_col)
        .drop(keep_col)
        .selectExpr(f"{ROW_KEY} AS key", "struct(*) AS whole")
    )
    deduplicated_df = first_per_key(
        duplicates_df, ("key",), ("xxhash64(string(whole))",)
    )
    return unique_df.union(deduplicated_df.select("whole.*"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a 64-bit SimHash, setting each bit that is set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Shingles are weighted by frequency.
    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + i : start + i + _SHINGLE_BATCH_SIZE] for i in range(width)
        )
        hashes = map(
            xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )
