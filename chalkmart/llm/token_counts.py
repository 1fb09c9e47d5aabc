"""Exact token counts without a shuffle, using a two-tier lookup of tokens per pre-token.

The first tier is a compact hash table of frequent pre-tokens, built once and broadcast. The second
is a per-worker cache populated by the tokenizer library. Which tier serves a pre-token affects only
performance, never the count.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkmart.llm.buffers import block_udf, iter_block_slices
from chalkmart.llm.expressions import TEXT
from chalkmart.llm.pretokens import PreTokens
from chalkmart.llm.string_tables import MAX_KEY_BYTES, Cache, StringTable
from chalkmart.llm.tokenizer_files import LibraryTokenizer
from chalkmart.llm.workers import broadcast_model, ship_library

_REPORTS = 12


def count_tokens(
    documents: DataFrame, tokenizer_file: str, table_size: int = 2**17
) -> DataFrame:
    """Add `n_bytes` (UTF-8 text length) and `n_tokens` (matching the tokenizer library's count).

    Null or empty texts have zero bytes and tokens, and long texts are not truncated. Only `text` is
    read, so rows with null ids and duplicate rows are counted like any other. Existing columns with
    either name are overwritten, and empty input returns an empty result. The broadcast table holds
    at most `table_size` pre-tokens of at most 64 bytes each.
    """
    tokenizer = LibraryTokenizer.read(tokenizer_file)
    text_expr = tokenizer.prefixed("text")
    frequent = frequent_pre_tokens(
        documents, text_expr, table_size if tokenizer.may_cut else 0
    )
    counter_bc = broadcast_model(
        documents.sparkSession, TokenCounter(tokenizer, frequent)
    )
    count_udf = block_udf(lambda texts: counter_bc.value.count(texts), "long")
    n_bytes = F.expr(f"bigint(octet_length({TEXT}))")
    return documents.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_udf(F.expr(text_expr))}
    )


def frequent_pre_tokens(documents: DataFrame, text_expr: str, limit: int) -> pa.Array:
    """Return up to `limit` frequent pre-tokens for the broadcast table.

    Tasks emit the pre-tokens that repeat within each block of texts, and Spark stops early once a
    few blocks are collected. Frequent pre-tokens appear in any block, so no shuffle is needed.
    """

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                split = PreTokens.of(batch["text"][block])
                counts = split.frequencies()
                counts[pc.binary_length(split.distinct).to_numpy() > MAX_KEY_BYTES] = 0
                top = np.argsort(-counts)[: min(limit, np.count_nonzero(counts > 1))]
                pre_tokens = pa.array(
                    [split.distinct.take(top).to_pylist()], pa.list_(pa.binary())
                )
                yield pa.record_batch(
                    {"pre_tokens": pre_tokens, "times": [counts[top]]}
                )

    ship_library(documents.sparkSession)
    texts_df = documents.selectExpr(f"binary({text_expr}) AS text")
    counts_df = texts_df.mapInArrow(
        count_pre_tokens, "pre_tokens array<binary>, times array<long>"
    )
    totals: Counter[bytes] = Counter()
    for pre_tokens, counts in counts_df.take(_REPORTS):
        totals.update(dict(zip(map(bytes, pre_tokens), counts)))
    return pa.array(
        [pre_token for pre_token, _ in totals.most_common(limit)], pa.binary()
    )


class TokenCounter:
    """Counts tokens using a lookup table built up front and a cache that each worker populates."""

    def __init__(self, tokenizer: LibraryTokenizer, pre_tokens: pa.Array):
        self._tokenizer = tokenizer
        self._table = StringTable(pre_tokens)
        self._table_lengths = self._lengths(pre_tokens).to_numpy().astype(np.uint16)
        self._cache = Cache()

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. Texts must already include the tokenizer prefix."""
        split = PreTokens.of(texts, self._tokenizer.may_cut)
        entries = self._table.find(split.distinct)
        is_miss = entries < 0
        lengths = np.empty(len(entries), np.int64)
        lengths[~is_miss] = self._table_lengths[entries[~is_miss]]
        lengths[is_miss] = self._cache.get(
            split.distinct.filter(is_miss), self._lengths
        ).to_numpy()
        return pa.array(split.total(lengths))

    def _lengths(self, pre_tokens: pa.Array) -> pa.Array:
        return pa.array(map(len, self._tokenizer.encode(pre_tokens)), pa.int32())
