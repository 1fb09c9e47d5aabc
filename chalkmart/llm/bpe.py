"""Byte-level byte-pair encoding (BPE) and decoding using a pretrained tokenizer's merges.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers; see `id_array`.
"""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from chalkmart.llm.buffers import (
    block_udf,
    to_byte_buffer,
    decode_utf8,
    concat_segments,
)
from chalkmart.llm.expressions import TEXT, unique_column_name, with_expressions
from chalkmart.llm.pretokens import PreTokens
from chalkmart.llm.string_tables import Cache
from chalkmart.llm.token_ids import ID_TYPE, pack_ids
from chalkmart.llm.tokenizer_files import supports_pre_splitting
from chalkmart.llm.workers import broadcast_model

Merges = dict[tuple[int, int], tuple[int, int]]
"""Maps a pair of token ids to its merge rank and merged token id."""

_REMOVED = -1


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace `ids` by encoding `text`, matching `tokenizers` with no extra tokens added.

    Special tokens in the text map to their ids. Null or empty text produces no ids, and long text
    is never truncated. Only `text` is read, so null document ids and duplicate rows need no special
    handling. Other columns pass through, and empty input gives empty output.
    """
    codec = broadcast_model(documents.sparkSession, BytePairCodec(tokenizer_file))
    encode_udf = block_udf(lambda texts: codec.value.encode(texts), "binary")
    return documents.withColumn("ids", encode_udf(F.expr(TEXT)))


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace `decoded` by decoding `ids` to text, including special tokens.

    Null `ids` decode to an empty string. Out-of-vocabulary ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = broadcast_model(df.sparkSession, BytePairCodec(tokenizer_file))
    decode_udf = block_udf(lambda ids: codec.value.decode(ids), "string")
    return df.withColumn("decoded", decode_udf(F.expr("coalesce(ids, X'')")))


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply `encode` then `decode` in a single UDF, so data is sent to Python only once."""
    codec = broadcast_model(documents.sparkSession, BytePairCodec(tokenizer_file))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["ids", "decoded"]
        )

    temp_col = unique_column_name(documents, "round_trip")
    result = block_udf(encode_and_decode, "ids binary, decoded string")(F.expr(TEXT))
    return with_expressions(
        documents.withColumn(temp_col, result),
        ids=f"{temp_col}.ids",
        decoded=f"{temp_col}.decoded",
    ).drop(temp_col)


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply merges in rank order, leftmost first, in O(n log n) for a word of any length.

    The symbols form a doubly linked list, and a heap holds candidate merges of adjacent symbols.
    Stale entries stay in the heap after a merge and are skipped when popped (lazy deletion).
    """
    heap = [
        (merges[pair], pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]
    heapify(heap)
    # The trailing sentinel also precedes the first symbol, via index -1.
    symbols = [*symbols, _REMOVED]
    prev_links = list(range(-1, len(symbols)))
    next_links = list(range(1, len(symbols) + 1))
    while heap:
        merge, left = heappop(heap)
        right = next_links[left]
        if merges.get((symbols[left], symbols[right])) is not merge:
            continue
        symbols[left], symbols[right] = merge[1], _REMOVED
        prev_pos = prev_links[left]
        next_pos = next_links[right]
        next_links[left], prev_links[next_pos] = next_pos, left
        if candidate := merges.get((symbols[prev_pos], merge[1])):
            heappush(heap, (candidate, prev_pos))
        if candidate := merges.get((merge[1], symbols[next_pos])):
            heappush(heap, (candidate, left))
    return [symbol for symbol in symbols if symbol != _REMOVED]


class BytePairCodec:
    """Byte-level BPE codec built from the vocabulary and merges in a `tokenizers` file."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_bytes())
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        )
        self._merges: Merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        char_to_byte = _byte_alphabet()
        self._letter_ids = {char: vocabulary[char] for char in char_to_byte}
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in vocabulary.items()
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in self._special_ids.items()}
        # All out-of-range ids map to one extra, empty entry at the end.
        token_bytes = [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        # Use the library's pre-tokenizer, as letter classification depends on the Unicode version.
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cache = Cache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        pre_tokens = PreTokens.of(texts)
        return pre_tokens.join(self._cache.get(pre_tokens.distinct, self._packed_ids))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row's packed token ids to a string."""
        data, offsets = to_byte_buffer(packed_ids)
        ids = np.minimum(data.view(ID_TYPE), len(self._spellings) - 1)
        row_bytes = concat_segments(
            self._spellings.take(ids), offsets // ID_TYPE.itemsize
        )
        return pa.array(decode_utf8(row_bytes), pa.string())

    def _packed_ids(self, pre_tokens: pa.Array) -> pa.Array:
        return pack_ids(map(self._ids, decode_utf8(pre_tokens)))

    def _ids(self, pre_token: str) -> list[int]:
        ids = []
        for part in self._special.split(pre_token):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
                continue
            for word, _ in self._splitter.pre_tokenize_str(part):
                ids += merge_symbols(
                    [self._letter_ids[char] for char in word], self._merges
                )
        return ids


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable bytes keep their code point; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    shifted = {chr(0x100 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | shifted


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = model["type"] == "BPE" and not any(map(model.get, unsupported))
    is_byte_level = (
        supports_pre_splitting(config)
        and config["pre_tokenizer"]["type"] == "ByteLevel"
    )
    if config["normalizer"] or not (is_plain_bpe and is_byte_level):
        raise ValueError("the tokenizer is not plain byte-level BPE")
