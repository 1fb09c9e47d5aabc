"""A tokenized corpus stored as a folder of binary shards, with random access to documents.

Short documents compress poorly on their own, and compressing many together would slow down random
access. Each is therefore compressed separately with a shared dictionary trained on the corpus's
token id arrays.

    dictionary.zstd   the shared dictionary
    shards/           files in the `token_shards` format; each holds a range of document ids
    catalog/          Parquet, one row per shard
    manifest.json     the settings and the dictionary's hash; written last

Each task attempt uses unique file names, and only the attempt that Spark commits is recorded in the
catalog. Orphaned files from a lost executor are therefore never read.
"""

import hashlib
import json
import uuid
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from chalkmart.functions.expressions import array_of
from chalkmart.llm.buffers import iter_block_slices, from_byte_buffer
from chalkmart.llm.pretokens import PreTokens
from chalkmart.llm.sampling import hash_sample, sample_passage
from chalkmart.llm.string_tables import Cache
from chalkmart.llm.token_ids import ID_TYPE, pack_ids
from chalkmart.llm.token_shards import ShardReader, ShardWriter
from chalkmart.llm.tokenizer_files import LibraryTokenizer
from chalkmart.llm.workers import broadcast_model, ship_library, shuffle_partitions
from chalkmart.sources.folders import Folder

_CATALOG_SCHEMA = (
    "file string, part long, first_doc_id long, last_doc_id long, n_tokens long"
)
_PASSAGE_LENGTH = 1024
_SHARD_DOCUMENTS = 2**18
# Approximate minimum sample count and sample size that Zstandard needs to train a dictionary.
_LEAST_SAMPLES, _LEAST_SAMPLE_BYTES = 32, 64


class TokenStore:
    """A fully written folder of token id shards."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        folder = Folder(spark, path)
        self.manifest = json.loads(folder.read_file("manifest.json"))
        self.dictionary = folder.read_file("dictionary.zstd")
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"{path} was not written with the dictionary that it holds"
            )

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        sample_passages: int = 2048,
        dictionary_bytes: int = 2**16,
        shard_bytes: int = 2**28,
    ) -> "TokenStore":
        """Tokenize each `text` in full, append `end_id`, and write the ids sorted by `doc_id`.

        `path` is the absolute path or URI of a new or empty folder shared by all executors. The
        dictionary is trained on at most `sample_passages` passages of 1,024 characters.

        A null or empty text is stored as just `end_id`. Null ids sort first, rows that share an id
        are ordered by a hash of their text, and duplicate rows are preserved. Empty input produces
        a store with no shards. Other columns are not read.
        """
        spark = documents.sparkSession
        folder = Folder(spark, path)
        if folder.names():
            raise FileExistsError(f"{path} is not empty")
        tokenizer = LibraryTokenizer.read(tokenizer_file)
        encoder = IdEncoder(tokenizer, end_id)
        texts_df = documents.selectExpr(
            "bigint(doc_id)", f"{tokenizer.prefixed('text')} AS text"
        )
        dictionary = _train_dictionary(
            texts_df, encoder, sample_passages, dictionary_bytes
        )
        # The sample's pre-tokens are already cached, so every worker starts with a warm cache.
        encoder_bc = broadcast_model(spark, encoder)
        id_bytes = encoder.id_type.itemsize

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            rows = encoder_bc.value.rows(batches)
            for shard_number, first_row in enumerate(rows):
                file = (
                    f"shards/{partition_id:06}-{shard_number:04}-{uuid.uuid4().hex}.ids"
                )
                writer = ShardWriter(f"{path}/{file}", dictionary, id_bytes)
                writer.add(*first_row)
                while (
                    writer.size < shard_bytes and len(writer.entries) < _SHARD_DOCUMENTS
                ):
                    if (row := next(rows, None)) is None:
                        break
                    writer.add(*row)
                yield _catalog_row(file, partition_id, writer.finish())

        Folder(spark, f"{path}/shards").create()
        sort_keys = ("doc_id", "text_hash")
        hashed_df = texts_df.selectExpr(
            "doc_id", "binary(text)", "xxhash64(text) AS text_hash"
        )
        sorted_df = hashed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_df.mapInArrow(write_shards, _CATALOG_SCHEMA).write.parquet(
            f"{path}/catalog"
        )
        folder.create_file("dictionary.zstd", dictionary)
        digest = hashlib.sha256(dictionary).hexdigest()
        manifest = {"dictionary_sha256": digest, "id_bytes": id_bytes, "end_id": end_id}
        folder.create_file("manifest.json", json.dumps(manifest, indent=1).encode())
        return cls(spark, path)

    def shards(self) -> DataFrame:
        """Return the catalog, with each shard's global token offset as `start`."""
        catalog_df = self.spark.read.schema(_CATALOG_SCHEMA).parquet(
            f"{self.path}/catalog"
        )
        # The unpartitioned window is safe: it holds only one small row per shard.
        start_expr = "sum(n_tokens) OVER (ORDER BY part, file) - n_tokens AS start"
        return catalog_df.selectExpr("*", start_expr)

    def read(self, doc_ids: Collection[int] | None = None) -> DataFrame:
        """Return `doc_id`, `start` (global token offset), `n_tokens` and packed `ids` per document.

        If `doc_ids` is given, other shards are pruned and only the matching frames are read.
        """
        path = self.path
        dictionary = self.dictionary
        id_bytes = self.manifest["id_bytes"]
        requested_ids = None if doc_ids is None else sorted(doc_ids)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (row for batch in batches for row in batch.to_pylist()):
                with ShardReader(
                    f"{path}/{shard['file']}", dictionary, id_bytes
                ) as reader:
                    yield from _read_document_batches(
                        reader, shard["start"], requested_ids
                    )

        shards_df = self.shards()
        if requested_ids is not None:
            in_range_expr = "id -> id >= first_doc_id AND id <= last_doc_id"
            shards_df = shards_df.filter(
                f"exists({array_of(requested_ids)}, {in_range_expr})"
            )
        ship_library(self.spark)
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return shards_df.repartition(shuffle_partitions(self.spark)).mapInArrow(
            read_shards, schema
        )


class IdEncoder:
    """Encodes texts as packed token ids, using 16-bit ids when the vocabulary allows."""

    def __init__(self, tokenizer: LibraryTokenizer, end_id: int):
        self._tokenizer = tokenizer
        fits_16_bits = max(tokenizer.vocabulary_size - 1, end_id) < 2**16
        self.id_type = np.dtype("<u2") if fits_16_bits else ID_TYPE
        self._end = np.array([end_id], self.id_type).tobytes()
        self._cache = Cache()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each already prefixed text, followed by the end id."""
        pre_tokens = PreTokens.of(
            self._tokenizer.simplified(texts), self._tokenizer.may_cut
        )
        packed = pre_tokens.join(self._cache.get(pre_tokens.distinct, self._packed_ids))
        return [ids + self._end for ids in packed.to_pylist()]

    def rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, bytes]]:
        """Yield each row's `doc_id` and the packed token ids of its `text`."""
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                chunk = batch[block]
                yield from zip(chunk["doc_id"].to_pylist(), self.encode(chunk["text"]))

    def _packed_ids(self, pre_tokens: pa.Array) -> pa.Array:
        return pack_ids(self._tokenizer.encode(pre_tokens), self.id_type)


def _train_dictionary(
    texts_df: DataFrame, encoder: IdEncoder, n_passages: int, size: int
) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw sample if it is too small."""
    passages_df = texts_df.selectExpr(
        f"{sample_passage('text', _PASSAGE_LENGTH)} AS passage"
    )
    sample = (
        hash_sample(passages_df, "passage", n_passages)
        .toArrow()
        .sort_by("slot")["passage"]
    )
    id_arrays = encoder.encode(sample.combine_chunks())
    training_samples = [ids for ids in id_arrays if len(ids) >= _LEAST_SAMPLE_BYTES]
    if len(training_samples) < _LEAST_SAMPLES:
        return b"".join(id_arrays)[-size:]
    return zstandard.train_dictionary(size, training_samples, k=256, d=6).as_bytes()


def _catalog_row(file: str, partition_id: int, index: np.ndarray) -> pa.RecordBatch:
    id_range = pc.min_max(_doc_ids(index))
    row = {
        "file": file,
        "part": partition_id,
        "first_doc_id": id_range["min"],
        "last_doc_id": id_range["max"],
    }
    return pa.RecordBatch.from_pylist(
        [row | {"n_tokens": int(index["n_tokens"].sum())}]
    )


def _doc_ids(index: np.ndarray) -> pa.Array:
    return pa.array(index["doc_id"].copy(), mask=~index["has_id"])


def _read_document_batches(
    reader: ShardReader, token_offset: int, doc_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    lengths = reader.index["n_tokens"].astype(np.int64)
    starts = token_offset + np.cumsum(lengths) - lengths
    index_slices = reader.runs()
    if doc_ids is not None:
        indices = np.flatnonzero(
            reader.index["has_id"] & np.isin(reader.index["doc_id"], doc_ids)
        )
        index_slices = (slice(i, i + 1) for i in indices)
    for index_slice in index_slices:
        ids = np.concatenate(reader.read(index_slice)).astype(ID_TYPE)
        offsets = (
            np.cumulative_sum(lengths[index_slice], include_initial=True)
            * ID_TYPE.itemsize
        )
        yield pa.record_batch(
            {
                "doc_id": _doc_ids(reader.index[index_slice]),
                "start": starts[index_slice],
                "n_tokens": lengths[index_slice],
                "ids": from_byte_buffer(ids, offsets).cast(pa.binary()),
            }
        )
