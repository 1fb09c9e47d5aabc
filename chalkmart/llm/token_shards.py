"""Binary shard format for token ids: individually compressed documents plus an index.

    header   magic (8 bytes), bytes per id (1), SHA-256 of the shared dictionary (32)
    frames   one Zstandard frame per document, holding its little-endian token ids
    index    one `INDEX_ENTRY` per document, sorted by ascending document id, nulls first
    footer   the number of documents (8)

Reading one document requires only the index and that document's frame, and works without Spark.
"""

import hashlib
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import zstandard
from pyarrow.fs import FileSystem

INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<u8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)

_MAGIC = b"CHALKID1"
_HEADER = struct.Struct("<8sB32s")
_FOOTER = struct.Struct("<Q")
_TOKEN_BATCH_SIZE = 2**20


class ShardWriter:
    """Writes one shard sequentially, which makes it suitable for object stores."""

    def __init__(self, uri: str, dictionary: bytes, id_bytes: int):
        fs, path = _resolve_file_system(uri)
        self._file = fs.open_output_stream(path, compression=None, buffer_size=2**20)
        self.size = self._file.write(_pack_header(dictionary, id_bytes))
        self._compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
            write_checksum=True,
        )
        self._id_bytes = id_bytes
        self.entries: list[tuple[int, bool, int, int, int]] = []

    def add(self, doc_id: int | None, packed_ids: bytes) -> None:
        """Append a document."""
        frame = self._compressor.compress(packed_ids)
        n_tokens = len(packed_ids) // self._id_bytes
        self.entries.append(
            (doc_id or 0, doc_id is not None, self.size, len(frame), n_tokens)
        )
        self.size += self._file.write(frame)

    def finish(self) -> np.ndarray:
        """Write the index, close the file and return the index."""
        index = np.array(self.entries, INDEX_ENTRY)
        self._file.write(index.tobytes() + _FOOTER.pack(len(index)))
        self._file.close()
        return index


class ShardReader:
    """Reads documents from one shard. Use it as a context manager."""

    def __init__(self, uri: str, dictionary: bytes, id_bytes: int):
        fs, path = _resolve_file_system(uri)
        self._file = fs.open_input_file(path)
        if self._file.read_at(_HEADER.size, 0) != _pack_header(dictionary, id_bytes):
            self._file.close()
            raise ValueError(f"{uri} was not written with this dictionary")
        index_end = self._file.size() - _FOOTER.size
        (n_documents,) = _FOOTER.unpack(self._file.read_at(_FOOTER.size, index_end))
        index_size = n_documents * INDEX_ENTRY.itemsize
        index = self._file.read_at(index_size, index_end - index_size)
        self.index = np.frombuffer(index, INDEX_ENTRY)
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def __enter__(self) -> "ShardReader":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def runs(self) -> Iterator[slice]:
        """Split the index into contiguous slices that are small enough to decompress at once."""
        starts = (
            np.cumsum(self.index["n_tokens"], dtype=np.int64) - self.index["n_tokens"]
        )
        splits = np.flatnonzero(np.diff(starts // _TOKEN_BATCH_SIZE)) + 1
        return (
            slice(*bounds)
            for bounds in pairwise([0, *splits.tolist(), len(self.index)])
        )

    def read(self, index_slice: slice) -> list[np.ndarray]:
        """Return the token ids of each document in a contiguous index slice, in one file read."""
        entries = self.index[index_slice]
        offsets = np.cumulative_sum(
            entries["size"], dtype=np.int64, include_initial=True
        ).tolist()
        frames = memoryview(self._file.read_at(offsets[-1], int(entries["offset"][0])))
        decompressed = (
            self._decompressor.decompress(frames[a:b]) for a, b in pairwise(offsets)
        )
        return [np.frombuffer(ids, self._id_type) for ids in decompressed]


def _pack_header(dictionary: bytes, id_bytes: int) -> bytes:
    return _HEADER.pack(_MAGIC, id_bytes, hashlib.sha256(dictionary).digest())


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
