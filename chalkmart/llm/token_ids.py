"""Token ids packed into binary strings, which Spark can store, hash and measure directly."""

from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from chalkmart.llm.buffers import block_udf, to_byte_buffer, from_byte_buffer
from chalkmart.llm.workers import ship_library

ID_TYPE = np.dtype("<u4")


def pack_ids(id_lists: Iterable[list[int]], dtype: np.dtype = ID_TYPE) -> pa.Array:
    """Pack each list of token ids into one binary string."""
    id_lists = list(id_lists)
    lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    offsets = np.cumulative_sum(lengths, include_initial=True)
    ids = np.fromiter(chain.from_iterable(id_lists), dtype, offsets[-1])
    return from_byte_buffer(ids, offsets * dtype.itemsize)


def id_array(packed: Column) -> Column:
    """Unpack little-endian 32-bit ids into an `array<bigint>`. Null becomes an empty array."""

    def unpack(strings: pa.Array) -> pa.Array:
        content, offsets = to_byte_buffer(strings)
        list_offsets = pa.array(offsets // ID_TYPE.itemsize, pa.int32())
        return pa.ListArray.from_arrays(
            list_offsets, content.view(ID_TYPE).astype(np.int64)
        )

    ship_library(SparkSession.active())
    return block_udf(unpack, "array<bigint>")(packed)
