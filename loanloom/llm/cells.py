"""Aggregations and joins on word n-grams, with many n-grams packed into each Spark row.

A corpus has about as many n-grams as words, so shuffling one row per n-gram would move many times the
size of the text. Instead, documents are batched into *blocks* and n-gram hashes are partitioned into *shards*.
Each block pre-aggregates its n-grams and emits one row per shard, with a compressed *cell* of arrays. A
frequent n-gram therefore reaches its shard only once per block, which avoids hot keys.
"""

import io
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from loanloom.llm.arrays import (
    CHUNK_BYTES,
    Words,
    to_list_array,
    chunk_slices,
    run_offsets,
)
from loanloom.scratch import materialize

# Arrays by column name. The ``keys`` column holds unique 64-bit hashes in ascending order.
Columns = dict[str, np.ndarray]

# Bytes of text per block and per shard. A task needs about twenty times as much memory.
BLOCK_BYTES = 6_000_000
# ``part`` distinguishes the key types that a block emits, such as n-grams of different lengths.
CELL_SCHEMA = "part int, shard int, cell binary"

_DICTIONARY_ENCODING_THRESHOLD = 1 << 16


def pack(columns: Columns) -> bytes:
    """Serialise columns into a compressed cell, storing hashes intact and small numbers as byte planes.

    Keys are delta-encoded. Other hash columns are dictionary-encoded if they are long enough.
    """
    header, planes = [], []
    for name, values in columns.items():
        hashes, numbers = values[:0], values
        if name == "keys":
            numbers = np.diff(values, prepend=np.uint64(0))
        elif (
            values.dtype == np.uint64 and len(values) >= _DICTIONARY_ENCODING_THRESHOLD
        ):
            encoded = pa.array(values).dictionary_encode()
            hashes = encoded.dictionary.to_numpy()
            numbers = downcast_counts(encoded.indices.to_numpy())
        elif values.dtype == np.uint64:
            hashes, numbers = values, values[:0]
        header.append((name, len(hashes), numbers.dtype.str, len(numbers)))
        planes += [
            hashes,
            *np.ascontiguousarray(numbers)
            .view(np.uint8)
            .reshape(-1, numbers.itemsize)
            .T,
        ]
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [stream.compress(f"{json.dumps(header)}\n".encode())]
    for plane in filter(len, planes):
        chunks += [
            stream.compress(plane.tobytes()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, stream.flush()])


def unpack(cell: pa.Scalar) -> Columns:
    data = io.BytesIO(
        zstandard.ZstdDecompressor().decompressobj().decompress(cell.as_buffer())
    )
    columns = {}
    for name, n_hashes, type_name, n_numbers in json.loads(data.readline()):
        dtype = np.dtype(type_name)
        hashes = np.frombuffer(data.read(8 * n_hashes), np.uint64)
        planes = np.frombuffer(data.read(n_numbers * dtype.itemsize), np.uint8).reshape(
            dtype.itemsize, n_numbers
        )
        numbers = planes.T.flatten().view(dtype)
        if n_hashes:
            columns[name] = hashes[numbers] if n_numbers else hashes
        else:
            columns[name] = np.cumsum(numbers) if name == "keys" else numbers
    return columns


def unpack_all(cells: Iterable[pa.Scalar]) -> Columns:
    return concatenate([unpack(cell) for cell in cells])


def concatenate(chunks: list[Columns]) -> Columns:
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def reduce_by_key(
    keys: np.ndarray, sum_columns: Columns, attributes: Columns | None = None
) -> Columns:
    """Sum ``sum_columns`` by key and keep one value of each of ``attributes``, which must be constant per key."""
    order = np.argsort(keys)
    starts = run_offsets(keys[order])[:-1]
    deduplicated = {
        name: values[order[starts]]
        for name, values in {"keys": keys, **(attributes or {})}.items()
    }
    return deduplicated | {
        name: np.add.reduceat(values[order], starts)
        for name, values in sum_columns.items()
    }


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest signed integer type that holds them."""
    return counts.astype(np.min_scalar_type(-1 - int(counts.max(initial=0))))


def shard_count(docs: DataFrame, block_bytes: int) -> int:
    """Return the number of shards: one per block of ``text``, so that a shard needs no more memory than a block."""
    total_bytes = docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0]
    return math.ceil((total_bytes or 1) / block_bytes)


def partition_by_shard(
    columns: Columns, n_shards: int, part: int = 0, with_keys: bool = True
) -> pa.RecordBatch:
    """Range-partition columns by key hash, producing one cell per non-empty shard."""
    shard_ids = ((columns["keys"] >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)
    bounds = run_offsets(shard_ids)
    payload = {
        name: values for name, values in columns.items() if with_keys or name != "keys"
    }
    cells = [
        pack({name: values[start:end] for name, values in payload.items()})
        for start, end in pairwise(bounds)
    ]
    return build_cell_batch(part, shard_ids[bounds[:-1]], cells)


def build_cell_batch(
    part: int, shard_ids: np.ndarray | int, cells: list[bytes]
) -> pa.RecordBatch:
    ids = {
        name: np.full(len(cells), value, np.int32)
        for name, value in (("part", part), ("shard", shard_ids))
    }
    return pa.record_batch({**ids, "cell": pa.array(cells, pa.binary())})


def merge_shards(cells: DataFrame, merge: Callable[[Columns], Columns]) -> DataFrame:
    """Merge the cells into one row per part and shard."""

    def merge_group(group: pa.Table) -> pa.Table:
        cell = pack(merge(unpack_all(group["cell"])))
        return pa.table(
            build_cell_batch(
                group["part"][0].as_py(), group["shard"][0].as_py(), [cell]
            )
        )

    return cells.groupBy("part", "shard").applyInArrow(merge_group, CELL_SCHEMA)


def iter_hashed_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[pa.Table, Columns]]:
    """Yield a partition's rows in blocks, with the word hashes (``words``) and counts (``lengths``) of ``text``."""
    rows, chunks, size = [], [], 0
    for batch in filter(len, batches):
        for row_slice in chunk_slices(batch["text"], min(CHUNK_BYTES, block_bytes)):
            words = Words.split(batch["text"][row_slice])
            rows.append(batch[row_slice].drop_columns("text"))
            chunks.append({"words": words.hashes(), "lengths": np.diff(words.offsets)})
            size += len(words.data) + 16 * len(words.offsets)
            if size >= block_bytes:
                block = (pa.Table.from_batches(rows), concatenate(chunks))
                rows = []
                chunks = []
                size = 0
                yield block
    if rows:
        yield pa.Table.from_batches(rows), concatenate(chunks)


def store_word_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Materialise ``id`` and ``text`` as one row per ``block``, with its ``ids`` and a ``cell`` of word hashes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_hashed_blocks(batches, block_bytes):
            yield pa.record_batch(
                {
                    "ids": to_list_array(rows["id"].combine_chunks(), [0, len(rows)]),
                    "cell": [pack(block)],
                }
            )

    schema = f"ids array<{docs.schema['id'].dataType.simpleString()}>, cell binary"
    return materialize(
        docs.mapInArrow(encode, schema).withColumn(
            "block", monotonically_increasing_id()
        )
    )


def build_lookup_requests(
    blocks: DataFrame,
    extract_keys: Callable[[Columns], Mapping[int, Columns]],
    n_shards: int,
) -> DataFrame:
    """Build each block's key lookup requests, as one cell per part and shard."""

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, cell in zip(batch["block"], batch["cell"]):
                for part, columns in extract_keys(unpack(cell)).items():
                    cells = partition_by_shard(columns, n_shards, part)
                    yield cells.append_column("block", pa.repeat(block, len(cells)))

    return blocks.select("block", "cell").mapInArrow(
        generate_requests, f"{CELL_SCHEMA}, block long"
    )


def build_lookup_responses(
    requests: pa.Table, responses: Iterable[Columns]
) -> pa.Table:
    """Replace each of a shard's request cells with its response. Responses are in key order and omit the keys."""
    cells = pa.array([pack(response) for response in responses], pa.binary())
    return requests.set_column(requests.column_names.index("cell"), "cell", cells)


def apply_lookup_responses(
    blocks: DataFrame,
    responses: DataFrame,
    process_block: Callable[[pa.Table, Columns, dict[int, Columns]], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``process_block`` with each block's row, its unpacked cell, and its lookup responses by part.

    Materialise the responses first to free the disk space of the much larger requests before the blocks are shuffled.
    """

    def process_cogroup(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block_responses = block_responses.sort_by(
            [("part", "ascending"), ("shard", "ascending")]
        )
        parts = block_responses["part"].to_numpy()
        by_part = {
            int(parts[start]): unpack_all(block_responses["cell"][start:end])
            for start, end in pairwise(run_offsets(parts))
        }
        return process_block(row, unpack(row["cell"][0]), by_part)

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_cogroup, schema)
    )
