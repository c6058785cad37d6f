"""Vectorised helpers that run inside a task: Arrow batches, ragged arrays, tokenisation and hashing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bytes of text per chunk: large enough to amortise Python overhead, and small enough to fit in the CPU caches.
CHUNK_BYTES = 1 << 20

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Lookup tables that flag the byte values allowed in a word.
NOT_WHITE_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers."""
    mixed = values >> 30
    mixed ^= values
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one. The result depends on their order."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value, using half the memory of ``np.unique``."""
    order = np.argsort(values)
    sorted_values = values[order]
    ranks = np.zeros(len(values), np.int32)
    ranks[order[1:]] = np.cumsum(
        sorted_values[1:] != sorted_values[:-1], dtype=np.int32
    )
    return ranks


def to_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def to_string_array(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build a zero-copy Arrow array over the concatenated strings in ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type or pa.string(), len(offsets) - 1, buffers)


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return b"", np.zeros(1, np.int64)
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def pad_texts(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Add the prefix ``before`` and the suffix ``after`` to each text. Nulls are treated as empty."""
    return pc.binary_join_element_wise(
        before, texts.cast(pa.string()).fill_null(""), after, ""
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets. Nulls are treated as empty."""
    points = np.frombuffer(utf8_bytes(texts)[0].decode().encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised into words, with ASCII letters lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``text_starts[t]`` and has the
    words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    data: bytes
    in_word: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> "Words":
        data, text_starts = utf8_bytes(pad_texts(texts, after=" "))
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data.lower(),
            in_word,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    def strings(self) -> pa.Array:
        return to_string_array(
            np.frombuffer(self.data, np.uint8)[self.in_word],
            lengths_to_offsets(self.ends - self.starts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) >> 3
        word_ids = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[self.starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        np.add.at(
            hashes, word_ids, combine_hashes(mix64(chunks), offsets.astype(np.uint64))
        )
        return combine_hashes(hashes, lengths.astype(np.uint64))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return one or more slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    # Adding a fixed overhead per row also bounds the number of rows in a slice.
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 256)[
        :-1
    ]
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // chunk_bytes).tolist())
    ] or [slice(0, 0)]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column and the same rows of any other columns."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in chunk_slices(columns[0], chunk_bytes):
                yield func(*[column[chunk] for column in columns])

    # The UDF is deterministic, but the flag stops Spark from inlining it into a filter and evaluating it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition that is already sorted by the ``keys`` columns."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        boundaries = np.flatnonzero(np.logical_or.reduce(changes)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            if pending and (
                start or any(pending[0][key][0] != batch[key][0] for key in keys)
            ):
                yield pa.concat_batches(pending) if len(pending) > 1 else pending[0]
                pending = []
            pending.append(batch.slice(start, end - start))
    if pending:
        yield pa.concat_batches(pending)
