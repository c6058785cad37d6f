"""Benchmark decontamination with one FM-index for each shard of the training corpus.

Each task indexes its documents shard by shard, runs a backward search for every benchmark window,
locates the occurrences, and merges them into spans to remove. The corpus is never shuffled,
and words are compared as strings, so there are no false positives.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from loanloom.llm.arrays import (
    ALPHANUMERIC,
    Words,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    make_text_udf,
)
from loanloom.llm.corpus import wrap_rows, unwrap_rows_with_text
from loanloom.llm.fm_index import FmIndex
from loanloom.scratch import materialize

# Symbols below ``_FIRST_WORD`` are reserved for the end of a document and for out-of-vocabulary words.
_DOCUMENT_END, _OTHER_WORD, _FIRST_WORD = 1, 2, 3
_MATCHES_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "spans array<struct<first_word: long, n_words: long, start_byte: long, end_byte: long>>, "
    "cut_text string, rejoins boolean"
)


@dataclass(frozen=True)
class SearchSettings:
    """A match is ``window`` consecutive words. The two byte sizes bound task memory and do not affect results.

    A benchmark larger than ``benchmark_block_bytes`` is broadcast in blocks of about that size, one at a time.
    """

    window: int = 10
    shard_bytes: int = 1 << 21
    benchmark_block_bytes: int = 1 << 23


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find the passages of ``benchmark`` (``item_id``, ``text``) in each ``text`` of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Items
    with fewer words than the window are matched in full; items with no words are ignored.

    Returns for each row ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence), ``item_ids``
    (distinct, sorted as strings), ``spans`` (merged occurrences, as zero-based word and UTF-8 byte offsets) and
    ``clean_text`` (the text with the spans removed). A null text has no words and stays null. An item with a
    null id still matches but is omitted from ``item_ids``.
    """
    matches = _search_benchmark_blocks(
        docs.select("doc_id", "text"), _split_benchmark(benchmark, settings), settings
    )
    spans = col("found.spans")
    return matches.select(
        "row.doc_id",
        "found.n_words",
        _count_span_words(spans).alias("n_hit"),
        sort_array(array_distinct("found.item_ids")).alias("item_ids"),
        spans,
        coalesce("found.cut_text", "row.text").alias("clean_text"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Remove benchmark passages from the ``text`` of ``docs``, keeping all columns.

    A contaminated document is dropped if no words remain, or if the words around a removed span form
    another benchmark window. Clean documents, including null and empty ones, are returned unchanged.
    """
    blocks = _split_benchmark(benchmark, settings)
    n_hit = _count_span_words(col("found.spans"))
    has_words_left = (n_hit == 0) | (n_hit < col("found.n_words"))
    clean_docs = _search_benchmark_blocks(docs, blocks, settings).filter(
        has_words_left & ~col("found.rejoins")
    )
    # The final cleaned texts have only been checked against the last block, so recheck the earlier blocks.
    for block in blocks[:-1]:
        has_match = make_text_udf(
            lambda texts, phrases=_broadcast_phrases(
                block, settings
            ): phrases.value.occur_in(texts),
            "boolean",
        )
        clean_docs = materialize(clean_docs).filter(~has_match("found.cut_text"))
    return unwrap_rows_with_text(clean_docs, coalesce("found.cut_text", "row.text"))


@dataclass(frozen=True)
class _Phrases:
    """The distinct windows of a benchmark block as rows of symbols, with an inverted index to their source items."""

    vocabulary: pa.Array
    windows: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> "_Phrases":
        words = Words.split(benchmark["text"].combine_chunks(), ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        symbols = encoded.indices.to_numpy() + _FIRST_WORD
        lengths = np.diff(words.offsets)
        counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
        items = np.repeat(np.arange(len(counts)), counts)
        positions = concat_ranges(words.offsets[1:] - counts, counts)[
            :, None
        ] + np.arange(1 - window, 1)
        all_windows = np.where(
            positions >= words.offsets[items, None],
            symbols[np.maximum(positions, 0)],
            0,
        )
        windows, window_ids = np.unique(all_windows, axis=0, return_inverse=True)
        item_offsets = lengths_to_offsets(np.bincount(window_ids))
        items_by_window = items[np.argsort(window_ids)]
        return cls(
            encoded.dictionary,
            windows,
            item_offsets,
            items_by_window,
            benchmark["item_id"].combine_chunks(),
        )

    def find(
        self, texts: pa.Array, prev_matches: pa.StructArray | None = None
    ) -> pa.StructArray:
        """Search one shard, and merge the results with ``prev_matches`` from earlier benchmark blocks.

        ``cut_text`` is the text with its spans removed (null if none), and ``rejoins`` flags whether it still matches.
        """
        words = Words.split(texts, ALPHANUMERIC)
        window_ids, rows, starts = self._occurrences(words)
        lengths = np.count_nonzero(self.windows[window_ids], axis=1)
        item_rows, item_ids = self._items_of(rows, window_ids)
        if prev_matches is not None:
            spans = prev_matches.field("spans")
            prev_item_ids = prev_matches.field("item_ids")
            text_offsets = np.repeat(words.offsets[:-1], spans.value_lengths())
            starts = np.append(
                starts, text_offsets + spans.flatten().field("first_word").to_numpy()
            )
            lengths = np.append(lengths, spans.flatten().field("n_words").to_numpy())
            item_rows = np.append(
                item_rows,
                np.repeat(np.arange(len(texts)), prev_item_ids.value_lengths()),
            )
            item_ids = pa.concat_arrays([item_ids, prev_item_ids.flatten()])
        item_offsets = lengths_to_offsets(np.bincount(item_rows, minlength=len(texts)))
        spans = _merge_spans(words, starts, lengths)
        clean_text = _remove_spans(texts, spans)
        return to_struct_array(
            n_words=np.diff(words.offsets),
            item_ids=to_list_array(item_ids.take(np.argsort(item_rows)), item_offsets),
            spans=spans,
            cut_text=clean_text,
            rejoins=self.occur_in(clean_text),
        )

    def occur_in(self, texts: pa.Array) -> pa.BooleanArray:
        _, rows, _ = self._occurrences(Words.split(texts, ALPHANUMERIC))
        return pa.array(np.bincount(rows, minlength=len(texts)) > 0)

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, text index and first word index of each occurrence."""
        token_ids = pc.index_in(words.strings(), self.vocabulary).fill_null(
            _OTHER_WORD - _FIRST_WORD
        )
        symbols = np.insert(
            token_ids.to_numpy() + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END
        )
        window_ids, positions = FmIndex(
            symbols, len(self.vocabulary) + _FIRST_WORD
        ).search(self.windows)
        rows = (
            np.searchsorted(
                words.offsets + np.arange(len(words.offsets)), positions, side="right"
            )
            - 1
        )
        return window_ids, rows, positions - rows

    def _items_of(
        self, rows: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        rows, window_ids = np.unique([rows, window_ids], axis=1)
        counts = self.item_offsets[window_ids + 1] - self.item_offsets[window_ids]
        pairs = [
            np.repeat(rows, counts),
            self.items[concat_ranges(self.item_offsets[window_ids], counts)],
        ]
        rows, items = np.unique(pairs, axis=1)
        ids = self.item_ids.take(items)
        return rows[ids.is_valid().to_numpy(zero_copy_only=False)], ids.drop_null()


def _merge_spans(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Merge overlapping or adjacent occurrences into a list of spans for each text."""
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    rows = np.searchsorted(words.offsets, starts, side="right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_boundary[:-1]]
    rows = rows[is_boundary[:-1]]
    ends = max_ends[is_boundary[1:]]
    spans = to_struct_array(
        first_word=starts - words.offsets[rows],
        n_words=ends - starts,
        start_byte=words.starts[starts] - words.text_starts[rows],
        end_byte=words.ends[ends - 1] - words.text_starts[rows],
    )
    return to_list_array(spans, np.searchsorted(rows, np.arange(len(words.offsets))))


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Return each text with its spans removed, or null if it has no spans."""
    clean_texts = [None] * len(texts)
    for row in np.flatnonzero(spans.value_lengths()).tolist():
        data, row_spans = texts[row].as_buffer().to_pybytes(), spans[row].values
        keep_ranges = zip(
            [0, *row_spans.field("end_byte").to_pylist()],
            [*row_spans.field("start_byte").to_pylist(), None],
        )
        clean_texts[row] = b"".join(data[start:end] for start, end in keep_ranges)
    return pa.array(clean_texts, pa.string())


def _split_benchmark(benchmark: DataFrame, settings: SearchSettings) -> list[DataFrame]:
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / settings.benchmark_block_bytes)
    return [
        items.filter(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == index)
        for index in range(n_blocks)
    ]


def _broadcast_phrases(block: DataFrame, settings: SearchSettings) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(
        _Phrases.of(block.toArrow(), settings.window)
    )


def _search_benchmark_blocks(
    docs: DataFrame, blocks: list[DataFrame], settings: SearchSettings
) -> DataFrame:
    """Return each document as ``row`` with its matches in ``found``, making one pass per benchmark block."""
    df = wrap_rows(docs)
    for index, block in enumerate(blocks):
        broadcast = _broadcast_phrases(block, settings)
        search_udf = make_text_udf(
            lambda *shard, phrases=broadcast: phrases.value.find(*shard),
            _MATCHES_SCHEMA,
            settings.shard_bytes,
        )
        if index:
            df = materialize(df).withColumn("found", search_udf("row.text", "found"))
        else:
            df = df.withColumn("found", search_udf("row.text"))
    return df


def _count_span_words(spans: Column) -> Column:
    return aggregate(
        spans["n_words"], lit(0).cast("long"), lambda total, count: total + count
    )
