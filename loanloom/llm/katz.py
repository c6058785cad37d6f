"""An n-gram language model with Katz backoff (Katz, 1987), stored in partitioned tables.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context's total.
For an unseen n-gram it is the context's backoff weight times the lower-order probability, where the
weight normalises the context's distribution to sum to 1. The mass discounted from unigrams is assigned
to the unknown word. Nothing is pruned, and no table is ever collected or broadcast.

Texts are tokenised into words, with A-Z lowercased, followed by an end token. N-grams are keyed by
64-bit hashes.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanloom.files import Location
from loanloom.llm import cells
from loanloom.llm.arrays import (
    combine_hashes,
    distinct,
    dense_ranks,
    lengths_to_offsets,
    segment_sums,
)
from loanloom.llm.cells import BLOCK_BYTES, CELL_SCHEMA, Columns
from loanloom.operators.grids import union_all
from loanloom.scratch import (
    materialize,
    new_scratch_path,
    write_and_read_back,
    temporary_steps,
)

_END_TOKEN = 0
_TOKENS_PER_BATCH = 1 << 16
_SUMMARY_FILE = "model.json"
# Statistics stored per token sequence: its count as an n-gram, and its total and backoff weight as a context.
_STAT_DTYPES = {"count": np.int8, "total": np.int8, "backoff": np.float64}


@dataclass(frozen=True)
class KatzModel:
    """Metadata for the model tables under ``path``, which are partitioned by n-gram length and hash shard.

    ``discounts[n - 1][r]`` is the factor for an n-gram seen ``r`` times; the last applies to all higher counts.
    """

    path: str
    shards: int
    train_tokens: int = 0
    vocabulary_size: int = 0
    discounts: tuple[tuple[float, ...], ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        summary = json.loads(Location(spark, path).read_text(_SUMMARY_FILE))
        return cls(
            **summary
            | {"path": path, "discounts": tuple(map(tuple, summary["discounts"]))}
        )

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discounted(self, length: int, counts: np.ndarray) -> np.ndarray:
        factors = np.array(self.discounts[length - 1])
        return counts * factors.take(counts, mode="clip")


def train_katz_model(
    docs: DataFrame,
    path: str | None = None,
    order: int = 2,
    reliable_count: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> KatzModel:
    """Count the n-grams of every ``text`` up to ``order`` tokens, and write the model to the new directory ``path``.

    Counts above ``reliable_count`` are not discounted, nor are those whose Good-Turing estimate falls
    outside (0, 1). A context with no discounted mass gets a pseudocount of 1 for unseen tokens, so no text
    has zero probability. A null text contributes only its end token; duplicate rows are each counted.
    """
    if order < 1:
        raise ValueError("the order must be 1 or more")
    spark = docs.sparkSession
    texts = docs.select("text")
    model = KatzModel(
        path or new_scratch_path(spark, "katz"), cells.shard_count(texts, block_bytes)
    )
    for length in range(1, order + 1):
        with temporary_steps(spark):
            ngrams = materialize(
                _count_ngrams(texts, length, model.shards, block_bytes)
            )
            n_tokens, histogram = _counts_of_counts(ngrams, reliable_count + 2)
            model = replace(
                model,
                discounts=(
                    *model.discounts,
                    _good_turing_discounts(histogram, reliable_count),
                ),
            )
            if length == 1:
                model = replace(
                    model, train_tokens=n_tokens, vocabulary_size=sum(histogram)
                )
            write_and_read_back(
                _compute_context_stats(ngrams, model).drop("part"),
                f"{model.path}/tables/part={length - 1}/role=context",
            )
            write_and_read_back(
                _build_count_cells(ngrams).drop("part"),
                f"{model.path}/tables/part={length}/role=ngram",
            )
    Location(spark, model.path).create_text(_SUMMARY_FILE, json.dumps(asdict(model)))
    return model


def score_texts(
    docs: DataFrame, model: KatzModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute the log probability and perplexity of each ``text`` under the model.

    Returns for each row ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (log10 probability under an add-one unigram baseline), ``score`` (log10 probability under the
    model) and ``perplexity``. A null text is scored as an empty one. A model trained on no rows
    contains only the unknown word, so all scores are 0. The lookups run eagerly.
    """

    def score_block(
        row: pa.Table, block: Columns, stats: dict[int, Columns]
    ) -> pa.Table:
        offsets = lengths_to_offsets(block["lengths"] + 1)
        key_indices = [
            dense_ranks(_sequence_keys(block, length))
            for length in range(model.order + 1)
        ]
        is_text_start = np.zeros(offsets[-1], bool)
        is_text_start[offsets[:-1]] = True

        def compute_probs(positions: np.ndarray, length: int) -> np.ndarray:
            """Return the probability of the token at each position, given the preceding ``length - 1`` tokens."""
            if not length:
                return np.ones(len(positions))
            count = stats[length]["count"][key_indices[length][positions]]
            context = key_indices[length - 1][
                np.where(is_text_start[positions] | (length == 1), -1, positions - 1)
            ]
            total = stats[length - 1]["total"][context]
            unseen = count == 0
            probs = model.discounted(length, count) / np.maximum(total, 1)
            backoff = np.where(
                total[unseen] > 0, stats[length - 1]["backoff"][context[unseen]], 1.0
            )
            probs[unseen] = backoff * compute_probs(positions[unseen], length - 1)
            return probs

        batches = np.array_split(
            np.arange(offsets[-1], dtype=np.int32), offsets[-1] // _TOKENS_PER_BATCH + 1
        )
        log_probs = np.concatenate(
            [np.log10(compute_probs(batch, model.order)) for batch in batches]
        )
        score = segment_sums(log_probs, offsets, np.float64)
        counts = stats[1]["count"][key_indices[1][:-1]]
        baseline_log_probs = np.log10(
            (counts + 1.0) / (model.train_tokens + model.vocabulary_size + 1)
        )
        return pa.table(
            {
                "doc_id": row["ids"][0].values,
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(counts > 0, offsets),
                "base_score": segment_sums(baseline_log_probs, offsets, np.float64),
                "score": score,
                "perplexity": 10 ** (-score / np.diff(offsets)),
            }
        )

    blocks = cells.store_word_blocks(
        docs.select(col("doc_id").alias("id"), "text"), block_bytes
    )
    responses = _look_up_stats(
        blocks,
        _sequence_keys,
        dict.fromkeys(range(model.order), _STAT_DTYPES) | {model.order: ["count"]},
        model,
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, perplexity double"
    return cells.apply_lookup_responses(blocks, responses, score_block, schema)


def _start_context(length: int) -> np.uint64:
    """Return the context key for a text's first n-gram of this length. All unigrams share this context."""
    return np.uint64(length)


def _ngram_keys(ngrams: Columns) -> np.ndarray:
    return combine_hashes(ngrams["context"], ngrams["shorter"])


def _ngrams(block: Columns, length: int) -> Columns:
    """Return the n-gram of the given length that ends at each token.

    Each is represented by its prefix ``context`` (all but the last token), its suffix ``shorter`` (all but
    the first) and the suffix's own context, ``shorter_context``.
    """
    if length == 1:
        tokens = np.insert(
            block["words"], lengths_to_offsets(block["lengths"])[1:], _END_TOKEN
        )
        context = np.broadcast_to(_start_context(1), len(tokens))
        return {"context": context, "shorter": tokens, "shorter_context": context}
    lower_order = _ngrams(block, length - 1)
    keys = _ngram_keys(lower_order)
    context = np.roll(keys, 1)
    context[lengths_to_offsets(block["lengths"] + 1)[:-1]] = _start_context(length)
    return {
        "context": context,
        "shorter": keys,
        "shorter_context": lower_order["context"],
    }


def _sequence_keys(block: Columns, length: int) -> np.ndarray:
    """Return the key of the sequence ending at each token, followed by the start-of-text context key."""
    return (
        np.append(_ngram_keys(_ngrams(block, length)), _start_context(length + 1))
        if length
        else np.array([_start_context(1)])
    )


def _count_ngrams(
    texts: DataFrame, length: int, n_shards: int, block_bytes: int
) -> DataFrame:
    """Return one block per shard, containing its distinct n-grams and the ``count`` of each."""

    def sum_counts(ngrams: Columns, counts: np.ndarray) -> Columns:
        summed = cells.reduce_by_key(_ngram_keys(ngrams), {"count": counts}, ngrams)
        return summed | {"count": cells.downcast_counts(summed["count"])}

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in cells.iter_hashed_blocks(batches, block_bytes):
            ngrams = _ngrams(block, length)
            ones = np.ones(len(ngrams["context"]), np.int8)
            yield cells.partition_by_shard(
                sum_counts(ngrams, ones), n_shards, length, with_keys=False
            )

    def merge_counts(partial: Columns) -> Columns:
        return {
            name: values
            for name, values in sum_counts(partial, partial["count"]).items()
            if name != "keys"
        }

    merged = cells.merge_shards(
        texts.mapInArrow(count_blocks, CELL_SCHEMA), merge_counts
    )
    return merged.withColumn("block", col("shard").cast("long"))


def _counts_of_counts(ngrams: DataFrame, max_count: int) -> tuple[int, list[int]]:
    """Return the sum of all n-gram counts and their histogram, with bins from 0 to ``max_count`` or more."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch["cell"]:
                counts = cells.unpack(cell)["count"].astype(np.int64)
                histogram = np.bincount(
                    np.minimum(counts, max_count), minlength=max_count + 1
                )
                yield pa.record_batch({"tokens": [counts.sum()], "kinds": [histogram]})

    histograms = ngrams.select("cell").mapInArrow(
        compute_histograms, "tokens long, kinds array<long>"
    )
    sums = histograms.agg(
        F.sum("tokens"), *[F.sum(col("kinds")[count]) for count in range(max_count + 1)]
    ).first()
    return sums[0] or 0, [frequency or 0 for frequency in sums[1:]]


def _good_turing_discounts(
    histogram: list[int], reliable_count: int
) -> tuple[float, ...]:
    """Compute Katz discount factors, so that counts up to ``reliable_count`` lose a mass equal to the singletons'."""
    factors = [1.0] * (reliable_count + 2)
    correction = (
        (reliable_count + 1) * histogram[reliable_count + 1] / histogram[1]
        if histogram[1]
        else 1
    )
    for count in range(1, reliable_count + 1):
        if histogram[count] and correction < 1:
            factor = (
                (count + 1) * histogram[count + 1] / (count * histogram[count])
                - correction
            ) / (1 - correction)
            factors[count] = factor if 0 < factor < 1 else 1.0
    return tuple(factors)


def _build_count_cells(ngrams: DataFrame) -> DataFrame:
    def pack_keyed_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shard, cell in zip(batch["part"], batch["shard"], batch["cell"]):
                ngram_counts = cells.unpack(cell)
                keyed_cell = cells.pack(
                    {"keys": _ngram_keys(ngram_counts), "count": ngram_counts["count"]}
                )
                yield cells.build_cell_batch(part.as_py(), shard.as_py(), [keyed_cell])

    return ngrams.mapInArrow(pack_keyed_counts, CELL_SCHEMA)


def _compute_context_stats(ngrams: DataFrame, model: KatzModel) -> DataFrame:
    """Compute the ``total`` and ``backoff`` weight of each context at the model's current highest order."""
    length = model.order
    key_columns = {length - 1: "shorter", length - 2: "shorter_context"}

    def sum_by_context(
        ngram_counts: Columns, lower_order_probs: np.ndarray
    ) -> pa.RecordBatch:
        discounted_mass = ngram_counts["count"] - model.discounted(
            length, ngram_counts["count"]
        )
        sums = {
            "total": ngram_counts["count"],
            "given_up": discounted_mass,
            "covered": lower_order_probs,
        }
        return cells.partition_by_shard(
            cells.reduce_by_key(ngram_counts["context"], sums), model.shards, length - 1
        )

    def aggregate_unigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ngram_counts in map(cells.unpack, batch["cell"]):
                yield sum_by_context(ngram_counts, np.zeros(len(ngram_counts["count"])))

    def aggregate_ngrams(
        _: pa.Table, ngram_counts: Columns, stats: dict[int, Columns]
    ) -> pa.Table:
        suffix_indices, context_indices = (
            dense_ranks(ngram_counts[name]) for name in key_columns.values()
        )
        count = stats[length - 1]["count"][suffix_indices]
        total = stats[length - 2]["total"][context_indices]
        return pa.table(
            sum_by_context(ngram_counts, model.discounted(length - 1, count) / total)
        )

    def compute_backoff_weights(partial: Columns) -> Columns:
        sums = cells.reduce_by_key(partial.pop("keys"), partial)
        pseudocount = sums["given_up"] == 0
        total = sums["total"] + pseudocount
        backoff = (
            (sums["given_up"] + pseudocount)
            / total
            / np.maximum(1 - sums["covered"], np.finfo(float).eps)
        )
        return {
            "keys": sums["keys"],
            "total": cells.downcast_counts(total),
            "backoff": backoff,
        }

    if length == 1:
        return cells.merge_shards(
            ngrams.mapInArrow(aggregate_unigrams, CELL_SCHEMA), compute_backoff_weights
        )
    requested_stats = {length - 1: ["count"], length - 2: ["total"]}
    responses = _look_up_stats(
        ngrams, lambda block, part: block[key_columns[part]], requested_stats, model
    )
    return cells.merge_shards(
        cells.apply_lookup_responses(ngrams, responses, aggregate_ngrams, CELL_SCHEMA),
        compute_backoff_weights,
    )


def _look_up_stats(
    blocks: DataFrame,
    key_fn: Callable[[Columns, int], np.ndarray],
    requested_stats: Mapping[int, Iterable[str]],
    model: KatzModel,
) -> DataFrame:
    """Look up the requested ``_STAT_DTYPES`` statistics for each block's distinct keys of each length; 0 if missing.

    The largest table is queried first and separately, so only one length's requests are on disk at a time.
    """

    def look_up_shard(shard_requests: pa.Table, shard_cells: pa.Table) -> pa.Table:
        tables = (
            [cells.unpack(cell) for cell in shard_cells["cell"]]
            if len(shard_requests)
            else []
        )

        def look_up_keys(keys: np.ndarray) -> Columns:
            stats = {
                name: np.zeros(len(keys), _STAT_DTYPES[name])
                for name in requested_stats[shard_requests["part"][0].as_py()]
            }
            for table in tables:
                indices = np.minimum(
                    np.searchsorted(table["keys"], keys), len(table["keys"]) - 1
                )
                found = table["keys"][indices] == keys
                stats |= {
                    name: table[name][indices] * found
                    for name in stats
                    if name in table
                }
            return stats

        return cells.build_lookup_responses(
            shard_requests,
            (
                look_up_keys(cells.unpack(cell)["keys"])
                for cell in shard_requests["cell"]
            ),
        )

    def run_lookup_pass(lengths: list[int]) -> DataFrame:
        requests = cells.build_lookup_requests(
            blocks,
            lambda block: {n: {"keys": distinct(key_fn(block, n))} for n in lengths},
            model.shards,
        )
        tables = all_tables.filter(col("part").isin(lengths))
        by_shard = requests.groupBy("part", "shard").cogroup(
            tables.groupBy("part", "shard")
        )
        return materialize(by_shard.applyInArrow(look_up_shard, requests.schema))

    all_tables = blocks.sparkSession.read.schema(CELL_SCHEMA).parquet(
        f"{model.path}/tables"
    )
    # The empty sequence is a single key, so it is looked up in the same pass as the unigrams.
    passes = groupby(
        sorted(requested_stats, reverse=True), lambda length: max(length, 1)
    )
    return union_all([run_lookup_pass(list(lengths)) for _, lengths in passes])
