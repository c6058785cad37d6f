"""A distributed suffix array over many sequences, used to find the longest earlier match at each position.

Input rows have ``doc`` (any sortable key), ``place`` (zero-based position in it) and ``symbol``. A symbol
that occurs only once cannot be part of a repeat, so it is dropped and suffixes end just before it.

A suffix's rank consists of its first ``symbol`` and its ``slot`` among the suffixes that start with
that symbol, so no global numbering is needed. Tied suffixes share the lowest of their slots.
"""

from collections.abc import Iterator
from itertools import accumulate, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lag,
    lit,
    posexplode,
    rank,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from loanloom.operators.grids import union_all
from loanloom.operators.joins import lookup
from loanloom.operators.running import with_running_aggregates
from loanloom.scratch import materialize

# Maximum number of suffixes in a group that are sorted or scanned together. Larger groups are split.
GROUP_LIMIT = 1024

_RANK_COLUMNS = ["symbol", "slot"]
_POSITION_COLUMNS = ["doc", "place"]
_ROWS_PER_BATCH = 10_000


def longest_earlier_matches(
    symbols: DataFrame, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Return ``doc``, ``place`` and the ``length`` of the longest run starting there that also starts earlier.

    Positions are ordered by ``doc``, then ``place``. Positions without a match are omitted.
    """
    spans = materialize(find_repeated_spans(symbols))
    suffixes = sort_suffixes(_deduplicate_spans(spans), group_limit)
    leaves = materialize(
        suffixes.groupBy(*_RANK_COLUMNS, "ties", "split_at")
        .agg(F.min(struct(*_POSITION_COLUMNS)).alias("first"))
        .select(*_RANK_COLUMNS, "ties", "split_at", "first.*")
    )
    leaf_matches = _matches_in_intervals(
        with_common_prefixes(leaves, suffixes), leaves, group_limit
    )
    # Any suffix that is not a leaf duplicates an earlier one, so its full remaining length matches.
    matches = _initial_suffixes(spans).join(leaf_matches, _POSITION_COLUMNS, "left")
    return matches.select(
        *_POSITION_COLUMNS, coalesce("length", "remaining").alias("length")
    ).where(col("length") > 0)


def find_repeated_spans(symbols: DataFrame) -> DataFrame:
    """Return the contiguous spans of repeated symbols as ``doc``, ``start``, ``symbols`` and their ``counts``."""
    counts = symbols.groupBy("symbol").count().where(col("count") > 1)
    repeated = lookup(symbols, materialize(counts), ["symbol"], "inner").distinct()
    span_id = col("place") - row_number().over(
        Window.partitionBy("doc").orderBy("place")
    )
    return (
        repeated.withColumn("stretch", span_id)
        .groupBy("doc", "stretch")
        .agg(
            F.min("place").alias("start"),
            sort_array(collect_list(struct("place", "symbol", "count"))).alias("all"),
        )
        .select(
            "doc",
            "start",
            col("all.symbol").alias("symbols"),
            col("all.count").alias("counts"),
        )
    )


def sort_suffixes(spans: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Sort by prefix doubling: ties on the first ``depth`` symbols are broken by the rank ``depth`` positions ahead.

    Returns each suffix of ``spans`` with its ``slot``, the number of ``ties`` in that slot, its ``remaining``
    length, and ``split_at``, the depth at which it diverged from the previous suffix. Each pass materializes
    only the suffixes that were still tied, so passes get smaller and losing an executor costs only one pass.
    """
    current = materialize(_initial_suffixes(spans))
    depth = 1
    resolved = []
    while True:
        is_unresolved = (col("ties") > 1) & (col("remaining") >= depth)
        all_suffixes = union_all([*resolved, current])
        max_ties = current.where(is_unresolved).agg(F.max("ties")).first()[0]
        if not max_ties:
            return all_suffixes.drop("behind")
        next_ranks = all_suffixes.where(col("behind") >= depth).select(
            "doc",
            (col("place") - depth).alias("place"),
            struct(*_RANK_COLUMNS).alias("onward"),
        )
        rank_pairs = current.where(is_unresolved).join(
            next_ranks, _POSITION_COLUMNS, "left"
        )
        if max_ties > group_limit:
            rank_pairs = materialize(rank_pairs)
            is_large = col("ties") > group_limit
            ranked = _rank_small_groups(rank_pairs.where(~is_large)).unionByName(
                _rank_large_groups(rank_pairs.where(is_large))
            )
        else:
            ranked = _rank_small_groups(rank_pairs)
        rank_updates = {
            "slot": col("slot") + col("equal_before"),
            "ties": col("equal"),
            "split_at": when(col("equal_before") > 0, depth).otherwise(col("split_at")),
        }
        resolved.append(current.where(~is_unresolved))
        current = materialize(ranked.withColumns(rank_updates).select(*current.columns))
        depth = 2 * depth


def with_common_prefixes(leaves: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add ``lcp``, the length of each distinct suffix's longest common prefix with its predecessor.

    Adjacent suffixes that diverged at depth h have an LCP in [h, 2h), so only those symbols are compared.
    A pair that is another pair shifted by one position has the same match end and needs no comparison.
    """
    predecessors = leaves.select(
        "symbol",
        (col("slot") + col("ties")).alias("slot"),
        col("doc").alias("other_doc"),
        col("place").alias("other_place"),
    )
    doc_window = Window.partitionBy("doc").orderBy("place")

    def shift_pair(offset: int) -> Column:
        return struct(
            (col("place") + offset).alias("a"),
            "other_doc",
            (col("other_place") + offset).alias("b"),
        )

    is_run_start = ~lag(shift_pair(1)).over(doc_window).eqNullSafe(shift_pair(0))
    pairs = materialize(
        leaves.join(predecessors, _RANK_COLUMNS).withColumn(
            "lead", F.max(when(is_run_start, col("place"))).over(doc_window)
        )
    )

    offsets = explode(sequence("split_at", 2 * col("split_at") - 1))
    probes = pairs.where(col("lead") == col("place")).withColumn("step", offsets)
    probes = probes.select(
        "doc",
        "lead",
        "other_doc",
        *[(col(name) + col("step")).alias(name) for name in ("place", "other_place")],
    )
    symbols = suffixes.select(*_POSITION_COLUMNS, "symbol")
    match_ends = (
        probes.join(symbols, _POSITION_COLUMNS, "left")
        .join(
            symbols.toDF("other_doc", "other_place", "symbol"),
            ["other_doc", "other_place", "symbol"],
            "left_anti",
        )
        .groupBy("doc", "lead")
        .agg(F.min("place").alias("end"))
    )
    with_lcp = pairs.join(match_ends, ["doc", "lead"]).select(
        *_RANK_COLUMNS, *_POSITION_COLUMNS, (col("end") - col("place")).alias("lcp")
    )
    return with_lcp.unionByName(
        leaves.where(col("slot") == 0).select(
            *_RANK_COLUMNS, *_POSITION_COLUMNS, lit(0).alias("lcp")
        )
    )


def _deduplicate_spans(spans: DataFrame) -> DataFrame:
    """Keep the first occurrence of each span. Exact duplicates stay tied longest and would need the most passes."""
    first = F.min(struct(*spans.columns)).alias("first")
    return spans.groupBy(sha2(to_json("symbols"), 256)).agg(first).select("first.*")


def _initial_suffixes(spans: DataFrame) -> DataFrame:
    """Rank each suffix by its first symbol, with an upper bound on ``ties`` and its offset in the span (``behind``)."""
    entries = posexplode(arrays_zip("symbols", "counts")).alias("behind", "entry")
    return (
        spans.withColumn("size", size("symbols"))
        .select("doc", "start", "size", entries)
        .select(
            "doc",
            (col("start") + col("behind")).alias("place"),
            col("entry.symbols").alias("symbol"),
            lit(0).cast("long").alias("slot"),
            col("entry.counts").alias("ties"),
            lit(0).alias("split_at"),
            "behind",
            (col("size") - col("behind")).alias("remaining"),
        )
    )


def _rank_small_groups(rank_pairs: DataFrame) -> DataFrame:
    """Add counts of the group's suffixes with a lower (``equal_before``) and the same (``equal``) ``onward`` rank."""
    group_window = Window.partitionBy(*_RANK_COLUMNS).orderBy("onward")
    n_lower = rank().over(group_window).cast("long") - 1
    return rank_pairs.withColumns(
        {"equal": count("*").over(group_window) - n_lower, "equal_before": n_lower}
    )


def _rank_large_groups(rank_pairs: DataFrame) -> DataFrame:
    """Rank like ``_rank_small_groups`` for any group size: count by ``onward``, prefix-sum in blocks, and join back."""
    counts = rank_pairs.groupBy(*_RANK_COLUMNS, "onward").agg(count("*").alias("equal"))
    prefix_sums = with_running_aggregates(
        counts, _RANK_COLUMNS, ["onward"], {"equal": col("equal")}
    ).drop("equal_total")
    return lookup(
        rank_pairs, materialize(prefix_sums), [*_RANK_COLUMNS, "onward"], "inner"
    )


def _matches_in_intervals(
    with_lcp: DataFrame, leaves: DataFrame, group_limit: int
) -> DataFrame:
    """Return each leaf's match ``length``: the depth of the deepest LCP interval shared with a leaf earlier in the corpus.

    The array is scanned in blocks. Only the earliest leaves of intervals that touch a block boundary can
    affect other blocks, so those few are rescanned in wider blocks until each symbol fits in one block.
    """
    max_slot = leaves.agg(F.max("slot")).first()[0] or 0
    passes, block_size = [], group_limit
    while True:
        block_id = call_function("div", col("slot"), lit(block_size))
        blocks = with_lcp.withColumns(
            {"block": block_id, "length": lit(0), "at_edge": lit(False)}
        )
        passes.append(
            materialize(
                _scan_blocks(
                    blocks.repartition("symbol", "block").sortWithinPartitions(
                        *_RANK_COLUMNS
                    )
                )
            )
        )
        if block_size > max_slot:
            return (
                union_all(passes)
                .groupBy(*_POSITION_COLUMNS)
                .agg(F.max("length").alias("length"))
            )
        multi_block_symbols = (
            passes[-1].where(col("block") > 0).select("symbol").distinct()
        )
        with_lcp = lookup(
            passes[-1].where("at_edge"),
            materialize(multi_block_symbols),
            ["symbol"],
            "left_semi",
        )
        block_size *= max(group_limit // 8, 4)


def _scan_blocks(blocks: DataFrame) -> DataFrame:
    schema = to_arrow_schema(blocks.schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(rows, lambda row: (row["symbol"], row["block"]))
        results = (leaf for _, block in groups for leaf in _scan_block(list(block)))
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return blocks.mapInArrow(scan_partition, blocks.schema)


def _scan_block(leaves: list[dict]) -> list[dict]:
    """Set each leaf's ``length``, flag those ``at_edge``, and recompute their ``lcp`` against the previous flagged leaf."""
    positions = [
        (*_key_to_tuple(leaf["doc"]), leaf["place"], i) for i, leaf in enumerate(leaves)
    ]
    lcps = [leaf["lcp"] for leaf in leaves]

    # Close intervals bottom-up. When two merge, the later of their earliest leaves gets its match length.
    open_intervals: list[tuple[int, tuple]] = []
    for earliest, next_lcp in zip(positions, [*lcps[1:], 0]):
        while open_intervals and open_intervals[-1][0] >= next_lcp:
            depth, other = open_intervals.pop()
            earliest, later = sorted((earliest, other))
            leaves[later[-1]]["length"] = depth
        open_intervals.append((next_lcp, earliest))

    left_scan = zip(accumulate(lcps, min), positions)
    right_scan = zip(accumulate([float("inf"), *lcps[:0:-1]], min), positions[::-1])
    for edge_scan in (left_scan, right_scan):
        for _, depth_group in groupby(edge_scan, lambda entry: entry[0]):
            leaves[min(depth_group)[1][-1]]["at_edge"] = True
    start = 0
    for i, leaf in enumerate(leaves):
        if leaf["at_edge"]:
            leaf["lcp"], start = min(lcps[start : i + 1]), i + 1
    return leaves


def _key_to_tuple(key: object) -> tuple:
    return tuple(key.values()) if isinstance(key, dict) else (key,)
