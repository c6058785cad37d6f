"""An exact Jaccard self-join on word shingles, using dual traversal of signature trees.

1. Compute each shingle's document frequency across the corpus. Two sets can only reach the threshold
   if they share one of their rarest shingles, so this prefix filter eliminates most documents.
2. Deduplicate identical sets. Sets that share a rare shingle join the *candidate group* led by the most
   typical of them, so every similar pair falls within a group and each set belongs to few groups.
3. Build a signature tree per candidate group and traverse it to find similar pairs (*links*) and their
   exact overlap. Large groups are split into slices with one tree each, and each pair of slices
   (a *tile*) is traversed independently.

No sampling or capping is applied. Shingles are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    first,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    size,
    struct,
    to_json,
    transform,
    when,
)

from loanloom.llm import cells
from loanloom.llm.arrays import (
    to_list_array,
    to_string_array,
    combine_hashes,
    dense_ranks,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    iter_sorted_groups,
    utf8_bytes,
)
from loanloom.llm.cells import BLOCK_BYTES, Columns
from loanloom.llm.corpus import KEY_TYPE, wrap_rows, document_key, doc_id_from_key
from loanloom.llm.signature_tree import SignatureTree, similar_pairs, token_bitmaps
from loanloom.operators.graphs import connected_components
from loanloom.operators.joins import lookup
from loanloom.scratch import materialize, temporary_steps

# Fixed per-set overhead, in shingles, which bounds the number of sets in a slice.
_SET_WEIGHT = 256
# Bit flags for a member's ``kind``. Members that share a flag do not need to be compared.
_OUTSIDE_CORE, _WITH_LEADER, _KINDS = 1, 2, 4
_TILE_KEY = ["leader", "low_slice", "high_slice"]
_TILES_PER_BATCH = 16


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking documents whose shingle sets have a Jaccard index of at least ``threshold``.

    Words are split on ASCII whitespace, and A-Z is lowercased. Each shingle has ``shingle_words`` words.
    A shorter text has one shingle; a null or blank text has none and is never linked. ``block_bytes``
    and ``slice_shingles`` bound per-task memory and do not affect the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_bytes: int = BLOCK_BYTES
    slice_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so floating-point error does not exclude pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def jaccard_components(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``. The component id is the lowest id in the
    component, including the row's own, and is null only if all of those ids are null. Rows with the
    same id but different text are treated as different documents.

    Runs eagerly. Sets known to be connected are not compared further, so cost scales with the size of
    a near-duplicate group. Only members that narrowly miss the threshold are compared with the whole
    group, and that work is distributed across tasks.
    """
    doc_id = doc_id_from_key(col("key"))
    component_id = doc_id_from_key(col("first"))
    return _find_components(docs, similarity).select(
        doc_id.alias("doc_id"), "n_shingles", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate component, preserving all columns.

    Ties are broken by a hash of the text, then by the remaining columns.
    """
    representative_keys = (
        _find_components(docs, similarity)
        .filter(col("key") == col("first"))
        .select("key")
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    return (
        wrap_rows(docs)
        .withColumn("key", document_key("row.doc_id", "row.text"))
        .withColumn(
            "copy", row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
        )
        .filter(col("copy") == 1)
        .join(representative_keys.distinct(), "key", "left_semi")
        .select("row.*")
    )


def jaccard_join(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives and the document-to-representative mapping.

    The first DataFrame has ``left_id``, ``right_id``, ``overlap`` and ``jaccard`` for each linked pair of
    distinct sets. The second has ``doc_id``, ``n_shingles`` and ``representative_id`` (the lowest id with
    the same set) for each input row. The pair count is quadratic in the size of a near-duplicate group;
    ``jaccard_components`` avoids that cost.
    """
    with temporary_steps(docs.sparkSession):
        doc_digests, sets = _shingle_sets(docs, similarity)
        members = _build_candidate_groups(sets, similarity.ratio)
        links = _find_links(
            _assign_slice_pairs(members, similarity), sets, similarity, spanning=False
        ).drop("leader")
        for side in ("a", "b"):
            links = links.join(
                sets.select(
                    col("set").alias(side), struct("first", "size").alias(f"set_{side}")
                ),
                side,
            )
        left = least("set_a", "set_b")
        right = greatest("set_a", "set_b")
        pairs = links.select(
            left.alias("left"), right.alias("right"), "overlap"
        ).distinct()
        pairs = pairs.select(
            doc_id_from_key(col("left.first")).alias("left_id"),
            doc_id_from_key(col("right.first")).alias("right_id"),
            "overlap",
            (
                col("overlap") / (col("left.size") + col("right.size") - col("overlap"))
            ).alias("jaccard"),
        )
        membership = _join_component_keys(doc_digests, sets).select(
            doc_id_from_key(col("key")).alias("doc_id"),
            "n_shingles",
            doc_id_from_key(col("first")).alias("representative_id"),
        )
        return materialize(pairs, lasting=True), materialize(membership, lasting=True)


def _find_components(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the lowest key in its component (``first``)."""
    with temporary_steps(docs.sparkSession):
        doc_digests, sets = _shingle_sets(docs, similarity)
        components = connected_components(
            _spanning_links(sets, similarity)
        ).withColumnRenamed("node", "set")
        group_id = coalesce("component", "set").alias("group")
        labelled_sets = materialize(
            sets.join(components, "set", "left").select("digest", "first", group_id)
        )
        component_keys = labelled_sets.groupBy("group").agg(
            F.min("first").alias("first")
        )
        keys_by_digest = materialize(
            lookup(labelled_sets.drop("first"), component_keys, ["group"])
        )
        return materialize(
            _join_component_keys(doc_digests, keys_by_digest), lasting=True
        )


def _join_component_keys(
    doc_digests: DataFrame, keys_by_digest: DataFrame
) -> DataFrame:
    joined = lookup(doc_digests, keys_by_digest.select("digest", "first"), ["digest"])
    return joined.select(
        "key", col("size").alias("n_shingles"), coalesce("first", "key").alias("first")
    )


def _shingle_sets(
    docs: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key``, set ``digest`` and set ``size``, and the distinct sets that pass the prefix filter.

    Each distinct set has an id (``set``), its lowest document key (``first``), the shingles that also
    occur in other documents (``shared``), and the rarest of those (``prefix``).
    """
    n_shards = cells.shard_count(docs, similarity.block_bytes)

    def count_in_block(block: Columns) -> dict[int, Columns]:
        keys, doc_freqs = np.unique(
            _shingles(block, similarity.shingle_words)[0], return_counts=True
        )
        return {0: {"keys": keys, "holders": cells.downcast_counts(doc_freqs)}}

    def count_in_corpus(requests: pa.Table) -> pa.Table:
        payloads = [cells.unpack(cell) for cell in requests["cell"]]
        merged = cells.concatenate(payloads)
        offsets = lengths_to_offsets([len(payload["keys"]) for payload in payloads])
        key_ranks = dense_ranks(merged["keys"])
        doc_freqs = np.bincount(key_ranks, merged["holders"])[key_ranks]
        return cells.build_lookup_responses(
            requests,
            (
                {"holders": cells.downcast_counts(doc_freqs[start:end])}
                for start, end in pairwise(offsets)
            ),
        )

    def build_block_sets(
        row: pa.Table, block: Columns, responses: dict[int, Columns]
    ) -> pa.Table:
        shingles, offsets = _shingles(block, similarity.shingle_words)
        doc_freqs = (
            responses[0]["holders"][dense_ranks(shingles)] if responses else np.zeros(0)
        )
        return _build_set_table(
            shingles, offsets, doc_freqs, similarity.ratio
        ).add_column(0, "key", row["ids"][0].values)

    with temporary_steps(docs.sparkSession):
        blocks = cells.store_word_blocks(
            docs.select(document_key().alias("id"), "text"), similarity.block_bytes
        )
        requests = cells.build_lookup_requests(blocks, count_in_block, n_shards)
        responses = materialize(
            requests.groupBy("shard").applyInArrow(count_in_corpus, requests.schema)
        )
        schema = f"key {KEY_TYPE}, digest binary, size long, n_shared long, shared binary, prefix array<long>"
        doc_sets = materialize(
            cells.apply_lookup_responses(blocks, responses, build_block_sets, schema),
            lasting=True,
        )
    set_aggs = [
        first(name).alias(name) for name in ("size", "n_shared", "shared", "prefix")
    ]
    sets = (
        doc_sets.filter(size("prefix") > 0)
        .groupBy("digest")
        .agg(F.min("key").alias("first"), *set_aggs)
    )
    sets_with_ids = materialize(sets.withColumn("set", monotonically_increasing_id()))
    return doc_sets.select("key", "digest", "size"), sets_with_ids


def _shingles(block: Columns, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text in a block, and their offsets."""
    words, lengths = block["words"], block["lengths"]
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    words = np.insert(words, np.repeat(lengths_to_offsets(lengths)[1:], padding), 0)
    lengths = lengths + padding
    hashes = words
    for shift in range(1, width):
        hashes = combine_hashes(hashes[:-1], words[shift:])
    counts = np.maximum(lengths - width + 1, 0)
    hashes = hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def _build_set_table(
    shingles: np.ndarray,
    offsets: np.ndarray,
    doc_freqs: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    sizes = np.diff(offsets)
    doc_indices = segment_ids(offsets)
    n_shared = np.bincount(doc_indices[doc_freqs > 1], minlength=len(sizes))
    # A link needs k = ceil(threshold * size) common shingles, so at least one is outside the k - 1 most frequent.
    n_prefix = np.maximum(
        n_shared
        - np.maximum(-(-sizes * threshold.numerator // threshold.denominator), 1)
        + 1,
        0,
    )
    shared_indices = np.flatnonzero((doc_freqs > 1) & (n_prefix > 0)[doc_indices])
    shared = shingles[
        shared_indices[
            np.lexsort((doc_freqs[shared_indices], doc_indices[shared_indices]))
        ]
    ]
    shared_offsets = lengths_to_offsets(np.where(n_prefix > 0, n_shared, 0))
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.table(
        {
            "digest": pa.array(digests, pa.binary()),
            "size": sizes,
            "n_shared": n_shared,
            "shared": to_string_array(
                shared, shared_offsets * shared.itemsize, pa.binary()
            ),
            "prefix": to_list_array(
                shared[concat_ranges(shared_offsets[:-1], n_prefix)].view(np.int64),
                lengths_to_offsets(n_prefix),
            ),
        }
    )


def _build_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return group members as ``leader``, ``set``, ``weight`` and ``kind``. Any two linked sets share a leader.

    A linked pair's rarest common shingle is in the *core* of the smaller set's prefix: the positions
    from which enough shingles remain to match a set of the same size (Xiao et al., 2008).
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    postings = sets.select(
        "set",
        "size",
        "n_shared",
        "digest",
        posexplode("prefix").alias("place", "shingle"),
    )
    in_core = (numerator + denominator) * (
        col("n_shared") - col("place")
    ) >= 2 * numerator * col("size")
    leader_sort_key = shiftleft(col("size") - col("n_shared"), 32) + F.hash("digest")
    leaders = materialize(
        postings.groupBy("shingle")
        .agg(
            min_by("set", leader_sort_key).alias("leader"),
            (bool_or(in_core) & (F.count("*") > 1)).alias("can_link"),
        )
        .filter("can_link")
        .drop("can_link")
    )
    return materialize(
        lookup(postings, leaders, ["shingle"], "inner")
        .groupBy("leader", "set", (col("n_shared") + _SET_WEIGHT).alias("weight"))
        .agg(when(bool_or(in_core), 0).otherwise(_OUTSIDE_CORE).alias("kind"))
    )


def _spanning_links(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return links (``a``, ``b``) that yield the same connected components as the full similarity graph.

    The first pass traverses each slice with only its leader added. In a near-duplicate group this
    connects almost every set to the leader, so only the remaining sets need cross-slice comparisons.
    """
    members = _build_candidate_groups(sets, similarity.ratio)
    is_leader = col("set") == col("leader")
    slice_counts = members.groupBy("leader").agg(
        _slice_count(col("weight"), similarity).alias("slices")
    )
    large_groups = materialize(slice_counts.filter(col("slices") > 1))
    n_slices = coalesce("slices", lit(1))
    assigned_slices = when(is_leader, sequence(lit(0), n_slices - 1)).otherwise(
        array(_slice_index(n_slices))
    )
    sliced = lookup(members, large_groups, ["leader"]).withColumn(
        "slice", explode(assigned_slices)
    )
    links = materialize(
        _find_links(
            sliced.withColumn("partners", array("slice")),
            sets,
            similarity,
            spanning=True,
        )
    )
    if large_groups.isEmpty():
        return links

    leader_links = links.filter(col("b") == col("leader")).select(
        "leader", col("a").alias("set"), "b"
    )
    large_group_members = materialize(
        lookup(members, large_groups.select("leader"), ["leader"], "left_semi")
        .join(leader_links, ["leader", "set"], "left")
        .withColumn(
            "kind",
            col("kind") + when(isnotnull("b") | is_leader, _WITH_LEADER).otherwise(0),
        )
    )
    return links.unionByName(
        _find_links(
            _assign_slice_pairs(large_group_members, similarity),
            sets,
            similarity,
            spanning=True,
        )
    )


def _assign_slice_pairs(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Assign each member a ``slice`` and the slices to compare it with (``partners``).

    The low bits of a slice id encode the ``kind`` of its members.
    """
    kind = col("kind")
    slice_counts = [
        _slice_count(when(kind == slice_kind, col("weight")).otherwise(0), similarity)
        for slice_kind in range(_KINDS)
    ]
    partner_slices = transform(
        "counts",
        lambda count, slice_kind: when(
            slice_kind.bitwiseAND(kind) == 0, _slice_ids(slice_kind, count)
        ).otherwise(array()),
    )
    with_counts = lookup(
        members,
        members.groupBy("leader").agg(array(*slice_counts).alias("counts")),
        ["leader"],
        "inner",
    )
    slice_columns = {
        "slice": _KINDS * _slice_index(get("counts", kind)) + kind,
        "partners": flatten(partner_slices),
    }
    return with_counts.withColumns(slice_columns).filter(size("partners") > 0)


def _slice_ids(kind: Column, count: Column) -> Column:
    return transform(
        array_repeat(kind, count), lambda slice_kind, index: _KINDS * index + slice_kind
    )


def _slice_count(weight: Column, similarity: SimilaritySettings) -> Column:
    return least(
        ceil(F.sum(weight) / similarity.slice_shingles), count_if(weight > 0)
    ).cast("int")


def _slice_index(n_slices: Column) -> Column:
    return pmod(F.hash("set"), n_slices)


def _find_links(
    members: DataFrame, sets: DataFrame, similarity: SimilaritySettings, spanning: bool
) -> DataFrame:
    """Find links (``a``, ``b``) and their ``overlap`` between each member's slice and its partner slices.

    With ``spanning``, each slice pair returns one link per set it connects, and overlaps are reported as 0.
    """

    def find_tile_links(tile: pa.RecordBatch) -> np.ndarray:
        leader = tile["leader"][0].as_py()
        set_ids = tile["set"].to_numpy()
        pairs = _find_tile_pairs(tile, similarity.ratio)
        a, b, overlap = (
            _to_star_edges(pairs, set_ids == leader)
            if spanning
            else np.hstack([np.zeros((3, 0), np.int64), *pairs])
        )
        return np.array([np.full(len(a), leader), set_ids[a], set_ids[b], overlap])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = map(find_tile_links, iter_sorted_groups(batches, _TILE_KEY))
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.record_batch(
                list(np.hstack(chunk)), ["leader", "a", "b", "overlap"]
            )

    tiles = (
        members.join(sets.select("set", "size", "shared"), "set")
        .withColumn("partner", explode("partners"))
        .select(
            "leader",
            least("slice", "partner").alias("low_slice"),
            greatest("slice", "partner").alias("high_slice"),
            "slice",
            "set",
            "size",
            "shared",
        )
    )
    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
    return sorted_tiles.mapInArrow(
        process_partition, "leader long, a long, b long, overlap long"
    )


def _find_tile_pairs(tile: pa.RecordBatch, threshold: Fraction) -> Iterable[np.ndarray]:
    slice_ids = {tile["low_slice"][0].as_py(), tile["high_slice"][0].as_py()}
    slice_rows = [
        np.flatnonzero(tile["slice"].to_numpy() == slice_id) for slice_id in slice_ids
    ]
    if not all(map(len, slice_rows)):
        return []
    data, offsets = utf8_bytes(tile["shared"])
    bitmaps = token_bitmaps(np.frombuffer(data, np.uint64), offsets // 8)
    trees = [
        SignatureTree.build(rows, bitmaps, tile["size"].to_numpy())
        for rows in slice_rows
    ]
    return similar_pairs(trees[0], trees[-1], threshold)


def _to_star_edges(pairs: Iterable[np.ndarray], is_leader: np.ndarray) -> np.ndarray:
    """Reduce pairs to member-to-root edges using union-find. The leader becomes the root of its own component."""
    roots = np.arange(len(is_leader))
    for a, b, _ in pairs:
        while (roots_differ := roots[a] != roots[b]).any():
            a = roots[a[roots_differ]]
            b = roots[b[roots_differ]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    for leader in np.flatnonzero(is_leader):
        roots[roots == roots[leader]] = leader
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return np.array([non_roots, roots[non_roots], 0 * non_roots])
