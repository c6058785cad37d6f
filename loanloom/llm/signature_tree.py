"""Task-local signature trees, with a dual-tree traversal to find set pairs that meet a Jaccard threshold."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from loanloom.llm.arrays import segment_ids

_ROOT = 1
# Maximum number of bitmap words compared in one traversal step.
_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SignatureTree:
    """A binary tree in heap layout: node ``i`` has children ``2i`` and ``2i + 1``; leaves fill the second half.

    Each node stores the bitwise OR of the token bitmaps in its subtree, the minimum and maximum set size,
    and the maximum popcount of any one bitmap.
    """

    members: np.ndarray
    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_bits: np.ndarray

    @classmethod
    def build(
        cls, members: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray
    ) -> "SignatureTree":
        """Build a tree over the rows of ``bitmaps`` and ``sizes`` selected by ``members``."""
        # Sort by first set bit and size so that similar sets are adjacent, which keeps the upper nodes selective.
        first_word_index = (bitmaps != 0).argmax(axis=1)[members]
        first_word = bitmaps[members, first_word_index]
        members = members[
            np.lexsort((sizes[members], first_word & -first_word, first_word_index))
        ]
        popcounts = np.bitwise_count(bitmaps[members]).sum(axis=1, dtype=np.int64)
        return cls(
            members,
            _build_tree_nodes(bitmaps[members], np.bitwise_or),
            _build_tree_nodes(sizes[members], np.minimum),
            _build_tree_nodes(sizes[members], np.maximum),
            _build_tree_nodes(popcounts, np.maximum),
        )

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return nodes >= len(self.members)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the left and right children as two rows. A leaf yields itself and 0, meaning no node."""
        return np.where(
            self.is_leaf(nodes), [nodes, 0 * nodes], [2 * nodes, 2 * nodes + 1]
        )


def token_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap for each set. Every token shared by two or more sets gets its own bit, so overlaps are exact."""
    _, token_indices, frequencies = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[token_indices]
    bit_indices = (np.cumsum(frequencies > 1) - 1)[token_indices[is_shared]]
    bitmaps = np.zeros(
        (len(offsets) - 1, bit_indices.max(initial=0) // 64 + 1), np.uint64
    )
    word_indices = segment_ids(offsets)[is_shared] * np.int64(bitmaps.shape[1]) + (
        bit_indices >> 6
    )
    np.bitwise_or.at(
        bitmaps.ravel(),
        word_indices,
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return bitmaps


def similar_pairs(
    left: SignatureTree, right: SignatureTree, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield all pairs that meet the threshold, in batches with three rows: left member, right member and overlap.

    In a self-join (the same tree passed twice), each pair of distinct members is yielded once.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    batch_size = max(_WORDS_PER_BATCH // left.bitmaps.shape[1], 1)
    stack = [(np.array([_ROOT]), np.array([_ROOT]))]
    while stack:
        a, b = stack.pop()
        # J >= t requires an overlap of at least t / (1 + t) times the sum of the sizes, and sizes within a factor of t.
        min_overlap = -(
            -numerator
            * (left.smallest[a] + right.smallest[b])
            // (numerator + denominator)
        )
        is_candidate = (
            (np.minimum(left.most_bits[a], right.most_bits[b]) >= min_overlap)
            & (denominator * left.largest[a] >= numerator * right.smallest[b])
            & (denominator * right.largest[b] >= numerator * left.smallest[a])
        )
        a, b, min_overlap = a[is_candidate], b[is_candidate], min_overlap[is_candidate]
        overlap = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        is_leaf_pair = left.is_leaf(a) & right.is_leaf(b)
        is_self_pair = (a == b) & (left is right)

        if (is_match := (overlap >= min_overlap) & is_leaf_pair & ~is_self_pair).any():
            members = (
                left.members[a[is_match] - len(left.members)],
                right.members[b[is_match] - len(right.members)],
            )
            yield np.array([*members, overlap[is_match]])
        if (should_descend := (overlap >= min_overlap) & ~is_leaf_pair).any():
            a, b = (
                left.children(a[should_descend])[[0, 0, 1, 1]],
                right.children(b[should_descend])[[0, 1, 0, 1]],
            )
            is_valid = (a > 0) & (b > 0) & ~(is_self_pair[should_descend] & (a > b))
            a, b = a[is_valid], b[is_valid]
            stack += [
                (a[i : i + batch_size], b[i : i + batch_size])
                for i in range(0, len(a), batch_size)
            ]


def _build_tree_nodes(leaves: np.ndarray, combine: np.ufunc) -> np.ndarray:
    nodes = np.concatenate([leaves, leaves])
    end = len(leaves)
    while end > _ROOT:
        start = (end + 1) // 2
        nodes[start:end] = combine(
            nodes[2 * start : 2 * end : 2], nodes[2 * start + 1 : 2 * end : 2]
        )
        end = start
    return nodes
