"""An FM-index over one shard's symbols, with batched phrase search (Ferragina and Manzini, 2000)."""

import numpy as np

from loanloom.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets


class RankedBits:
    """A bit vector supporting rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        prefix_masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & prefix_masks
        )


class WaveletTree:
    """A balanced wavelet tree. Each level's nodes are concatenated into one bit vector."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        symbol_offsets = lengths_to_offsets(np.bincount(symbols, minlength=1 << bits))
        self._levels = []
        for shift in reversed(range(bits)):
            level = RankedBits((symbols >> shift & 1).astype(bool))
            node_starts = symbol_offsets[: -1 : 2 << shift]
            ones = level.rank(node_starts)
            # Each child's start offset, minus the level's zeros (left child) or ones (right child) before its parent.
            child_shifts = (
                symbol_offsets[: -1 : 1 << shift]
                - np.column_stack([node_starts - ones, ones]).ravel()
            )
            self._levels.append((shift, level, child_shifts))
            if shift:
                symbols = symbols[np.argsort(symbols >> shift, kind="stable")]

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF mapping: the count of all smaller symbols plus equal symbols before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        nodes = np.zeros(len(positions), np.int64)
        for shift, level, child_shifts in self._levels:
            goes_right = (
                level.at(positions)
                if symbols is None
                else (symbols >> shift & 1).astype(bool)
            )
            ones = level.rank(positions)
            nodes = 2 * nodes + goes_right
            positions = child_shifts[nodes] + np.where(
                goes_right, ones, positions - ones
            )
        return positions


class FmIndex:
    """A text's Burrows-Wheeler transform stored in a wavelet tree, with a sampled suffix array.

    Every ``sample_rate``-th text position is sampled. Symbols must be in ``[1, alphabet_size)``;
    0 is appended as the sentinel.
    """

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, sample_rate: int = 16
    ) -> None:
        bits = max(alphabet_size - 1, 1).bit_length()
        text = np.append(symbols, 0).astype(np.min_scalar_type((1 << bits) - 1))
        suffixes = suffix_array(text, bits)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1], bits)
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every match.

        ``phrases`` is a matrix with one phrase per row. Shorter phrases must be left-padded with zeros.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._size)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((low < high) & (symbols > 0))
            low[active] = self._transform.sorted_rank(low[active], symbols[active])
            high[active] = self._transform.sorted_rank(high[active], symbols[active])
        return np.repeat(np.arange(len(phrases)), high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by applying the LF mapping until a sampled suffix is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray, bits: int) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end with a unique 0 sentinel.

    The first pass sorts by as many symbols as fit in one integer. Each later pass doubles the prefix
    length and sorts only the suffixes that are still tied.
    """
    size, prefix_len = len(text), 63 // bits
    keys = np.zeros(size, np.int64)
    padded = np.pad(text, (0, prefix_len))
    for offset in range(prefix_len):
        keys <<= bits
        keys |= padded[offset : offset + size]
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied][order]
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[sorted_suffixes] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_len]
        prefix_len = 2 * prefix_len
    return suffixes
