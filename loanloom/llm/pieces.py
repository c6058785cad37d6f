"""SentencePiece encoding with seeded BPE-dropout, and lossless decoding.

BPE encoding starts from characters and uses a priority queue to repeatedly merge the adjacent pair
that forms the highest-scoring piece. Dropout skips some candidate merges, so a model sees many
segmentations of a word during training. Skips are determined by a hash of the seed, document, position
and piece, so the tokens are deterministic across task retries and cluster sizes.
"""

import heapq
import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from loanloom.llm.arrays import (
    to_list_array,
    to_string_array,
    to_struct_array,
    code_points,
    combine_hashes,
    mix64,
    lengths_to_offsets,
    pad_texts,
    concat_ranges,
    make_text_udf,
    utf8_bytes,
)

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Sentinel symbols: a character that needs byte fallback, and a position consumed by a merge.
_UNKNOWN, _ABSORBED = -1, -2
# A queue entry is packed into one integer. From high to low bits: piece rank, pair position, piece id.
_PIECE_BITS, _PLACE_BITS = 20, 20
_NO_ENTRY = 1 << 62
# Segments up to these lengths are batched into a matrix for vectorised merging; longer ones each use a heap.
_MATRIX_WIDTHS = (2, 3, 4, 5, 7, 9, 12, 16, 24, 48)
_DECODE_ROWS = 256
_PROBE_TEXT = "Uncharacteristically,  the 12 ﬁnalists disagreed."


@dataclass(frozen=True)
class PieceVocabulary:
    """Lookup tables for a BPE vocabulary. They take a few megabytes regardless of corpus size."""

    piece_bytes: pa.Array
    piece_of_character: np.ndarray
    piece_of_byte: np.ndarray
    # Keyed by ``_pair_key``: character pairs that occur within a piece, and piece pairs that can be merged.
    neighbours: pd.Index
    merges: pd.Index
    # The queue entry at position 0 for each of ``merges``, followed by a ``_NO_ENTRY`` sentinel.
    merge_entries: np.ndarray

    @classmethod
    def load(cls, model_path: str | None = None) -> "PieceVocabulary":
        """Load a BPE model with byte fallback, by default from the ``TOKENIZER_DIR`` directory.

        The model file is only needed on the driver.
        """
        path = model_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME
        )
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_of_byte = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int32
        )
        if (
            not all(model.is_byte(piece) for piece in piece_of_byte.tolist())
            or len(model) >> _PIECE_BITS
        ):
            raise ValueError(
                f"{path} needs byte fallback and under {1 << _PIECE_BITS} pieces"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(i): i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }

        piece_bytes = [b""] * len(model)
        for value, piece in enumerate(piece_of_byte):
            piece_bytes[piece] = bytes([value])
        piece_of_character = np.full(0x110000, _UNKNOWN, np.int32)
        neighbours, merges = set(), {}
        for text, piece in ids.items():
            decoded = text.replace(_SPACE_MARK, " ")
            piece_bytes[piece] = decoded.encode()
            if len(decoded) == 1:
                piece_of_character[ord(decoded)] = piece
            neighbours.update(
                _pair_key(ids[a], ids[b])
                for a, b in pairwise(text)
                if a in ids and b in ids
            )
            splits = [(text[:i], text[i:]) for i in range(1, len(text))]
            merges.update(
                {
                    _pair_key(ids[a], ids[b]): piece
                    for a, b in splits
                    if a in ids and b in ids
                }
            )

        ranks = np.unique(
            [-model.get_score(piece) for piece in range(len(model))],
            return_inverse=True,
        )[1]
        merged_ids = np.array(list(merges.values()), np.int64)
        entries = np.append(
            ranks[merged_ids] << (_PLACE_BITS + _PIECE_BITS) | merged_ids, _NO_ENTRY
        )
        indexes = pd.Index(sorted(neighbours)), pd.Index(list(merges))
        vocabulary = cls(
            pa.array(piece_bytes, pa.binary()),
            piece_of_character,
            piece_of_byte,
            *indexes,
            entries,
        )
        if vocabulary.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), 0.0)[
            0
        ].as_py() != model.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a merge-type model that only adds a leading space"
            )
        return vocabulary

    def entries(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray | int
    ) -> np.ndarray:
        """Return the queue entry for each symbol pair; at least ``_NO_ENTRY`` if the pair cannot be merged."""
        pairs = _pair_key(left.astype(np.int64), right)
        return (
            self.merge_entries[self.merges.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            | positions << _PIECE_BITS
        )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as piece ids, using its 64-bit key to seed dropout."""
        codepoints, offsets = code_points(
            pc.if_else(
                pc.equal(pc.binary_length(texts), 0), "", pad_texts(texts, before=" ")
            )
        )
        symbols = self.piece_of_character[codepoints]

        # Merges cannot cross a character pair that occurs in no piece, so split there into independent segments.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours.get_indexer(
                _pair_key(symbols[:-1].astype(np.int64), symbols[1:])
            )
            < 0
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        starts, lengths = bounds[:-1], np.diff(bounds)
        n_segments = np.diff(np.searchsorted(starts, offsets))
        salts = combine_hashes(
            np.repeat(keys, n_segments),
            (starts - np.repeat(offsets[:-1], n_segments)).view(np.uint64),
        )
        dropout_threshold = np.uint64(min(int(dropout * 2**64), 2**64 - 1))

        for prev_width, width in pairwise((1, *_MATRIX_WIDTHS)):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._merge_side_by_side(
                symbols,
                starts[bucket],
                lengths[bucket],
                width,
                salts[bucket],
                dropout_threshold,
            )
        for i in np.flatnonzero(lengths > _MATRIX_WIDTHS[-1]):
            self._merge_by_heap(
                symbols[starts[i] : bounds[i + 1]], salts[i : i + 1], dropout_threshold
            )
        return self._with_byte_fallback(symbols, codepoints, offsets, texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        pieces = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(pieces, 0), pc.less(pieces, len(self.piece_bytes))
        )
        data, piece_offsets = utf8_bytes(
            self.piece_bytes.take(pc.if_else(in_range, pieces, None))
        )
        decoded = to_string_array(
            data,
            piece_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
            pa.binary(),
        )
        trimmed = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )
        return pc.if_else(ids.is_valid(), trimmed, None)

    def _merge_side_by_side(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        width: int,
        salts: np.ndarray,
        dropout_threshold: np.uint64,
    ) -> None:
        """Merge short segments in place, one per matrix column. Each iteration pops every column's best candidate."""
        n_segments = len(starts)
        positions = np.arange(width + 1)[:, None]
        in_segment = positions < lengths
        symbol_indices = (starts + positions)[in_segment]
        # The last row is padding. At index -1 it also acts as the sentinel before the first position.
        grid = np.full((width + 1, n_segments), _ABSORBED, np.int32)
        grid[in_segment] = symbols[symbol_indices]
        queues = np.full(grid.shape, _NO_ENTRY)
        queues[:-2] = self.entries(grid[:-2], grid[1:-1], positions[:-2])
        next_pos = np.repeat(positions.astype(np.int8) + 1, n_segments)
        prev_pos = next_pos - 2
        cells, entries = grid.ravel(), queues.ravel()

        while len(column := np.flatnonzero((best := queues.min(axis=0)) < _NO_ENTRY)):
            candidate = best[column] & ((1 << _PLACE_BITS + _PIECE_BITS) - 1)
            entries[(candidate >> _PIECE_BITS) * n_segments + column] = _NO_ENTRY
            should_merge = (
                mix64(salts[column] + candidate.view(np.uint64)) >= dropout_threshold
            )
            column = column[should_merge]
            candidate = candidate[should_merge]
            pos = candidate >> _PIECE_BITS
            piece = candidate & ((1 << _PIECE_BITS) - 1)
            left = pos * n_segments + column
            right = next_pos[left].astype(np.int64) * n_segments + column
            pos_before = prev_pos[left].astype(np.int64)
            pos_after = next_pos[right].astype(np.int64)
            before = pos_before * n_segments + column
            after = pos_after * n_segments + column
            cells[left], cells[right], entries[right] = piece, _ABSORBED, _NO_ENTRY
            next_pos[left], prev_pos[after] = pos_after, pos
            entries[left] = self.entries(piece, cells[after], pos)
            entries[before] = self.entries(
                cells[before], piece, np.maximum(pos_before, 0)
            )
        symbols[symbol_indices] = grid[in_segment]

    def _merge_by_heap(
        self, segment: np.ndarray, salt: np.ndarray, dropout_threshold: np.uint64
    ) -> None:
        """Merge one long segment in place, using a heap of candidates."""
        cells = [*segment.tolist(), _ABSORBED]
        next_pos = list(range(1, len(cells) + 1))
        prev_pos = list(range(-1, len(cells) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if (pair := _pair_key(cells[pos], cells[next_pos[pos]])) in self.merges:
                rank, piece = divmod(
                    int(self.merge_entries[self.merges.get_loc(pair)]), 1 << _PIECE_BITS
                )
                heapq.heappush(heap, (rank, pos, piece, pair))

        for pos in range(len(segment) - 1):
            push_candidate(pos)
        while heap:
            _, pos, piece, pair = heapq.heappop(heap)
            right = next_pos[pos]
            is_current = _pair_key(cells[pos], cells[right]) == pair
            if (
                is_current
                and mix64(salt + (pos << _PIECE_BITS | piece))[0] >= dropout_threshold
            ):
                cells[pos], cells[right] = piece, _ABSORBED
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(pos)
                if pos:
                    push_candidate(prev_pos[pos])
        segment[:] = cells[:-1]

    def _with_byte_fallback(
        self,
        symbols: np.ndarray,
        codepoints: np.ndarray,
        offsets: np.ndarray,
        null_mask: pa.Array,
    ) -> pa.ListArray:
        token_positions = np.flatnonzero(symbols != _ABSORBED)
        ids = symbols[token_positions]
        id_offsets = np.searchsorted(token_positions, offsets)
        unknown = np.flatnonzero(ids == _UNKNOWN)
        unknown_codepoints = codepoints[token_positions[unknown]]
        widths = np.ones(len(ids), np.int64)
        widths[unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_codepoints, side="right"
        )
        ids = np.repeat(ids, widths)
        starts = lengths_to_offsets(widths)
        fallback_bytes = np.frombuffer(
            unknown_codepoints.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(starts[unknown], widths[unknown])] = self.piece_of_byte[
            fallback_bytes
        ]
        return to_list_array(ids, starts[id_offsets], null_mask)


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    dropout: float = 0.1,
    seed: int = 0,
    verify: bool = True,
) -> DataFrame:
    """Tokenise each row's ``text`` and return ``doc_id``, ``token_ids`` and ``n_tokens``.

    Each candidate merge is skipped with probability ``dropout``; use a different ``seed`` for each epoch.
    With ``verify``, a ``round_trip`` column indicates whether the ids decode to exactly the original text.

    Texts are not normalised, and a literal U+2581 uses byte fallback so that it does not decode to a
    space. Otherwise, dropout 0 matches the SentencePiece library. Null text yields null ids and empty
    text an empty list; both have 0 tokens. Rows with the same id and text get the same tokens.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        PieceVocabulary.load(model_path)
    )

    def encode(texts: pa.Array, keys: pa.Array) -> pa.StructArray:
        ids = broadcast_vocab.value.encode(
            texts, keys.to_numpy().view(np.uint64), dropout
        )
        fields = {
            "token_ids": ids,
            "n_tokens": ids.value_lengths().fill_null(0).cast(pa.int64()),
        }
        if verify:
            fields["round_trip"] = pc.equal(
                broadcast_vocab.value.decode(ids), texts.cast(pa.binary())
            ).fill_null(True)
        return to_struct_array(**fields)

    return_schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    key = xxhash64(lit(seed).cast("long"), col("doc_id").cast("string"))
    encoded = make_text_udf(encode, return_schema)("text", key)
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_pieces(
    rows: DataFrame, model_path: str | None = None, ids: Column | str = "token_ids"
) -> DataFrame:
    """Decode each row's ids and return ``doc_id`` and ``text``, which is null for a null list.

    Null, control and out-of-range ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(
        PieceVocabulary.load(model_path)
    )

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        batch_starts = range(0, max(len(id_lists), 1), _DECODE_ROWS)
        return pa.concat_arrays(
            [
                broadcast_vocab.value.decode(id_lists[i : i + _DECODE_ROWS])
                for i in batch_starts
            ]
        )

    return rows.select(
        "doc_id", make_valid_utf8(decode(ids).cast("string")).alias("text")
    )


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack two symbols into one integer key, which is negative unless both are piece ids."""
    return left << _PIECE_BITS | right
