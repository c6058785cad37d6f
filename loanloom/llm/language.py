"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training sums n-gram counts per language in one pass. Feature hashing makes the size of the log-probability
matrix independent of the corpus size, so it can be broadcast and prediction needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanloom.llm.arrays import (
    to_struct_array,
    chunk_slices,
    code_points,
    segment_ids,
    pad_texts,
    segment_sums,
    run_offsets,
    make_text_udf,
)

UNDETERMINED = "und"
# Size limit for the broadcast matrix. Allows 256 languages at the default number of buckets.
MAX_MATRIX_CELLS = 1 << 25

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 18
_LANGUAGES_PER_BATCH = 16


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-grams of 1 to ``longest`` characters, hashed into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's row index and bucket, after lowercasing and collapsing non-letter runs to a space."""
        points, offsets = code_points(pc.utf8_lower(pad_texts(texts, " ", " ")))
        unique_points = np.flatnonzero(np.bincount(points))
        characters = pa.array([chr(point) for point in unique_points], pa.string())
        char_map = np.full(points.max(initial=0) + 1, _SPACE, np.uint32)
        letters = unique_points[
            pc.match_substring_regex(characters, r"[\pL\pM]").to_numpy(
                zero_copy_only=False
            )
        ]
        char_map[letters] = letters
        points = char_map[points]
        keep_mask = (points != _SPACE) | (np.roll(points, 1) != _SPACE)
        keep_mask[offsets[:-1]] = True
        points = points[keep_mask]
        row_ids = segment_ids(offsets)[keep_mask]

        rows = []
        buckets = []
        hashes = np.zeros(len(points) + 1, np.uint32)
        for length in range(1, self.longest + 1):
            ngram_ends = slice(length - 1, None)
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ points[ngram_ends]
            ) * _HASH_MULTIPLIER
            is_valid = (
                row_ids[: len(hashes)] == row_ids[ngram_ends]
                if length > 1
                else points != _SPACE
            )
            rows.append(row_ids[ngram_ends][is_valid])
            buckets.append(hashes[is_valid] >> (32 - self.bits))
        return np.concatenate(rows), np.concatenate(buckets)

    def sparse_counts(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text-by-bucket count matrix in CSR format: row offsets, buckets and counts."""
        rows, buckets = self.of(texts)
        index_dtype = np.uint32 if len(texts) << self.bits < 1 << 32 else np.uint64
        flat_indices = np.sort(rows.astype(index_dtype) << self.bits | buckets)
        runs = run_offsets(flat_indices)
        nonzero_indices = flat_indices[runs[:-1]].astype(np.int64)
        offsets = np.searchsorted(
            nonzero_indices, np.arange(len(texts) + 1) << self.bits
        )
        return offsets, nonzero_indices & ((1 << self.bits) - 1), np.diff(runs)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_likelihoods`` has a row per bucket and a column for each of the sorted ``languages``."""

    features: NgramFeatures
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        offsets, buckets, counts = self.features.sparse_counts(texts)
        log_joint = np.tile(self.log_priors, (len(texts), 1))
        for start in range(0, len(self.languages), _LANGUAGES_PER_BATCH):
            cols = slice(start, start + _LANGUAGES_PER_BATCH)
            log_joint[:, cols] += segment_sums(
                self.log_likelihoods[buckets, cols] * counts[:, None],
                offsets,
                np.float64,
            )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        return to_struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(log_joint.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, posterior, 0.0),
        )


def train_language_model(
    docs: DataFrame, features: NgramFeatures = NgramFeatures(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit the model on rows with non-null ``text`` and ``lang``. Duplicate rows are each counted."""
    n_buckets = 1 << features.bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An extra bucket at the end holds the document count.
        totals: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(n_buckets + 1, np.int64)
        )
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                totals[language][n_buckets] += len(texts)
                _check_matrix_size(len(totals), n_buckets)
                for chunk in chunk_slices(texts, _CHUNK_BYTES):
                    totals[language] += np.bincount(
                        features.of(texts[chunk])[1], minlength=n_buckets + 1
                    )
        for language, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "count": counts[seen],
                }
            )

    labelled = docs.select("text", col("lang").cast("string")).dropna()
    _check_matrix_size(docs.select("lang").dropna().distinct().count(), n_buckets)
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, bucket long, count long"
    )
    bucket_counts = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(bucket_counts["lang"].unique().to_pylist())
    counts = np.zeros((n_buckets + 1, len(languages)), np.float32)
    language_indices = pc.index_in(
        bucket_counts["lang"], pa.array(languages, bucket_counts["lang"].type)
    ).to_numpy()
    counts[bucket_counts["bucket"].to_numpy(), language_indices] = bucket_counts[
        "count"
    ].to_numpy()

    ngram_counts = counts[:n_buckets]
    doc_counts = counts[n_buckets].astype(np.float64)
    seen = ngram_counts.any(axis=1)
    # Ignore n-grams unseen in every language; smoothing alone would favour the language with the least data.
    log_likelihoods = np.zeros_like(ngram_counts)
    log_likelihoods[seen] = np.log(
        (ngram_counts[seen] + smoothing)
        / (ngram_counts[seen] + smoothing).sum(axis=0, dtype=float)
    )
    return LanguageModel(
        features,
        tuple(languages),
        np.log(doc_counts / doc_counts.sum()),
        log_likelihoods,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each ``text``, returning ``doc_id``, ``lang_pred`` and its posterior ``score``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model was
    trained on no labelled rows. Ties resolve to the language that sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict = make_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        _CHUNK_BYTES,
    )
    return docs.select("doc_id", predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def _check_matrix_size(n_languages: int, n_buckets: int) -> None:
    if n_languages * n_buckets > MAX_MATRIX_CELLS:
        raise ValueError(
            f"{n_languages} languages by {n_buckets} buckets are too many to broadcast; use fewer bits"
        )
