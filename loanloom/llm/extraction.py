"""Main-text extraction using a recurrent block classifier.

A bidirectional LSTM encodes each block's tag-path and hashed-word features and classifies it as content
or boilerplate using the whole page as context. Training is weakly supervised: labels come from markup
that identifies the article, and that markup is randomly masked so the model generalizes to plain layouts.
"""

from collections.abc import Iterator, Sequence
from itertools import compress, pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.llm.arrays import (
    Words,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    segment_ids,
    make_text_udf,
)
from loanloom.llm.bilstm import BiLstm
from loanloom.llm.corpus import bounded_sample
from loanloom.llm.html_blocks import (
    PATH_BITS,
    CONTENT_MASK,
    BOILERPLATE_MASK,
    LANDMARKS,
    PATH_WIDTH,
    Block,
    parse_blocks,
)
from loanloom.llm.page_layouts import generate_page

_WORD_BUCKETS = 32
_WORD_COLUMNS = slice(PATH_WIDTH, PATH_WIDTH + _WORD_BUCKETS)
_LENGTH, _LINK_SHARE, _ENDS_SENTENCE, _INPUTS = range(
    _WORD_COLUMNS.stop, _WORD_COLUMNS.stop + 4
)
_PAGE_MAXIMA = 3
_EMBEDDING, _HIDDEN = 32, 16
_PAGES_PER_STEP = 32
_LEARNING_RATE = 0.02

Example = tuple[np.ndarray, np.ndarray]


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Extract the main text from each page's ``html``.

    Returns ``page_id``, ``url``, ``text``, ``n_blocks`` and ``n_kept_blocks``. Content blocks are joined
    with newlines. Null, empty and malformed pages yield any recoverable text, or an empty string.
    Pages are parsed in full regardless of length or nesting depth. No shuffle is required.
    """
    broadcast_labeller = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract_batch(htmls: pa.Array) -> pa.StructArray:
        page_blocks = [parse_blocks(html) for html in htmls.to_pylist()]
        offsets = lengths_to_offsets([len(blocks) for blocks in page_blocks])
        features = block_vectors([block for blocks in page_blocks for block in blocks])
        is_content = (
            broadcast_labeller.value.predict(
                with_page_maxima(features, offsets), offsets
            )
            >= 0.5
        ).tolist()
        content_blocks = [
            list(compress(blocks, is_content[start:end]))
            for blocks, (start, end) in zip(page_blocks, pairwise(offsets))
        ]
        return to_struct_array(
            text=pa.array(
                [
                    "\n".join(block.text for block in blocks)
                    for blocks in content_blocks
                ],
                pa.string(),
            ),
            n_blocks=np.diff(offsets),
            n_kept_blocks=pa.array(map(len, content_blocks), pa.int64()),
        )

    extracted = make_text_udf(
        extract_batch, "text string, n_blocks long, n_kept_blocks long", 1 << 21
    )("html")
    return pages.select("page_id", "url", extracted.alias("found")).select(
        "page_id", "url", "found.*"
    )


def train_block_labeller(
    pages: DataFrame,
    max_pages: int = 256,
    max_blocks: int = 64,
    generated_pages: int = 512,
    steps: int = 800,
    seed: int = 0,
) -> BiLstm:
    """Train the block labeller on synthetic layouts and the ``html`` of up to ``max_pages`` sampled pages.

    Pages longer than ``max_blocks`` are truncated to their first and last blocks. Sampled pages whose
    markup does not identify the article are skipped. If none remain, or the input is empty, training
    uses only the synthetic pages.
    """

    def build_examples(htmls: pa.Array) -> pa.StructArray:
        batch_examples = [
            _build_example(html, max_blocks) for html in htmls.to_pylist()
        ]
        offsets = lengths_to_offsets([len(labels) for _, labels in batch_examples])
        features, labels = (
            np.concatenate(arrays)
            for arrays in zip(_build_example(None, 0), *batch_examples)
        )
        return to_struct_array(
            vectors=to_list_array(features.ravel(), offsets * _INPUTS),
            labels=to_list_array(labels, offsets),
        )

    sample = bounded_sample(
        pages.select("page_id", "url", "html"), max_pages, "page_id", "url"
    )
    example_col = make_text_udf(
        build_examples, "vectors array<float>, labels array<boolean>"
    )("html")
    examples = [
        (
            row["vectors"].values.to_numpy().reshape(-1, _INPUTS),
            row["labels"].values.to_numpy(zero_copy_only=False),
        )
        for row in sample.select(example_col).toArrow().column(0)
    ]
    layout_rng = Random(seed)
    rng = np.random.default_rng(seed)
    examples += [
        _build_example(generate_page(layout_rng), max_blocks)
        for _ in range(generated_pages)
    ]
    batches = _iter_training_batches(
        [example for example in examples if len(example[1])], rng
    )
    initial_model = BiLstm.initial(_INPUTS + _PAGE_MAXIMA, _EMBEDDING, _HIDDEN, rng)
    return initial_model.fitted(batches, np.linspace(_LEARNING_RATE, 0, steps))


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """Build per-block features: tag path, hashed word frequencies, length, link density and sentence-end flag."""
    paths = np.array([block.path for block in blocks], np.int64)
    words = Words.split(pa.array([block.text for block in blocks], pa.string()))
    word_counts = np.diff(words.offsets)
    flat_indices = segment_ids(words.offsets) * np.int64(_WORD_BUCKETS) + (
        words.hashes() % _WORD_BUCKETS
    ).astype(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    features = np.empty((len(blocks), _INPUTS), np.float32)
    features[:, :PATH_WIDTH] = paths[:, None] >> np.arange(PATH_WIDTH) & 1
    features[:, _WORD_COLUMNS] = (bucket_counts + 1) / (
        word_counts[:, None] + _WORD_BUCKETS
    )
    features[:, _LENGTH] = _scaled_length(word_counts)
    features[:, _LINK_SHARE] = [block.link_share for block in blocks]
    features[:, _ENDS_SENTENCE] = [block.text[-1] in ".!?…。" for block in blocks]
    return features


def with_page_maxima(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append page-level features to each block: content and boilerplate landmark flags, and maximum prose length."""
    content, boilerplate = np.split(
        features[:, : len(LANDMARKS)], [CONTENT_MASK.bit_length()], axis=1
    )
    is_prose = ~boilerplate.any(axis=1) & (features[:, _LINK_SHARE] < 0.5)
    prose_length = np.where(is_prose, features[:, _LENGTH], _scaled_length(1))
    block_stats = np.column_stack(
        [content.any(axis=1), boilerplate.any(axis=1), prose_length]
    )
    page_sizes = np.diff(offsets)
    maxima = np.maximum.reduceat(block_stats, offsets[:-1][page_sizes > 0])
    return np.hstack(
        [features, np.repeat(maxima, page_sizes[page_sizes > 0], axis=0)],
        dtype=np.float32,
    )


def markup_labels(blocks: Sequence[Block]) -> np.ndarray:
    """Return a mask of blocks marked up as the article, falling back to main content. May be all false."""
    paths = np.array([block.path for block in blocks], np.int64)
    is_headline = (paths & BOILERPLATE_MASK == PATH_BITS["header"]) & (
        paths & PATH_BITS["h1"] > 0
    )
    is_candidate = (paths & BOILERPLATE_MASK == 0) | is_headline
    in_article = is_candidate & (paths & PATH_BITS["article"] > 0)
    return (
        in_article
        if in_article.any()
        else is_candidate & (paths & PATH_BITS["main"] > 0)
    )


def _build_example(html: str | None, max_blocks: int) -> Example:
    blocks = parse_blocks(html)
    labels = markup_labels(blocks)
    indices = np.arange(len(blocks))
    keep_mask = labels.any() & (
        (indices < max_blocks // 2) | (indices >= len(blocks) - max_blocks // 2)
    )
    return block_vectors(list(compress(blocks, keep_mask))), labels[keep_mask]


def _iter_training_batches(
    examples: list[Example], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, ...]]:
    while examples:
        batch_indices = rng.integers(len(examples), size=_PAGES_PER_STEP)
        features, labels = zip(
            *[_augment_example(*examples[index], rng) for index in batch_indices]
        )
        offsets = lengths_to_offsets([len(page_labels) for page_labels in labels])
        yield with_page_maxima(
            np.concatenate(features), offsets
        ), offsets, np.concatenate(labels)


def _augment_example(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Example:
    """Simulate other sites by randomly dropping or shortening blocks, masking landmarks and permuting class hashes."""

    def bernoulli(probability: float) -> bool:
        return rng.random() < probability

    n_masked = rng.choice(
        [0, CONTENT_MASK.bit_length(), len(LANDMARKS)], p=[0.5, 0.1, 0.4]
    )
    article_keep_rate = rng.choice([0, 0.3, 1, 1])
    boilerplate_keep_rate = rng.choice([0, 0.3, 1, 1, 1])
    keep_mask = rng.random(len(labels)) < np.where(
        labels, article_keep_rate, boilerplate_keep_rate
    )
    keep_mask[
        np.argmax(labels * (1 + rng.random(len(labels)) + (features[:, _LENGTH] > 0)))
    ] = True
    if n_masked == len(LANDMARKS) and bernoulli(0.9):
        # Pages without landmarks rarely have prose outside the article.
        keep_mask &= (
            labels
            | (features[:, _LINK_SHARE] > 0.5)
            | (features[:, _LENGTH] < _scaled_length(8))
        )
    features = features[keep_mask]
    if not boilerplate_keep_rate and bernoulli(0.4):
        features[:, _LENGTH] = _scaled_length(rng.integers(1, 9, len(features)))
        features[:, _ENDS_SENTENCE] *= bernoulli(0.5)
    features[features[:, :n_masked].any(axis=1), list(PATH_BITS).index("div")] = (
        bernoulli(0.7)
    )
    features[:, :n_masked] = 0
    if bernoulli(0.5):
        class_features = features[:, len(PATH_BITS) : PATH_WIDTH]
        class_features[:] = rng.permutation(class_features, axis=1) * bernoulli(0.5)
    return features, labels[keep_mask]


def _scaled_length(word_counts: np.ndarray | int) -> np.ndarray:
    return np.log(np.clip(word_counts, 3, 60) / 10)
