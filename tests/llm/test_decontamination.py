"""Tests for benchmark decontamination against a pure Python sliding-window reference."""

import re
from collections import Counter
from random import Random

import pytest

from loanloom.llm.decontamination import (
    SearchSettings,
    decontaminate,
    find_contamination,
)
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, make_documents, random_text


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_contamination(text, items, window):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(window, len(item_words))
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    clean_words = tuple(
        word for position, word in enumerate(words) if position not in matched_positions
    )
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        clean_words,
    )


@pytest.mark.parametrize(
    "settings",
    [SearchSettings(4), SearchSettings(4, shard_bytes=900, benchmark_block_bytes=150)],
)
def test_find_contamination_matches_sliding_window_reference(spark, settings):
    rng = Random(1)

    def generate_text(word_limit):
        return "".join(
            rng.choice("abcAé") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(rng.randrange(word_limit))
        )

    items = [(item_id, f"b é c {generate_text(8)}") for item_id in range(7, 20)]
    items += [
        (9, "c c c"),
        (9, "c c c"),
        (None, "é é"),
        (3, None),
        (4, "?!"),
        (5, "SAME row"),
        (6, "absent"),
    ]
    rows = [(doc_id, generate_text(60)) for doc_id in range(80)] + EDGE_CASE_ROWS
    results = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), settings
    ).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            tokenize(row.clean_text),
        )
        for row in results
    ) == Counter(
        (doc_id, *reference_contamination(text, items, 4)) for doc_id, text in rows
    )
    for row in results:
        assert all(
            span.first_word + span.n_words < next_span.first_word
            for span, next_span in zip(row.spans, row.spans[1:])
        )


def test_removes_contaminated_spans_and_preserves_clean_documents(spark):
    long_text = random_text(Random(2), 300_000)
    rows = [
        (1, "Größe: One two three four five. Fin"),
        (2, "one two three four!"),
        (3, "red green one two three blue"),
        (4, f"{long_text} two three four"),
        (5, "ends with one two"),
        (6, "three begins"),
    ]
    docs = make_documents(spark, rows + EDGE_CASE_ROWS).selectExpr(
        "*", "-1L AS n_chars"
    )
    benchmark = make_benchmark(
        spark, [(1, "one two three four five"), (2, "red green blue")]
    )
    clean_docs = decontaminate(docs, benchmark, SearchSettings(window=3))
    assert clean_docs.columns == docs.columns
    expected_modified = [
        (1, "Größe: . Fin", 12),
        (4, f"{long_text} ", len(long_text) + 1),
    ]
    assert row_multiset(clean_docs, "doc_id", "text", "n_chars") == Counter(
        expected_modified + [(*row, -1) for row in rows[4:] + EDGE_CASE_ROWS]
    )


def test_empty_tables(spark):
    results = find_contamination(
        make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    )
    assert row_multiset(results, "n_words", "n_hit") == {(2, 0): 1}
    assert (
        decontaminate(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
