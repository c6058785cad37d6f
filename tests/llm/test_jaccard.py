"""Tests for the Jaccard similarity join against a brute-force, all-pairs Python reference."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from loanloom.llm.arrays import lengths_to_offsets
from loanloom.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from loanloom.llm.signature_tree import SignatureTree, similar_pairs, token_bitmaps
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_words,
    row_multiset,
    make_documents,
    random_text,
)


def shingles(text, width):
    words = ascii_words(text)
    return frozenset(
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    ) - {()}


def is_near_duplicate(a, b, threshold):
    return bool(a) and len(a & b) >= threshold * len(a | b)


def mutated_rows(seed):
    """Generate rows by mutating earlier texts, producing similarity stars, chains and pairs just below the threshold."""
    rng = Random(seed)
    footer = random_text(rng, 12)
    texts = [
        f"{random_text(rng, rng.randrange(1, 70))} {footer * (i % 2)}"
        for i in range(12)
    ]
    for _ in range(220):
        words = rng.choice(texts[-40:]).split()
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = (
            random_text(rng, rng.randrange(3)).upper().split()
        )
        texts.append(" ".join(words))
    texts += ["one", "ONE ", "one two", "two one", "x " * 50, "x " * 7]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_dual_traversal_finds_each_pair_once(threshold):
    rng = Random(1)
    sets = [
        set(rng.sample(range(base, base + 14), rng.randint(8, 14)))
        for base in rng.choices(range(150), k=300)
    ]
    sizes = np.array(list(map(len, sets)))
    bitmaps = token_bitmaps(
        np.array([token for token_set in sets for token in token_set]),
        lengths_to_offsets(sizes),
    )
    left, right = (
        SignatureTree.build(indices, bitmaps, sizes)
        for indices in np.split(np.arange(300), [111])
    )
    tree_pairs = [(left, left), (left, right), (right, right)]
    actual = [
        (*sorted(pair), n)
        for a, b in tree_pairs
        for batch in similar_pairs(a, b, threshold)
        for *pair, n in batch.T
    ]
    pairs = combinations(range(300), 2)
    assert sorted(actual) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in pairs
        if is_near_duplicate(sets[a], sets[b], threshold)
    ]


@pytest.mark.parametrize(
    ("session", "similarity"),
    [
        ("spark", SimilaritySettings()),
        ("cluster", SimilaritySettings(4, 0.85, block_bytes=9000, slice_shingles=1500)),
    ],
)
def test_connected_components_match_brute_force(request, session, similarity):
    rows = mutated_rows(similarity.shingle_words) + EDGE_CASE_ROWS
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if is_near_duplicate(shingle_sets[a], shingle_sets[b], similarity.ratio):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    result_df = jaccard_components(
        make_documents(request.getfixturevalue(session), rows), similarity
    )
    assert row_multiset(result_df, *result_df.columns) == Counter(
        zip((doc_id for doc_id, _ in rows), map(len, shingle_sets), component_ids)
    )


def test_join_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = mutated_rows(7)
    similarity = SimilaritySettings(2, 0.7, slice_shingles=3000)
    representative_ids = {shingles(text, 2): doc_id for doc_id, text in reversed(rows)}
    pairs_df, membership_df = jaccard_join(make_documents(spark, rows), similarity)
    assert row_multiset(pairs_df, *pairs_df.columns) == Counter(
        (
            *sorted((representative_ids[a], representative_ids[b])),
            len(a & b),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(representative_ids, 2)
        if is_near_duplicate(a, b, similarity.ratio)
    )
    assert row_multiset(membership_df, "doc_id", "representative_id") == Counter(
        (doc_id, representative_ids[shingles(text, 2)] if text.strip() else doc_id)
        for doc_id, text in rows
    )


def test_templated_pages_match_only_with_few_unique_words(spark):
    rng = Random(4)
    template = random_text(rng, 100, 10**9)
    unique_word_counts = [i % 30 for i in range(600)]
    docs_df = make_documents(
        spark,
        enumerate(
            f"{template} {random_text(rng, count, 10**9)}"
            for count in unique_word_counts
        ),
    )
    # A page with 25 unique words matches only the bare template, exactly at the threshold (100 / 125).
    result_df = jaccard_components(
        docs_df, SimilaritySettings(1, 0.8, slice_shingles=10_000)
    )
    expected = [
        (doc_id, 0 if count <= 25 else doc_id)
        for doc_id, count in enumerate(unique_word_counts)
    ]
    assert row_multiset(result_df, "doc_id", "component_id") == Counter(expected)


def test_deduplication_keeps_one_row_per_component(spark):
    rng = Random(3)
    long_text = random_text(rng, 150_000)
    duplicate_rows = [
        (2, f"{long_text} more"),
        (5, "a b c d e f g h i"),
        (9004, "the same row twice"),
    ]
    # Rows 4 and 5 share exactly 4 of 5 shingles; row 3 has only its first half in common with row 1.
    expected_rows = [
        (1, long_text),
        (3, f"{long_text} {random_text(rng, 150_000)}"),
        (4, "a b c d e f g h"),
        *set(EDGE_CASE_ROWS),
    ]
    docs_df = make_documents(spark, duplicate_rows + expected_rows)
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert row_multiset(result_df, "doc_id", "text") == Counter(expected_rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    result_df = jaccard_components(make_documents(spark, rows))
    assert row_multiset(result_df, *result_df.columns) == Counter(
        (doc_id, 0, doc_id) for doc_id, _ in rows
    )
