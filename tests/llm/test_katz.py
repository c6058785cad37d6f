"""Tests for the Katz backoff model against a pure-Python implementation of the textbook recursion."""

import math
from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest

from loanloom.llm.katz import KatzModel, score_texts, train_katz_model
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_words, row_multiset, make_documents

END, START, UNKNOWN = " end", " start", " unknown"


def ngrams(text, n):
    tokens = [START] * (n - 1) + ascii_words(text) + [END]
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def reference_katz(texts, order):
    counts_by_context = defaultdict(Counter)
    discounts = defaultdict(lambda: 1.0)
    for n in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in ngrams(text, n))
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        count_of_counts = Counter(counts.values())
        cutoff_term = 6 * count_of_counts[6] / count_of_counts[1]
        for r in filter(count_of_counts.get, range(1, 6)):
            if (
                0
                < (
                    discount := (
                        (r + 1) * count_of_counts[r + 1] / (r * count_of_counts[r])
                        - cutoff_term
                    )
                    / (1 - cutoff_term)
                )
                < 1
            ):
                discounts[n, r] = discount

    @cache
    def probability(context, word):
        word_counts = counts_by_context.get(context)
        if not word_counts:
            return probability(context[1:], word)
        total = word_counts.total() + all(
            discounts[len(context) + 1, count] == 1 for count in word_counts.values()
        )
        if word in word_counts:
            return (
                discounts[len(context) + 1, word_counts[word]]
                * word_counts[word]
                / total
            )
        backoff_mass = 1 - sum(
            probability(context, seen_word) for seen_word in word_counts
        )
        if not context:
            return backoff_mass
        return (
            backoff_mass
            / (
                1
                - sum(probability(context[1:], seen_word) for seen_word in word_counts)
            )
            * probability(context[1:], word)
        )

    return probability


def zipf_rows(seed, num_rows):
    rng = Random(seed)
    return [
        (
            doc_id,
            " ".join(
                f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(40))
            ),
        )
        for doc_id in range(num_rows)
    ]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_normalized_reference_model(cluster, tmp_path, order):
    train_rows = zipf_rows(1, 120) + EDGE_CASE_ROWS
    eval_rows = train_rows[::5] + zipf_rows(2, 30) + EDGE_CASE_ROWS
    probability = reference_katz([text for _, text in train_rows], order)
    counts = Counter(word for _, text in train_rows for (word,) in ngrams(text, 1))
    for ngram in ngrams(eval_rows[30][1], order):
        assert sum(
            probability(ngram[:-1], word) for word in [*counts, UNKNOWN]
        ) == pytest.approx(1, abs=1e-12)

    def build_expected_row(doc_id, text):
        token_counts = [counts[word] for (word,) in ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        score = sum(
            math.log10(probability(ngram[:-1], ngram[-1]))
            for ngram in ngrams(text, order)
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            round(base_score, 7),
            round(score, 7),
        )

    path = str(tmp_path / "model")
    model = train_katz_model(
        make_documents(cluster, train_rows), path, order, block_bytes=1500
    )
    assert model == KatzModel.load(cluster, path) and model.shards > 3
    assert (model.train_tokens, model.vocabulary_size) == (counts.total(), len(counts))
    assert all(min(factors) < 1 for factors in model.discounts)
    result_rows = score_texts(
        make_documents(cluster, eval_rows), model, block_bytes=900
    ).collect()
    actual = Counter(
        (*row[:3], round(row.base_score, 7), round(row.score, 7)) for row in result_rows
    )
    assert actual == Counter(build_expected_row(*row) for row in eval_rows)


def test_single_word_corpus_reserves_probability_mass_for_unseen_words(spark):
    docs_df = make_documents(spark, [(1, "la " * 400_000), (2, "la di")])
    rows_by_id = {
        row.doc_id: row
        for row in score_texts(
            docs_df, train_katz_model(docs_df.filter("doc_id = 1"))
        ).collect()
    }
    assert (rows_by_id[1].n_tokens, rows_by_id[1].n_known, rows_by_id[2].n_known) == (
        400_001,
        400_001,
        2,
    )
    assert rows_by_id[1].perplexity < 1.001 < rows_by_id[2].perplexity < math.inf


def test_handles_empty_input(spark):
    model = train_katz_model(make_documents(spark, []))
    scored_df = score_texts(make_documents(spark, [(1, "a b")]), model)
    assert row_multiset(scored_df, "n_tokens", "n_known", "base_score", "score") == {
        (3, 0, 0.0, 0.0): 1
    }
    assert score_texts(make_documents(spark, []), model).collect() == []
