"""Tests for quality metrics (against a pure-Python reference) and host-level filtering. All hostnames are fictional."""

import re
import statistics
from collections import Counter
from random import Random

import pytest

from loanloom.llm.quality import (
    QualityRules,
    evaluate_hosts,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, make_documents, random_text


def reference_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_python_reference(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "a ", "A ", "b\n", "#é\t", "\r\n", "  "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(150))))
        for doc_id in range(150)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "x " * 8),
        (201, "x " * 9),
        (202, random_text(rng, 100_000, 6)),
    ]
    # Boundary cases: exactly at the 30% repetition threshold, and just above it.
    rows += [
        (203, f"{'x ' * 30}{random_text(rng, 70)}"),
        (204, f"{'x ' * 31}{random_text(rng, 70)}"),
    ]
    result_df = evaluate_quality(make_documents(spark, rows, "source"))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert row_multiset(result_df, *columns) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert result_df.filter("kept = base_failed").isEmpty()


def test_rejects_entire_low_quality_host_but_not_host_with_few_pages(cluster):
    rng = Random(2)
    page_counts = {f"site{i}.example": (20, 1 + i % 4) for i in range(12)}
    page_counts |= {
        "junk.example": (2, 20),
        "HTTPS://www.Junk.example:80/a?b": (2, 20),
        "tiny.example": (1, 2),
        None: (2, 30),
    }
    rows = [
        (text, source)
        for source, (n_passing, n_failing) in page_counts.items()
        for text in [random_text(rng, 30) for _ in range(n_passing)]
        + ["too short"] * n_failing
    ]
    docs_df = make_documents(
        cluster, [(i % 7 or None, *row) for i, row in enumerate(rows)], "source"
    )
    assert row_multiset(
        evaluate_quality(docs_df).filter("host_rejected"), "host", "kept"
    ) == {("junk.example", False): 44}
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected_df = docs_df.filter(
        "text != 'too short' AND (source IS NULL OR source NOT ILIKE '%junk%')"
    )
    assert row_multiset(filtered_df, *docs_df.columns) == row_multiset(
        expected_df, *docs_df.columns
    )


def test_failure_rates_shrink_towards_method_of_moments_prior(spark):
    failures = {"a": 2, "b": 5, "c": 9, "d": 16}
    rows = [
        (host, i < n_failed) for host, n_failed in failures.items() for i in range(40)
    ]
    hosts_df = evaluate_hosts(
        spark.createDataFrame(rows, "host string, failed boolean"), QualityRules()
    )
    mean = 0.2
    variance = statistics.variance(n_failed / 40 for n_failed in failures.values())
    prior_strength = 39 / (40 * variance / (mean * (1 - mean)) - 1) - 1
    assert {
        row.host: row.host_failure_rate for row in hosts_df.collect()
    } == pytest.approx(
        {
            host: (n_failed + mean * prior_strength) / (40 + prior_strength)
            for host, n_failed in failures.items()
        }
    )


def test_handles_empty_input(spark):
    assert filter_by_quality(make_documents(spark, [], "source")).collect() == []
