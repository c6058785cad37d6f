"""Host-level quality filtering using only built-in Spark functions.

Low-quality content clusters by site, and even the pages of such a site that pass the rules are poor,
so rule failures are aggregated per host. Rates for small hosts are noisy and are shrunk towards a beta
prior fitted on all hosts. Rejecting a host rejects all of its documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
    xxhash64,
)

from loanloom.llm.corpus import wrap_rows, document_key, let
from loanloom.operators.joins import lookup
from loanloom.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_WHITE_SPACE = r"[\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_HOST_IN_ADDRESS = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*?)\.?\s*(?:[/?#:]|$)"


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds and the maximum failure rate per host.

    A document under ``min_words`` or over ``max_repeat_percent`` is dropped regardless of its host. All
    rules count towards the host's failure rate. ``prior_strength`` bounds the prior's weight in documents,
    so that a single failure cannot reject a host but enough failures always do.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5
    prior_strength: tuple[float, float] = (5.0, 200.0)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Compute quality metrics for each ``text``, evaluate its host, and flag whether the document is kept.

    Returns for each row ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    and ``n_repeat_words``, then ``base_failed`` (too short or too repetitive), ``kept``, ``failed_rules``,
    ``host``, ``host_failure_rate`` (smoothed) and ``host_rejected``.

    ``host_column`` holds a URL or hostname. Documents without one are unrelated to each other, so they
    are never rejected at host level. Null or empty text has all counts 0 and fails. Duplicate rows are
    counted separately. The metrics are materialized eagerly.
    """
    return _apply_quality_rules(docs, rules, host_column).drop("key")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` keeps, with all their columns."""
    rejected = (
        _apply_quality_rules(docs, rules, host_column)
        .filter(~col("kept"))
        .select("key", "host")
    )
    row = col("row")
    join_condition = [
        document_key(row["doc_id"], row["text"]) == col("key"),
        extract_host(row[host_column]).eqNullSafe(col("host")),
    ]
    return wrap_rows(docs).join(rejected, join_condition, "left_anti").select("row.*")


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without ``www.``; null if there is none."""
    return nullif(regexp_extract(lower(url), _HOST_IN_ADDRESS, 1), lit(""))


def evaluate_hosts(
    outcomes: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed`` by ``host`` into ``n_docs``, ``n_failed``, a smoothed failure rate and a rejection flag."""
    host_counts = (
        outcomes.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), count_if("failed").alias("n_failed"))
    )
    mean, strength = _fit_beta_prior(host_counts, *rules.prior_strength)
    rate = (col("n_failed") + mean * strength) / (col("n_docs") + strength)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def _fit_beta_prior(
    host_counts: DataFrame, min_strength: float, max_strength: float
) -> tuple[float, float]:
    """Fit a beta-binomial to host failure rates by the method of moments; return its mean and strength (alpha + beta).

    Hosts are weighted equally so that the largest one cannot dominate the prior.
    """
    rate = col("n_failed") / col("n_docs")
    mean, variance, mean_inverse_size = host_counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_docs"))
    ).first()
    if not variance or mean_inverse_size == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, host_column: str
) -> DataFrame:
    metrics = materialize(
        docs.select(
            "doc_id",
            document_key().alias("key"),
            extract_host(col(host_column)).alias("host"),
            inline(
                array(_text_metrics(coalesce("text", lit("")), rules.repeat_window))
            ),
        )
    )
    violations = _rule_violations(rules)
    base_failed = violations["too_short"] | violations["repetitive"]
    failed_rules = array_compact(
        array(*[when(is_violated, name) for name, is_violated in violations.items()])
    )
    host_results = materialize(
        evaluate_hosts(metrics.withColumn("failed", size(failed_rules) > 0), rules)
    )
    host_rejected = coalesce("host_rejected", lit(False))
    return lookup(metrics, host_results, ["host"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~host_rejected).alias("kept"),
        failed_rules.alias("failed_rules"),
        "host",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        "key",
    )


def _rule_violations(rules: QualityRules) -> dict[str, Column]:
    n_words = col("n_words")
    min_mean_length, max_mean_length = rules.mean_word_length
    return {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words,
        "symbols": col("n_symbols") > rules.max_symbols_per_word * n_words,
        "duplicate_lines": col("n_dup_lines")
        > rules.max_duplicate_line_share * col("n_lines"),
        "word_length": ~col("word_chars").between(
            min_mean_length * n_words, max_mean_length * n_words
        ),
    }


def _text_metrics(text: Column, ngram_size: int) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > ngram_size, _count_repeated_words(words, ngram_size)
            ).otherwise(0),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in metrics.items()]
        )

    all_words = array_remove(split(text, _WHITE_SPACE), "")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    A cheap check on the n-gram hashes rules out most texts. Only the rest need their n-grams sorted.
    """
    starts = sequence(lit(1), size(words) - (ngram_size - 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, ngram_size))
    )
    ngrams = transform(
        starts,
        lambda start: struct(
            array_join(F.slice(words, start, ngram_size), " ").alias("text"),
            start.alias("start"),
        ),
    )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == get(sorted_ngrams, i - 1)["text"]) | (
                ngram["text"] == get(sorted_ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = transform(
            repeat_starts,
            lambda start, i: least(start - get(repeat_starts, i - 1), lit(ngram_size)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    has_repeats = size(array_distinct(hashes)) <= size(words) - ngram_size
    return when(
        has_repeats,
        let(let(sort_array(ngrams), find_repeat_starts), count_covered_words),
    ).otherwise(0)
