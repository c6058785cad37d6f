"""Licence detection by canonical digest lookup, using only built-in Spark functions.

Copies of a licence differ in insignificant ways: case, punctuation, line wrapping, comment markers,
the copyright holder, British or American spelling. After normalisation, equivalent texts have the
same digest, so the scan is a broadcast hash join with a small table. The corpus is never shuffled.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from loanloom.llm.corpus import let
from loanloom.llm.known_licenses import known_license_texts

# Size limit for the broadcast catalogue. There are fewer than a thousand published licences.
MAX_CATALOGUE_ROWS = 100_000

# Spelling variants mapped to their canonical form, with spaces and hyphens removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©(]*+"
_YEAR = r"(?:\d{4}|[<\[{](?:year|yyyy))"
_COPYRIGHT_LINE = (
    rf"{_LINE_START}(?:copyright[ \t:]*+(?:\(c\)|©|{_YEAR})|(?:\(c\)|©)[ \t]*+(?:copyright|{_YEAR}))"
    r".{0,120}+$(?:\n[^\p{L}\p{N}]*+all rights reserved)?"
)
_LIST_MARK = rf"{_LINE_START}\(?(?:\d\d?|[a-z]|[ivx]{{2,4}})[.)](?=[ \t])"


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` for every entry in ``known_licenses``."""
    return _literal_table(spark, known_license_texts(), "license_id", "text")


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``license_id`` and ``text`` from a folder with one file per licence, named by its identifier."""
    license_id = regexp_replace(col("_metadata.file_name"), r"\.(txt|md)$", "")
    return spark.read.text(folder, wholetext=True).select(
        license_id.alias("license_id"), col("value").alias("text")
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Look up each ``text``, as a whole and line by line, in a catalogue of ``license_id`` and ``text``.

    Returns for each row ``doc_id`` and

    * ``digest``: SHA-256 of the canonical text, or null if that is empty (e.g. for null or empty input);
    * ``license_id``: the licence matching the entire text, or null;
    * ``stated_licenses``: that licence plus any matched by a single line, sorted.

    Matching is deliberately exact: one changed or added word changes the digest, so modified licences do not match.
    Catalogue rows are deduplicated by digest, keeping the lowest identifier; rows with a null are ignored.
    """
    spark = docs.sparkSession
    entries = _digest_entries(
        built_in_catalogue(spark) if catalogue is None else catalogue
    )
    lookup_rows = [(entry.digest, entry.license_id) for entry in entries]
    lookup_table = _literal_table(spark, lookup_rows, "digest", "license_id")
    # Spelling normalisation at most halves a line's length, so longer lines cannot match a notice.
    max_notice_bytes = 2 * max(
        [entry.length for entry in entries if entry.is_notice], default=0
    )
    notices = {entry.digest: entry.license_id for entry in entries if entry.is_notice}
    license_by_notice = from_json(lit(json.dumps(notices)), "map<string, string>")

    def compute_digests(lines: Column) -> Column:
        candidates = F.filter(
            split(lines, "\n"),
            lambda line: octet_length(line).between(1, max_notice_bytes),
        )
        matches = F.filter(
            transform(candidates, lambda line: _digest(line)),
            lambda digest: digest.isin(list(notices)),
        )
        return struct(
            _digest(lines).alias("digest"), array_distinct(matches).alias("notices")
        )

    canonical = _canonical_lines(coalesce("text", lit("")))
    doc_digests = docs.select("doc_id", inline(array(let(canonical, compute_digests))))
    license_ids = array_append(
        transform("notices", lambda digest: license_by_notice[digest]),
        col("license_id"),
    )
    return doc_digests.join(broadcast(lookup_table), "digest", "left").select(
        "doc_id",
        "digest",
        "license_id",
        sort_array(array_distinct(array_compact(license_ids))).alias("stated_licenses"),
    )


def _canonical_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list markers, and keep only letters, digits and newlines."""
    body = regexp_replace(lower(text), f"{_COPYRIGHT_LINE}|{_LIST_MARK}", "")
    return regexp_replace(replace(body, lit("&"), lit("and")), r"[^\p{L}\p{N}\n]+", "")


def _digest(lines: Column) -> Column:
    canonical = replace(lines, lit("\n"))
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        canonical = replace(canonical, lit(variant), lit(standard))
    return when(lines.rlike(r"[^\n]"), sha2(canonical, 256))


def _digest_entries(catalogue: DataFrame) -> list:
    lines = catalogue.select(
        col("license_id").cast("string"), _canonical_lines(col("text")).alias("lines")
    )
    entries = (
        lines.withColumn("digest", _digest(col("lines")))
        .dropna()
        .groupBy("digest")
        .agg(
            F.min("license_id").alias("license_id"),
            F.max(octet_length("lines")).alias("length"),
            bool_or(~col("lines").rlike(r"[^\n]\n+[^\n]")).alias("is_notice"),
        )
        .take(MAX_CATALOGUE_ROWS + 1)
    )
    if len(entries) > MAX_CATALOGUE_ROWS:
        raise ValueError(
            f"the catalogue has over {MAX_CATALOGUE_ROWS} wordings; scan with one part of it at a time"
        )
    return entries


def _literal_table(
    spark: SparkSession, rows: list[tuple[str, ...]], *columns: str
) -> DataFrame:
    """Build a DataFrame of strings from a query plan literal, so reading it does not start a Python worker."""
    records = json.dumps([dict(zip(columns, row)) for row in rows])
    fields = ", ".join(f"{name}: string" for name in columns)
    return spark.range(0, 1, numPartitions=1).select(
        inline(from_json(lit(records), f"array<struct<{fields}>>"))
    )
