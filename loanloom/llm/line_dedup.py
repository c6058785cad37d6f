"""Deduplication of repeated runs of lines, using a suffix array over the corpus's line ids.

Each non-blank line is hashed to a 128-bit id. The longest-common-prefix intervals of the suffix array
give the longest previously seen run starting at each line. Matching runs preserves a short line such as
``}`` or ``Introduction`` when it recurs on its own, and removes it when it is part of a duplicated passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from loanloom.llm.arrays import to_struct_array, make_text_udf
from loanloom.llm.corpus import wrap_rows, document_key, unwrap_rows_with_text
from loanloom.llm.suffixes import GROUP_LIMIT, longest_earlier_matches
from loanloom.scratch import materialize, temporary_steps

_RESULT_SCHEMA = "text string, n_lines long, n_removed_lines long, runs array<struct<first_line: long, n_lines: long>>"
_RUNS_TYPE = pa.list_(pa.struct({"first_line": pa.int64(), "n_lines": pa.int64()}))


@dataclass(frozen=True)
class LineDedupRules:
    """A repeated run is removed if it has at least ``min_lines`` lines and ``min_chars`` characters.

    Lines are compared after trimming ASCII whitespace. Blank lines neither count towards nor break a run,
    but are removed with an enclosing run. ``group_limit`` bounds the work per task without affecting results.
    """

    min_lines: int = 1
    min_chars: int = 20
    group_limit: int = GROUP_LIMIT


def remove_repeated_lines(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Remove all but the first occurrence of each repeated run from ``text``, across and within documents.

    Returns for each row ``doc_id``, the new ``text``, ``n_lines``, ``n_removed_lines`` and the maximal
    repeated ``runs`` that were removed (zero-based line numbers; runs with different originals may overlap).

    The first occurrence is the one with the lowest ``doc_id``; null ids sort last, and ties are broken by a
    hash of the text. Rows with the same id and text count as one document and get the same result. A null
    text stays null and has no lines. The search for runs executes eagerly.
    """
    return _rewrite_documents(docs.select("doc_id", "text"), rules).select(
        "row.doc_id", "result.*"
    )


def dedup_lines(docs: DataFrame, rules: LineDedupRules = LineDedupRules()) -> DataFrame:
    """Deduplicate lines in ``text``, preserving other columns and dropping documents that contain only duplicates."""
    rewritten = _rewrite_documents(docs, rules)
    is_fully_duplicated = (col("result.n_removed_lines") > 0) & ~col(
        "result.text"
    ).rlike(r"\S")
    return unwrap_rows_with_text(
        rewritten.filter(~is_fully_duplicated), col("result.text")
    )


def _rewrite_documents(docs: DataFrame, rules: LineDedupRules) -> DataFrame:
    def rewrite_batch(texts: pa.Array, matches: pa.Array) -> pa.StructArray:
        results = [
            _remove_repeated_runs(text, spans or [], rules)
            for text, spans in zip(_as_bytes(texts), matches.to_pylist())
        ]
        field_types = {
            "text": pa.string(),
            "n_lines": pa.int64(),
            "n_removed_lines": pa.int64(),
            "runs": _RUNS_TYPE,
        }
        return to_struct_array(
            **{
                name: pa.array([row[name] for row in results], dtype)
                for name, dtype in field_types.items()
            }
        )

    keyed = wrap_rows(docs).withColumn("doc", document_key("row.doc_id", "row.text"))
    joined = keyed.join(_maximal_matches(docs, rules), "doc", "left")
    return joined.select(
        "row",
        make_text_udf(rewrite_batch, _RESULT_SCHEMA)("row.text", "matches").alias(
            "result"
        ),
    )


def _maximal_matches(docs: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Return ``matches`` to earlier text for each ``doc`` that has any, excluding suffixes of a longer match."""
    with temporary_steps(docs.sparkSession):
        ids = docs.select(
            document_key().alias("doc"),
            make_text_udf(_line_ids, "array<binary>")("text").alias("ids"),
        )
        lines = materialize(
            ids.select("doc", posexplode("ids").alias("place", "symbol"))
        )
        matches = longest_earlier_matches(lines, rules.group_limit).withColumn(
            "end", col("place") + col("length")
        )
        maximal = (
            matches.repartition("doc")
            .groupBy("doc", "end")
            .agg(F.min("place").alias("start"))
        )
        by_doc = maximal.groupBy("doc").agg(
            sort_array(collect_list(struct("start", "end"))).alias("matches")
        )
        return materialize(by_doc, lasting=True)


def _as_bytes(texts: pa.Array) -> list[bytes | None]:
    return texts.cast(pa.binary()).to_pylist()


def _non_blank_lines(lines: list[bytes]) -> Iterator[tuple[int, bytes]]:
    return (
        (line_number, content)
        for line_number, line in enumerate(lines)
        if (content := line.strip())
    )


def _line_ids(texts: pa.Array) -> pa.Array:
    lines_per_text = ((text or b"").split(b"\n") for text in _as_bytes(texts))
    ids = [
        [xxhash.xxh3_128_digest(content) for _, content in _non_blank_lines(lines)]
        for lines in lines_per_text
    ]
    return pa.array(ids, pa.list_(pa.binary()))


def _remove_repeated_runs(
    text: bytes | None, matches: list[dict], rules: LineDedupRules
) -> dict:
    lines = [] if text is None else text.split(b"\n")
    non_blank = list(_non_blank_lines(lines)) if matches else []
    char_offsets = [
        0,
        *accumulate(len(content.decode(errors="replace")) for _, content in non_blank),
    ]
    runs, output_lines, next_line = [], [], 0
    for match in matches:
        start, end = match["start"], match["end"]
        if (
            end - start >= rules.min_lines
            and char_offsets[end] - char_offsets[start] >= rules.min_chars
        ):
            start_line = non_blank[start][0]
            end_line = non_blank[end - 1][0] + 1
            runs.append((start_line, end_line - start_line))
            output_lines += lines[next_line:start_line]
            next_line = end_line
    output_lines += lines[next_line:]
    new_text = b"\n".join(output_lines) if runs else text
    return {
        "text": new_text,
        "n_lines": len(lines),
        "n_removed_lines": len(lines) - len(output_lines),
        "runs": runs,
    }
