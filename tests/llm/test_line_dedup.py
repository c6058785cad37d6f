"""Tests for the distributed suffix array (against a brute-force Python reference) and line deduplication."""

from collections import Counter
from os.path import commonprefix
from random import Random

import pytest

from loanloom.llm.line_dedup import LineDedupRules, dedup_lines, remove_repeated_lines
from loanloom.llm.suffixes import (
    longest_earlier_matches,
    find_repeated_spans,
    sort_suffixes,
)
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, make_documents


def sequences_to_df(spark, sequences):
    rows = [
        (doc_id, pos, symbol)
        for doc_id, symbols in enumerate(sequences)
        for pos, symbol in enumerate(symbols)
    ]
    return spark.createDataFrame(rows, "doc long, place int, symbol string")


def all_suffixes(sequences):
    return [
        (doc_id, pos, symbols[pos:])
        for doc_id, symbols in enumerate(sequences)
        for pos in range(len(symbols))
    ]


def test_slots_match_lexicographic_suffix_order(spark):
    sequences = ["banana", "ananab", "nab", "a"]
    suffixes = all_suffixes(sequences)
    assert row_multiset(
        sort_suffixes(find_repeated_spans(sequences_to_df(spark, sequences))),
        "doc",
        "place",
        "slot",
    ) == Counter(
        (
            doc_id,
            pos,
            sum(other < suffix and other[0] == suffix[0] for _, _, other in suffixes),
        )
        for doc_id, pos, suffix in suffixes
    )


@pytest.mark.parametrize(
    ("session", "group_limit"), [("spark", 10_000), ("cluster", 24)]
)
def test_longest_earlier_matches_agree_with_brute_force(request, session, group_limit):
    rng = Random(group_limit)
    sequences = ["".join(rng.choices("aab", k=rng.randrange(14))) for _ in range(70)]
    sequences += [
        "a" * 14,
        "ab" * 6,
        "abXab",
        "cdcYdc",
        *sequences[:5],
        *[f"b{seq}a" for seq in sequences[5:10]],
    ]
    rng.shuffle(sequences)
    suffixes = all_suffixes(sequences)
    expected = Counter(
        (doc_id, pos, length)
        for i, (doc_id, pos, suffix) in enumerate(suffixes)
        if (
            length := max(
                (len(commonprefix([suffix, other])) for _, _, other in suffixes[:i]),
                default=0,
            )
        )
    )
    result_df = longest_earlier_matches(
        sequences_to_df(request.getfixturevalue(session), sequences), group_limit
    )
    assert row_multiset(result_df, "doc", "place", "length") == expected


def test_removes_later_duplicate_runs_that_meet_min_length(spark):
    unique_text = "\n".join(f"line {i}" for i in range(30_000))
    cases = [
        (1, "alpha\nbeta\n}\nown one", "alpha\nbeta\n}\nown one"),
        (2, "own two\n\n  alpha\r\n\nbeta\n}\n\nend", "own two\n\n\nend"),
        (3, "}\nown three\nalpha", "}\nown three\nalpha"),
        (4, "a line that is long\nx\na line that is long", "a line that is long\nx"),
        (5, f"{unique_text}\na line that is long", unique_text),
        (None, "alpha\nbeta", ""),
        *[(doc_id, text, text) for doc_id, text in EDGE_CASE_ROWS],
    ]
    result_rows = remove_repeated_lines(
        make_documents(spark, [case[:2] for case in cases]), LineDedupRules(min_chars=9)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(
        (doc_id, expected) for doc_id, _, expected in cases
    )
    (second_doc,) = [row for row in result_rows if row.doc_id == 2]
    assert (
        second_doc.n_lines,
        second_doc.n_removed_lines,
        [tuple(run) for run in second_doc.runs],
    ) == (8, 4, [(2, 4)])


def test_drops_documents_emptied_by_deduplication(spark):
    docs_df = make_documents(
        spark,
        [(1, "a\nb"), (2, "a\nb\n"), (3, "c\na\nb"), (4, "b"), (5, ""), (6, None)],
    )
    deduped_df = dedup_lines(
        docs_df.selectExpr("*", "length(text) AS n_chars"),
        LineDedupRules(min_lines=2, min_chars=0),
    )
    assert deduped_df.columns == [*docs_df.columns, "n_chars"]
    expected = [(1, "a\nb", 3), (3, "c", 1), (4, "b", 1), (5, "", 0), (6, None, None)]
    assert row_multiset(deduped_df, "doc_id", "text", "n_chars") == Counter(expected)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []
