"""Tests for license detection. All copyright holders are fictional."""

import hashlib
import textwrap

from loanloom.llm.known_licenses import FULL_TEXTS, ALL_RIGHTS_RESERVED_ID
from loanloom.llm.licenses import read_catalogue, scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents


def scan_license_texts(spark, texts, catalogue_df=None):
    rows = (
        scan_licenses(make_documents(spark, enumerate(texts)), catalogue_df)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.license_id, row.stated_licenses) for row in rows]


def test_detects_all_known_licenses_after_reformatting(spark):
    def format_as_comment(text):
        notice = "Copyright (c) 2019-2024 Quillfeather Ltd.\nAll rights reserved.\n"
        return (
            "/*\n"
            + textwrap.indent(notice + text.upper(), " * ").replace("\n", "\r\n")
            + "*/"
        )

    assert scan_license_texts(spark, map(format_as_comment, FULL_TEXTS.values())) == [
        (name, [name]) for name in FULL_TEXTS
    ]


def test_ignores_spelling_and_wrapping_but_rejects_wording_changes(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-2-Clause"].replace("1.", "(a)").replace("2.", "*")
    cases = {
        "The MIT Licence\n\n© 2020 Nobody\n"
        + mit.replace("sublicense", "sub-licence").replace('"', "”"): "MIT",
        mit.replace("above copyright", "above\ncopyright").replace(
            "software and", "software &"
        ): "MIT",
        bsd.replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR"): "BSD-2-Clause",
        mit.replace("free of charge", "not free of charge"): None,
        mit + "The Software shall be used for Good.": None,
        mit[:-40]: None,
    }
    assert [license_id for license_id, _ in scan_license_texts(spark, cases)] == list(
        cases.values()
    )


def test_notices_match_only_full_lines(spark):
    cases = {
        "filler " * 100_000
        + "\nreleased under the MIT licence\nLicensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "// SPDX-License-Identifier: Apache-2.0\ncode\n# SPDX-License-Identifier: Apache-2.0": [
            "Apache-2.0"
        ],
        "A story.\nAll rights reserved.": [ALL_RIGHTS_RESERVED_ID],
        "It was never released under the MIT License.": [],
    }
    assert scan_license_texts(spark, cases) == [
        (None, stated_licenses) for stated_licenses in cases.values()
    ]


def test_handles_edge_cases_and_empty_input(spark):
    rows = scan_licenses(make_documents(spark, EDGE_CASE_ROWS)).collect()
    assert [(row.license_id, row.stated_licenses) for row in rows] == [
        (None, [])
    ] * len(EDGE_CASE_ROWS)
    assert sum(row.digest is None for row in rows) == 4
    assert (
        sum(
            row.digest == hashlib.sha256(b"thesamerowtwice").hexdigest() for row in rows
        )
        == 2
    )
    assert scan_license_texts(spark, []) == []
    empty_catalogue_df = spark.createDataFrame([], "license_id string, text string")
    assert scan_license_texts(spark, ["text"], empty_catalogue_df) == [(None, [])]


def test_reads_catalogue_from_directory(spark, tmp_path):
    for name in ("House-2.0.txt", "House-1.0.txt"):
        (tmp_path / name).write_text("Use it\nas you like.\n")
    assert scan_license_texts(
        spark, ["USE IT AS YOU LIKE"], read_catalogue(spark, str(tmp_path))
    ) == [("House-1.0", ["House-1.0"])]
