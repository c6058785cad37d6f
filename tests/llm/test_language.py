"""Tests for language identification against a pure-Python naive Bayes reference and on edge cases."""

import math
from collections import Counter

import pyarrow as pa
import pytest
import regex

from loanloom.llm.language import NgramFeatures, identify_language, train_language_model
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, make_documents

TRAINING = [
    (1, "The cat sat on the mat, and then the dog came.", "en"),
    (2, "Where there is a will there is a way", "en"),
    (3, "Der Hund läuft über die Straße und schläft.", "de"),
    (4, "Съешь же ещё этих мягких булок", "ru"),
    (5, None, "fr"),
    (6, "no label", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents(spark, TRAINING, "lang"),
        NgramFeatures(longest=3, bits=22),
        smoothing=0.5,
    )


def ngrams(text):
    normalized = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.lower()} ")
    return [
        ngram
        for n in (1, 2, 3)
        for i in range(len(normalized) - n + 1)
        if (ngram := normalized[i : i + n]) != " "
    ]


@pytest.mark.parametrize("text", ["a", "DER 12 the", "und", "же", "zzz"])
def test_posteriors_match_naive_bayes_reference(model, text):
    counts = {language: Counter() for language in ("de", "en", "ru")}
    for _, example, language in TRAINING[:4]:
        counts[language].update(ngrams(example))
    vocab = set().union(*counts.values())
    joint = {
        language: (2 if language == "en" else 1)
        * math.prod(
            (lang_counts[ngram] + 0.5) / (lang_counts.total() + 0.5 * len(vocab))
            for ngram in ngrams(text)
            if ngram in vocab
        )
        for language, lang_counts in counts.items()
    }
    expected_lang = max(joint, key=joint.get)
    actual = model.predict(pa.array(["before it", text, "after it"]))[1].as_py()
    assert actual == {
        "lang_pred": expected_lang,
        "score": pytest.approx(joint[expected_lang] / sum(joint.values()), rel=1e-4),
    }


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "the cat " * 20_000 + "der Hund läuft " * 60_000),
        (2, "123 ?! ①"),
    ]
    result_rows = identify_language(make_documents(spark, rows), model).collect()
    assert len(result_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in result_rows
    )
    assert {row.doc_id for row in result_rows if row.lang_pred == "und"} == {
        2,
        9001,
        9002,
        9003,
        None,
    }
    assert [row.lang_pred for row in result_rows if row.doc_id == 1] == ["de"]


def test_handles_ties_and_empty_input(spark):
    docs_df = make_documents(spark, [(1, "same", "b"), (2, "same", "a")], "lang")
    empty_df = make_documents(spark, [], "lang")
    tied_model = train_language_model(docs_df)
    assert row_multiset(
        identify_language(docs_df, tied_model), "lang_pred", "score"
    ) == {("a", 0.5): 2}
    assert row_multiset(
        identify_language(docs_df, train_language_model(empty_df)), "lang_pred", "score"
    ) == {("und", 0.0): 2}
    assert identify_language(empty_df, tied_model).collect() == []
