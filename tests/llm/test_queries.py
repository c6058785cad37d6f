"""End-to-end tests for the corpus queries and pipeline."""

import html
import re
import zlib
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loanloom.llm import queries
from loanloom.llm.pieces import decode_pieces
from loanloom.llm.plain_sql import BENCHMARK_CONTAMINATION_SQL, JACCARD_GROUPS_SQL
from loanloom.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, random_text
from tests.plans import find_forbidden_operators, recorded_plans

TABLES = ("documents", "benchmark", "labels", "pages")


def write_corpus(output_dir, tables):
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=200)
    return str(output_dir)


@pytest.fixture(scope="module")
def tables(sample):
    """Load the sample text tables and append the edge-case rows to ``documents``."""
    sample_tables = {name: pq.read_table(sample / f"{name}.parquet") for name in TABLES}
    edge_cases = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_ROWS],
        sample_tables["documents"].schema,
    )
    return sample_tables | {
        "documents": pa.concat_tables([sample_tables["documents"], edge_cases])
    }


@pytest.fixture(scope="module")
def corpus(tables, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), tables)


def is_held_out(doc_id, num_folds, fold_index):
    return (
        doc_id is not None
        and zlib.crc32(str(doc_id).encode()) % num_folds == fold_index
    )


def overwrite_held_out(table, column, value, *fold_args):
    """Return a copy of the table with ``column`` set to ``value`` in the rows held out from training."""
    rows = [
        row | {column: value} if is_held_out(row["doc_id"], *fold_args) else row
        for row in table.to_pylist()
    ]
    return pa.Table.from_pylist(rows, table.schema)


def held_out_rows(result_df, tables, *fold_args):
    rows = result_df.collect()
    assert len(rows) == len(tables["documents"]) and all(
        row.held_out == is_held_out(row.doc_id, *fold_args) for row in rows
    )
    return [row for row in rows if row.held_out]


def values_by_doc_id(table, column):
    return {
        row["doc_id"]: row[column]
        for row in table.to_pylist()
        if row[column] is not None
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, BENCHMARK_CONTAMINATION_SQL),
        (queries.jaccard_groups, JACCARD_GROUPS_SQL),
    ],
    ids=["contamination", "groups"],
)
def test_matches_plain_sql(spark, corpus, tables, query, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus}/{name}.parquet'"
            )
        assert_same_rows(query(spark, corpus), pa.table(connection.sql(sql)))


@pytest.mark.parametrize("query", [queries.license_scan, queries.host_quality])
def test_native_queries_do_not_use_python_workers(cluster, corpus, tables, query):
    with recorded_plans() as plans:
        assert len(query(cluster, corpus).collect()) == len(tables["documents"])
    assert not find_forbidden_operators(plans[None]) and not any(
        "RDD" in plan for plan in plans[None]
    )


def test_identifies_language_of_held_out_documents_without_label_leakage(
    spark, tables, tmp_path
):
    mislabelled_dir = write_corpus(
        tmp_path,
        {"documents": overwrite_held_out(tables["documents"], "lang", "xx", 4, 2)},
    )
    true_labels = values_by_doc_id(tables["documents"], "lang")
    rows = held_out_rows(
        queries.language_identification(spark, mislabelled_dir), tables, 4, 2
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id]
        for row in rows
        if row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_katz_outperforms_add_one_unigram_baseline_on_held_out_texts(
    spark, corpus, tables
):
    rows = held_out_rows(queries.katz_scores(spark, corpus), tables, 7, 2)
    train_texts = [
        row["text"] or ""
        for row in tables["documents"].to_pylist()
        if not is_held_out(row["doc_id"], 7, 2)
    ]
    assert {row.train_tokens for row in rows} == {
        sum(len(text.encode().split()) + 1 for text in train_texts)
    }
    assert sum(row.base_score for row in rows) < sum(row.score for row in rows) < 0


def test_detects_held_out_toxic_documents_without_label_leakage(
    spark, tables, tmp_path
):
    mislabelled_dir = write_corpus(
        tmp_path,
        tables | {"labels": overwrite_held_out(tables["labels"], "toxic", 1, 5, 0)},
    )
    true_labels = values_by_doc_id(tables["labels"], "toxic")
    rows = held_out_rows(queries.toxicity_scores(spark, mislabelled_dir), tables, 5, 0)
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in true_labels
    ]
    assert (
        outcomes.count((1, 1)) >= 4 * (outcomes.count((1, 0)) + outcomes.count((0, 1)))
        and (1, 1) in outcomes
    )


def test_extracts_exact_article_text_from_sample_pages(spark, corpus, tables):
    def extract_article(page_html):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page_html)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in tables["pages"].to_pylist()
    }
    result_rows = queries.main_text_extraction(spark, corpus).collect()
    assert {row.page_id: row.text for row in result_rows} == expected
    assert all(row.n_chars == len(row.text) for row in result_rows)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(1)
    text_a, text_b, text_c, footer, question = (
        random_text(rng, n_words) for n_words in (200, 60, 60, 10, 15)
    )
    rows = [
        (1, f"{text_a}\n{footer}"),
        (1, f"{text_a}\n{footer}"),
        (2, f"{text_b}\n{footer}"),
        (3, f"{text_a}\n{footer}"),
        (4, f"{text_a} again"),
        (None, f"{text_c} {question}"),
        (6, "spam " * 100),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents(spark, rows, "lang", "source").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    corpus_dir = write_corpus(
        tmp_path,
        {
            "documents": docs_df.toArrow(),
            "benchmark": pa.table({"item_id": [1], "text": [question]}),
        },
    )
    tokens_df = corpus_pipeline.run(spark, corpus_dir)
    assert [row.round_trip for row in tokens_df.collect()] == [True] * 3
    assert dict(decode_pieces(tokens_df).collect()) == {
        1: f"{text_a}\n{footer}",
        2: text_b,
        None: f"{text_c} ",
    }


def test_stages_preserve_schema_on_empty_input(spark, corpus):
    docs_df = make_documents(spark, [], "source")
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        result_df = materialize(stage(spark, docs_df, corpus))
        assert (result_df.dtypes, result_df.count()) == (docs_df.dtypes, 0)
    assert encode(spark, docs_df, corpus).collect() == []
