"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a session, the output of the previous stage, and the directory of the corpus tables.
All stages but the last preserve the input columns and keep ``n_chars`` in sync with ``text``.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm.corpus import read_corpus_table
from loanloom.llm.decontamination import decontaminate
from loanloom.llm.jaccard import drop_near_duplicates
from loanloom.llm.line_dedup import dedup_lines
from loanloom.llm.pieces import encode_pieces
from loanloom.llm.quality import filter_by_quality
from loanloom.scratch import materialize, temporary_steps


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all documents from sources that mostly fail the quality rules."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines that also occur in a document with a lower id, and drop documents left empty."""
    return dedup_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the ``benchmark`` table; texts without a match are unchanged."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text with merge dropout and verify that the ids decode back to it. Null text yields null ids."""
    return encode_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with temporary_steps(spark):
        for _, stage in cleaning_stages:
            with temporary_steps(spark):
                docs = materialize(stage(spark, docs, sf_dir), lasting=True)
        return materialize(last_stage(spark, docs, sf_dir), lasting=True)
