"""Queries that run the text operators with production settings over the full tables in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, lit, sha2, size

from loanloom.llm.corpus import in_fold, read_corpus_table
from loanloom.llm.decontamination import find_contamination
from loanloom.llm.extraction import extract_main_text, train_block_labeller
from loanloom.llm.jaccard import SimilaritySettings, jaccard_components
from loanloom.llm.katz import score_texts, train_katz_model
from loanloom.llm.language import identify_language, train_language_model
from loanloom.llm.licenses import scan_licenses
from loanloom.llm.line_dedup import remove_repeated_lines
from loanloom.llm.pieces import encode_pieces
from loanloom.llm.quality import evaluate_quality
from loanloom.llm.toxicity import score_toxicity, train_toxicity_model


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical digest, full-text licence match and declared licences."""
    return scan_licenses(read_corpus_table(spark, folder, "documents"))


def piece_dropout_encoding(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Tokenise each document with 10% BPE-dropout and check that the ids decode back to its text."""
    return encode_pieces(read_corpus_table(spark, folder, "documents"), model_path)


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    predicted = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def katz_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz bigram model. A seventh are held out from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(7, 2)
    model = train_katz_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, whether its host is rejected, and whether it is kept."""
    return evaluate_quality(read_corpus_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and abusive clauses. A fifth of the labels are held out from training."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = in_fold(5, 0)
    scored = score_toxicity(docs, train_toxicity_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "clauses",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def line_run_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, returning each deduplicated text and its removed runs."""
    return remove_repeated_lines(read_corpus_table(spark, folder, "documents"))


def main_text_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus_table(spark, folder, "pages")
    extracted = extract_main_text(pages, train_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_components(
        read_corpus_table(spark, folder, "documents"),
        SimilaritySettings(shingle_words=4, threshold=0.85),
    )
