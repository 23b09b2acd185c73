"""Predefined ``(spark, data_dir)`` queries that run each operator on the full corpus tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from basketwise.llm.context_mixing import fit_mixing
from basketwise.llm.decontamination import contamination_report, find_hits
from basketwise.llm.exact_dedup import mark_exact_duplicates
from basketwise.llm.licenses import license_report, scan_licenses
from basketwise.llm.lm_scoring import count_unigrams, score_documents
from basketwise.llm.near_dedup import mark_near_duplicates
from basketwise.llm.packing import as_pieces, pack_documents
from basketwise.llm.page_archive import archive_pages, read_archived_pages
from basketwise.llm.quality import (
    QualityModel,
    QualitySettings,
    fit_quality,
    score_quality,
)
from basketwise.llm.rows import in_fold
from basketwise.llm.tables import load
from basketwise.llm.token_records import read_token_records, write_token_records
from basketwise.llm.tokens import Vocabulary
from basketwise.sources.scratch import new_scratch_path

END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
RECORD_TOKENIZER = "word_bpe_49k.json"
# Holdout splits excluded from training, as (number of folds, fold index).
QUALITY_HOLDOUT = (3, 1)
LANGUAGE_HOLDOUT = (7, 2)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document retained by exact text deduplication."""
    return mark_exact_duplicates(load(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document."""
    return license_report(scan_licenses(load(spark, data_dir, "documents")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return the position of each document piece."""
    return as_pieces(
        pack_documents(load(spark, data_dir, "documents"), packing_vocabulary())
    ).drop("ids")


def stored_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, then read them back and summarize each record."""
    path = new_scratch_path(spark, "token-records")
    write_token_records(
        load(spark, data_dir, "documents"),
        path,
        Vocabulary.from_file(RECORD_TOKENIZER, end_id=END_ID),
    )
    n_tokens = (length("ids") / 4).cast("bigint")
    records_df = read_token_records(spark, path)
    return records_df.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest id in its connected component (five-word shingle Jaccard similarity >= 0.75)."""
    return mark_near_duplicates(load(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained with one of three folds held out."""
    scored_df = score_quality(
        load(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        in_fold(*QUALITY_HOLDOUT).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def archived_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC, with duplicate payloads as revisit records, then read the records back."""
    path = new_scratch_path(spark, "page-archive")
    archive_pages(
        load(spark, data_dir, "pages"),
        path,
        captured_at=f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    return read_archived_pages(spark, path)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-mixing and unigram models, both trained with one of seven folds held out."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLDOUT)
    train_df = docs.filter(~is_held_out)
    scored_df = score_documents(docs, fit_mixing(train_df), count_unigrams(train_df))
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count and a summary of the matched items."""
    docs = load(spark, data_dir, "documents")
    return contamination_report(
        docs, find_hits(docs, load(spark, data_dir, "benchmark"))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packing_vocabulary() -> Vocabulary:
    """Load the byte-level vocabulary used for training sequences."""
    return Vocabulary.from_file(PACKING_TOKENIZER, end_id=END_ID)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier. Language and source are excluded so it can't use them as proxies for quality."""
    docs = load(spark, data_dir, "documents")
    labels_df = load(spark, data_dir, "labels")
    settings = QualitySettings(
        metadata=("n_chars",) if "n_chars" in docs.columns else ()
    )
    return fit_quality(docs, labels_df.filter(~in_fold(*QUALITY_HOLDOUT)), settings)
