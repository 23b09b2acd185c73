"""Build training sequences from raw documents: quality filtering, exact and near dedup, decontamination, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents``, ``labels`` and ``benchmark``.
Every stage except the last returns a subset of its input rows with all columns unchanged. Null text is treated as
empty, rows with null or duplicate IDs are evaluated on their own text, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from basketwise.llm.decontamination import drop_contaminated, find_hits
from basketwise.llm.exact_dedup import drop_exact_duplicates
from basketwise.llm.near_dedup import drop_near_duplicates
from basketwise.llm.packing import as_pieces, pack_documents
from basketwise.llm.quality import filter_by_quality
from basketwise.llm.queries import packing_vocabulary, quality_model
from basketwise.llm.tables import load
from basketwise.session import create_session
from basketwise.sources.scratch import materialize_and_release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Without labels, keep all rows."""
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, find_hits(docs, load(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return one row per piece, with its position and token IDs."""
    return as_pieces(pack_documents(docs, packing_vocabulary()))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next stage has
    written its own output.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return load(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_and_release(
            lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(create_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
