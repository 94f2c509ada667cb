"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns. Empty input produces empty output. The first
stage drops null and empty texts, and the third deduplicates repeated rows.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm.frames import pack_row
from registry_lake.llm.language_id import fit_language_identifier, identify_languages
from registry_lake.llm.quality import drop_low_quality
from registry_lake.llm.queries import (
    build_english_estimator,
    build_packed_pieces,
    read_table,
)
from registry_lake.llm.secret_scan import redact_secrets
from registry_lake.llm.simhash import drop_near_duplicates
from registry_lake.session import session_builder
from registry_lake.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or likely to be junk."""
    return drop_low_quality(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts in unknown languages.

    Unlabelled documents are classified too. If no document has a label, all are kept.
    """
    identifier = fit_language_identifier(docs)
    if not identifier.languages:
        return docs
    predictions = identify_languages(docs.select(pack_row(), "text"), identifier)
    return predictions.filter("accepted").select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask keys, tokens and passwords in every document and recompute ``n_chars``."""
    redacted = redact_secrets(docs, build_english_estimator())
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split the documents' token ids into segments of packed training sequences."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, data_dir))
    return final_stage(spark, docs, data_dir)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(session_builder("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(
        sys.argv[2]
    )
