"""Queries that run the operators with production parameters on a directory of corpus tables.

Each query takes ``(spark, data_dir)`` and reads a full table from a Parquet file or directory:

- ``documents.parquet``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
- ``embeddings.parquet``: ``vec_id`` and ``embedding``
- ``pages.parquet``: ``page_id`` and ``url``
- ``conversations.parquet``: ``conv_id``, ``turn``, ``role`` and ``text``

Large outputs are reported as hash digests, which can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm import bpe
from registry_lake.llm.chat import digest_conversations, format_turns
from registry_lake.llm.guess_cost import GuessEstimator, load_vocabulary_words
from registry_lake.llm.language_id import fit_language_identifier, identify_languages
from registry_lake.llm.likelihood import SubwordModel, add_lattice_scores
from registry_lake.llm.packing import pack_documents
from registry_lake.llm.quality import assess_quality
from registry_lake.llm.secret_scan import BASE_KINDS, find_secrets
from registry_lake.llm.simhash import near_duplicate_groups
from registry_lake.llm.top_k import quantize, top_k
from registry_lake.llm.url_filter import classify_urls
from registry_lake.llm.url_rules import ALLOW, BLOCK, Rule
from registry_lake.llm.vocabularies import (
    BYTE_BPE,
    SCORED_PIECES,
    WORD_BPE,
    vocabulary_path,
)
from registry_lake.llm.word_counts import score_with_laplace_smoothing, count_words
from registry_lake.llm.word_tokens import WordTokenizer

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and masked text recovered from the output."""
    digests = digest_conversations(format_turns(turns))
    return digests.drop("branch_rank").withColumnRenamed("tree_id", "conv_id")


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours, by inner product, of every fiftieth embedding."""
    vectors = quantize(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=256
    )
    neighbours = top_k(vectors.filter(F.col("id") % 50 == 0), vectors, k=5)
    return neighbours.withColumnRenamed("id", "vec_id")


def score_document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with subword lattice and word count models trained on 6 of 7 folds."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(2, of=7)
    )
    counts = count_words(docs.filter(~F.col("held_out")))
    model = SubwordModel.from_sentencepiece(vocabulary_path(SCORED_PIECES)).adapted(
        counts
    )
    scored = score_with_laplace_smoothing(
        add_lattice_scores(docs, model), counts, ["doc_id", "held_out", "score"]
    )
    train_tokens = F.lit(counts.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the keys, tokens and passwords in every document."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_secrets(
        read_table(spark, data_dir, "documents"), build_english_estimator()
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 4 of 5 folds."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", _in_fold(0, of=5))
    identifier = fit_language_identifier(docs.filter(~F.col("held_out")))
    predicted = identify_languages(docs, identifier)
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked based on its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and use weak supervision to decide whether to keep it."""
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = assess_quality(read_table(spark, data_dir, "documents")).rows
    return assessed.select("doc_id", *stat_columns, "base_failed", "kept", "quality")


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def round_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    codec = bpe.BytePairCodec(vocabulary_path(BYTE_BPE))
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), codec)
    return bpe.decode(encoded, codec).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into training sequence pieces, each with its token ids and a checksum."""
    tokenizer = WordTokenizer(vocabulary_path(WORD_BPE))
    pieces = pack_documents(docs, tokenizer.encode, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def build_english_estimator() -> GuessEstimator:
    """Build a guess estimator that uses the byte-level BPE vocabulary's words as its dictionary."""
    return GuessEstimator(load_vocabulary_words(vocabulary_path(BYTE_BPE)))


def _in_fold(fold: int, of: int) -> Column:
    """Flag ``fold`` as ``held_out`` using the CRC-32 of the id string. Null ids are in no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
