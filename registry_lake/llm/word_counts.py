"""Corpus word counts and a Laplace-smoothed unigram score used as a baseline for other models.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with one end token. A null text
is treated as empty, so it has only the end token.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.batches import (
    Words,
    lengths_to_offsets,
    chunks,
    map_chunks,
    to_struct_array,
    text_or_empty,
)
from registry_lake.llm.frames import unpack_rows
from registry_lake.sources.scratch import materialize

# Words are never empty, so the empty string is a safe sentinel for the end token.
END_TOKEN = ""

# Maximum number of words in the lookup table shipped with the tasks.
FREQUENT_WORDS = 1_000_000


def lower_case_words(texts: pa.Array) -> Words:
    """Split texts into the ASCII-lowercased words used by the language models."""
    return Words.split(pc.ascii_lower(texts))


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``(word, count)`` table of all words, with totals that include end tokens."""

    words: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def count_words(docs: DataFrame, text: str = "text") -> WordCounts:
    """Count tokens across all rows, including duplicates, pre-aggregating before the shuffle."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in chunks(batch["text"] for batch in batches):
            words = lower_case_words(texts)
            tokens = pa.concat_arrays(
                [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
            )
            counts = np.append(np.bincount(words.index), len(texts))
            yield pa.record_batch({"word": tokens, "count": counts})

    counts = materialize(
        docs.select(text_or_empty(text).alias("text"))
        .mapInArrow(count_chunks, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    is_end = F.col("word") == END_TOKEN
    totals = counts.agg(
        F.sum(F.when(is_end, F.col("count"))), F.sum("count"), F.count("*")
    ).first()
    return WordCounts(counts.filter(~is_end), *(total or 0 for total in totals))


def score_with_laplace_smoothing(
    docs: DataFrame,
    counts: WordCounts,
    passthrough_columns: Sequence[str] = ("doc_id",),
    text: str = "text",
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Return each row's ``passthrough_columns``, ``n_tokens``, ``n_known`` and ``base_score``.

    ``n_known`` counts in-vocabulary tokens. The score sums ``log10((c + 1) / (N + V + 1))`` over
    all tokens, where ``c`` is a token's count in a corpus of ``N`` tokens, ``V`` of them distinct.

    At most ``frequent_words`` words can each account for ``1 / frequent_words`` of the corpus.
    These hot keys would skew a join, so they are looked up map-side. Only the remaining words are
    joined to the counts table, which can be arbitrarily large.
    """
    is_frequent = F.col("count") > max(counts.n_tokens / frequent_words, 1)
    frequent_table = counts.words.filter(is_frequent).toArrow().combine_chunks()

    def look_up_frequent_words(texts: pa.Array) -> pa.StructArray:
        words = lower_case_words(texts)
        word_counts = frequent_table["count"].take(
            pc.index_in(words.distinct, frequent_table["word"])
        )
        word_counts = word_counts.fill_null(0).to_numpy()
        is_rare = (word_counts == 0)[words.index]
        rare_words = words.distinct.take(words.index[is_rare])
        return to_struct_array(
            n_words=np.diff(words.bounds),
            log_counts=words.sum(np.log10(word_counts + 1)),
            rare=pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[words.bounds], rare_words
            ),
        )

    schema = "n_words bigint, log_counts double, rare array<string>"
    lookup_result = map_chunks(text_or_empty(text), look_up_frequent_words, schema)
    partial_scores = materialize(
        docs.select(
            F.struct(*passthrough_columns).alias("row"), lookup_result.alias("found")
        )
        .select("row", "found.*", F.monotonically_increasing_id().alias("row_number"))
        .withColumn("n_frequent", F.col("n_words") - F.size("rare"))
    )
    # Decimal sums are order-independent, so identical texts get identical scores.
    log_count = F.log10(F.col("count") + 1).cast("decimal(18, 14)")
    rare_scores = (
        partial_scores.select("row_number", F.explode("rare").alias("word"))
        .join(
            counts.words.filter(~is_frequent).select(
                "word", log_count.alias("log_count")
            ),
            "word",
        )
        .groupBy("row_number")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum("log_count").cast("double").alias("log_rare"),
        )
    )

    n_tokens = F.col("n_words") + 1
    n_known = F.col("n_frequent") + F.zeroifnull("n_rare") + int(counts.n_texts > 0)
    log_numerator = (
        F.col("log_counts") + F.zeroifnull("log_rare") + log10(counts.n_texts + 1)
    )
    score = log_numerator - n_tokens * log10(counts.n_tokens + counts.n_distinct + 1)
    return unpack_rows(
        partial_scores.join(rare_scores, "row_number", "left"),
        [
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            score.alias("base_score"),
        ],
    )
