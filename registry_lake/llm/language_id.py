"""Language identification with a calibrated rejection threshold.

A :mod:`subword_classifier` is fitted on a bounded sample of labelled texts and then applied to
the full text of every row, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.llm.batches import map_chunks, to_struct_array, text_or_empty
from registry_lake.llm.frames import with_fields
from registry_lake.llm.subword_classifier import Examples, SubwordClassifier
from registry_lake.sources.literals import create_literal_df

UNDETERMINED = "und"

# Every Nth sampled text is held out from training for calibration.
CALIBRATION_EVERY = 5


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits. The most frequent ``languages`` get equal text and byte quotas.

    Texts are never truncated, so each language may exceed its byte quota by one text.
    """

    languages: int = 500
    texts: int = 4000
    text_bytes: int = 4 << 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier, with its labels and minimum accepted score."""

    languages: list[str]
    classifier: SubwordClassifier | None
    threshold: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``(lang_pred, score, accepted)`` for each text."""
        if self.classifier:
            probabilities = self.classifier.probabilities(texts)
        else:
            probabilities = np.zeros((len(texts), 1))
        score = probabilities.max(axis=1)
        label_index = np.where(
            score > 0, probabilities.argmax(axis=1), len(self.languages)
        )
        language = pa.array([*self.languages, UNDETERMINED]).take(label_index)
        return to_struct_array(
            lang_pred=language, score=score, accepted=score >= self.threshold
        )


def fit_language_identifier(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    bounds: SampleLimits = SampleLimits(),
    min_score: float = 0.55,
    error_cost: float = 2.0,
    seed: int = 0,
) -> LanguageIdentifier:
    """Fit on deduplicated rows that have a language label and a text with at least one letter.

    Held-out texts calibrate the softmax temperature and the threshold. The threshold is at least
    ``min_score`` and minimises the held-out cost, where accepting a wrong prediction costs
    ``error_cost`` times as much as rejecting a correct one. The result is independent of row order
    and partitioning.
    """
    identifier = _fit(
        _sample_texts(docs, text, language, bounds), min_score, error_cost, seed
    )
    pa.default_memory_pool().release_unused()
    return identifier


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and an ``accepted`` flag to each row.

    The prediction depends only on the full text, and ties go to the first language by name. Text
    that is null or has no letters is labelled ``und`` with score 0 and is not accepted. The same
    applies to every text if the identifier has no languages.
    """
    result_schema = "lang_pred string, score double, accepted boolean"
    return with_fields(
        docs, map_chunks(text_or_empty(text), identifier.predict, result_schema)
    )


def select_threshold(
    scores: np.ndarray, is_correct: np.ndarray, min_score: float, error_cost: float
) -> float:
    """Return the lowest threshold, at least ``min_score``, that minimises the decision cost.

    Exceeding ``min_score`` is penalised as one error, so a single mislabelled text cannot move it.
    """

    def compute_cost(threshold: float) -> float:
        is_accepted = scores >= threshold
        n_errors = np.sum(is_accepted & ~is_correct) + (threshold > min_score)
        return error_cost * n_errors + np.sum(~is_accepted & is_correct)

    candidates = np.nextafter(np.sort(scores[~is_correct & (scores >= min_score)]), 1)
    return min([min_score, *candidates.tolist()], key=compute_cost)


def _fit(
    sample: pa.Table, min_score: float, error_cost: float, seed: int
) -> LanguageIdentifier:
    languages = sorted(sample["language"].unique().to_pylist())
    if not languages:
        return LanguageIdentifier([], None, min_score)
    texts = sample["text"].combine_chunks()
    labels = pc.index_in(sample["language"], pa.array(languages)).to_numpy()
    is_holdout = sample["number"].to_numpy() % CALIBRATION_EVERY == 0

    train_examples = Examples.of(texts.filter(~is_holdout), labels[~is_holdout])
    classifier = SubwordClassifier.train(train_examples, len(languages), seed)
    if not is_holdout.any():
        return LanguageIdentifier(languages, classifier, min_score)

    texts = texts.filter(is_holdout)
    labels = labels[is_holdout]
    classifier = classifier.calibrated(Examples.of(texts, labels), seed)
    probabilities = classifier.probabilities(texts)
    scores = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == labels
    threshold = select_threshold(scores, is_correct, min_score, error_cost)
    return LanguageIdentifier(languages, classifier, threshold)


def _sample_texts(
    docs: DataFrame, text: str, language: str, bounds: SampleLimits
) -> pa.Table:
    """Sample distinct ``(language, text)`` pairs in hash order, numbered from 1 per language."""
    labelled = (
        docs.select(
            F.col(language).cast("string").alias("language"),
            text_or_empty(text).alias("text"),
        )
        .filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    )
    counts = (
        labelled.groupBy("language")
        .agg(F.approx_count_distinct("draw").alias("n_texts"))
        .orderBy(F.desc("n_texts"), "language")
        .take(bounds.languages)
    )
    n_languages = max(len(counts), 1)
    quota = max(bounds.texts // n_languages, 1)
    counts = create_literal_df(
        docs.sparkSession, counts, "language string, n_texts bigint"
    )

    # Pre-filter each language by hash to just over its quota, to keep window partitions small.
    window = Window.partitionBy("language").orderBy("draw", "text")
    bytes_before = F.sum(F.octet_length("text")).over(window) - F.octet_length("text")
    return (
        labelled.join(F.broadcast(counts), "language")
        .filter(F.col("draw") * F.col("n_texts") <= quota + 20)
        .distinct()
        .withColumns(
            {"number": F.row_number().over(window), "bytes_before": bytes_before}
        )
        .filter(
            (F.col("number") <= quota)
            & (F.col("bytes_before") < bounds.text_bytes / n_languages)
        )
        .select("language", "number", "text")
        .toArrow()
        .sort_by([("language", "ascending"), ("number", "ascending")])
    )
