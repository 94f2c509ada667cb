"""Document quality scoring with weak supervision, using only built-in functions.

Each rule is a labeling function that votes good, votes bad or abstains. :mod:`label_model`
estimates each rule's reliability from the corpus, and documents are filtered by their probability
of being good. A single bad vote therefore does not reject an otherwise good document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.frames import unpack_rows
from registry_lake.llm.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
)
from registry_lake.llm.text_statistics import with_statistics
from registry_lake.sources.scratch import materialize

# Text that is too short or mostly repeated is rejected regardless of the votes.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """A labeling function based on the ratio of two :mod:`text_statistics` columns.

    Votes ``GOOD`` within the ``usual`` range and ``BAD`` outside the ``tolerable`` range. Abstains
    in between, or when the denominator is below ``least``.
    """

    name: str
    numerator: str
    denominator: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    least: int = 20

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        has_min_count = F.col(self.denominator) >= self.least
        ratio = F.when(has_min_count, F.try_divide(self.numerator, self.denominator))
        bad_vote = F.when(~ratio.between(*self.tolerable), BAD)
        return bad_vote.when(ratio.between(*self.usual), GOOD).otherwise(ABSTAIN)


# Expected ranges for ordinary prose. No rule depends on a language-specific vocabulary.
RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (0, 0.03), (0, 0.1)),
    QualityRule(
        "punctuation", "n_punctuation", "word_chars", (0, 0.07), (0, 0.12), least=100
    ),
    QualityRule("digits", "n_digits", "word_chars", (0, 0.05), (0, 0.2), least=100),
    QualityRule("capitals", "n_capitals", "word_chars", (0, 0.1), (0, 0.3), least=100),
    QualityRule("exclamations", "n_exclamations", "n_words", (0, 0.03), (0, 0.15)),
    QualityRule(
        "sentence_ends", "n_sentence_ends", "n_words", (0.02, 0.25), (0.005, 0.4)
    ),
    QualityRule("word_length", "word_chars", "n_words", (3.5, 7.5), (3, 10)),
    QualityRule("short_words", "n_short_words", "n_words", (0.15, 0.5), (0.08, 0.7)),
    QualityRule("vocabulary", "n_distinct_words", "n_words", (0.25, 1), (0.08, 1)),
    QualityRule("repeated_words", "n_repeat_words", "n_words", (0, 0.2), (0, 0.4)),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.3), least=3
    ),
)


@dataclass(frozen=True)
class QualityAssessment:
    """The scored rows and the fitted label model, whose parameters are in rule order."""

    rows: DataFrame
    model: LabelModel


def assess_quality(
    docs: DataFrame,
    passthrough_columns: Sequence[Column | str] = ("doc_id",),
    text_column: str = "text",
    rules: Sequence[QualityRule] = RULES,
    min_quality: float = 0.5,
) -> QualityAssessment:
    """Fit a label model on all documents and score the full text of each.

    Each input row yields ``passthrough_columns``, the :mod:`text_statistics`, the rules' ``votes``,
    the ``quality`` probability, ``base_failed`` and ``kept``. A row is kept if it passes the base
    check and scores at least ``min_quality``. Null or empty text fails the base check. Duplicate
    texts get the same result and are deduplicated before fitting.

    The text is scanned once; passthrough columns are materialized with the counts during fitting.
    """
    rows = docs.select(
        F.struct(*passthrough_columns).alias("row"), F.col(text_column).alias("text")
    )
    with_stats = with_statistics(rows)
    stat_columns = with_stats.drop("row", "text").columns
    stats = materialize(
        with_stats.select("row", F.xxhash64("text").alias("text_hash"), *stat_columns)
    )

    with_votes = stats.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    model = fit_label_model(
        with_votes.select("text_hash", "votes").distinct(), len(rules)
    )
    scored = with_votes.withColumns(
        {"quality": model.posterior("votes"), "base_failed": F.expr(BASE_FAILURE)}
    )
    passes_filter = ~F.col("base_failed") & (F.col("quality") >= min_quality)
    output_columns = [
        *stat_columns,
        "votes",
        "quality",
        "base_failed",
        passes_filter.alias("kept"),
    ]
    return QualityAssessment(unpack_rows(scored, output_columns), model)


def drop_low_quality(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns unchanged."""
    assessed = assess_quality(docs, [F.struct("*").alias("document")], text_column).rows
    return assessed.filter("kept").select("document.*")
