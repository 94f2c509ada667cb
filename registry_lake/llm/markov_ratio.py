"""Log-likelihood ratio of two character-level Markov models, using only built-in functions.

Each model interpolates all orders up to a maximum with Witten-Bell smoothing. If a context occurs
``C`` times and is followed by ``T`` distinct characters, a character that follows it ``c`` times
has probability ``(c + T * p_lower) / (C + T)``, where ``p_lower`` is its probability given the
context without its first character. An unseen context backs off to the lower order, so the
effective order depends on the training data.

The models are DataFrames and can be any size. Strings are mapped to a small alphabet, which
bounds the number of rows per context or suffix, so no join or window has a hot key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.llm.frames import join_hot_keys
from registry_lake.sources.scratch import materialize

# Sentinels for start of string, end of string and any character outside printable ASCII.
START, END, OTHER = "\x02", "\x03", "\x1a"
ALPHABET_SIZE = 95 + 2

_CLASSES = {"positive": True, "negative": False}


def compute_log_ratios(strings: DataFrame, order: int) -> DataFrame:
    """Return ``(key, log_ratio)``, the mean positive/negative log-likelihood ratio per character.

    ``strings`` must have a unique ``key``, a non-null ``string`` and a boolean ``label`` selecting
    which model the row trains, if any. Every row is scored using natural logarithms, and the end
    marker counts as a character. ``order`` is the maximum context length.
    """
    ngrams = strings.select(
        "key", "label", F.explode(_char_ngrams(F.col("string"), order)).alias("gram")
    )
    counts = materialize(
        ngrams.groupBy("gram").agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(F.col("label") == label).alias(name)
                for name, label in _CLASSES.items()
            ),
        )
    )
    # Decimal sums are order-independent, so the result does not depend on partitioning.
    ratio = (
        F.log(F.col("positive") / F.col("negative"))
        .cast("decimal(18, 12)")
        .alias("ratio")
    )
    ratios = _conditional_probabilities(counts, order).select("gram", ratio)
    ratios = materialize(counts.select("gram", "n_rows").join(ratios, "gram"))
    return (
        join_hot_keys(ngrams.drop("label"), ratios, "gram")
        .groupBy("key")
        .agg((F.sum("ratio").cast("double") / F.count("*")).alias("log_ratio"))
    )


def _char_ngrams(string: Column, order: int) -> Column:
    """Return an n-gram for each character and the end marker, with ``order`` context characters."""
    normalized = F.regexp_replace(string, "[^ -~]", OTHER)
    padded = F.concat(F.lit(START * order), normalized, F.lit(END))
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))"))


def _conditional_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Compute P(last character | context) for each n-gram and class."""
    suffixes = F.array(*(F.right("gram", F.lit(n)) for n in range(1, order + 2)))
    context_window = Window.partitionBy(F.left("gram", F.length("gram") - 1))

    def build_mixture(name: str) -> Column:
        """Return the n-gram's discounted probability and the backoff weight of its context."""
        n_distinct = F.count_if(F.col(name) > 0).over(context_window)
        denominator = F.sum(name).over(context_window) + n_distinct
        discounted = F.try_divide(name, denominator)
        backoff = F.try_divide(n_distinct, denominator)
        return F.struct(
            F.zeroifnull(discounted).alias("own"),
            F.ifnull(backoff, F.lit(1)).alias("rest"),
        )

    mixtures = materialize(
        counts.select(F.explode(suffixes).alias("gram"), *_CLASSES)
        .groupBy("gram")
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
        .select(
            "gram", *(build_mixture(name).alias(f"{name}_mix") for name in _CLASSES)
        )
    )

    def select_ngrams(length: int) -> DataFrame:
        ngrams = mixtures.filter(F.length("gram") == length)
        return ngrams.withColumn("suffix", F.right("gram", F.lit(length - 1)))

    interpolated = [
        F.expr(f"{name}_mix.own + {name}_mix.rest * {name} AS {name}")
        for name in _CLASSES
    ]
    uniform = dict.fromkeys(_CLASSES, F.lit(1 / ALPHABET_SIZE))
    probs = select_ngrams(1).withColumns(uniform).select("gram", *interpolated)
    for length in range(2, order + 2):
        lower_order = probs.withColumnRenamed("gram", "suffix")
        probs = (
            select_ngrams(length)
            .join(lower_order, "suffix")
            .select("gram", *interpolated)
        )
    return probs
