"""Per-document text statistics, computed with built-in functions and no shuffle.

Words are split on ASCII whitespace and lines on ``\\n``.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.frames import unpack_rows, pack_row

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

# Sentence terminators in Latin, Chinese, Arabic and Indic scripts.
SENTENCE_ENDS = ".?\u3002\u061f\u0964"

WINDOW_WORDS = 3
MAX_SHORT_WORD_LENGTH = 3


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the following count columns, all zero for a null or empty text.

    - ``n_words``, ``n_distinct_words`` and ``n_short_words`` (up to three code points)
    - ``word_chars``: total code points in words
    - ``n_symbols``, ``n_digits``, ``n_capitals``, ``n_exclamations``, ``n_sentence_ends`` and
      ``n_punctuation`` (any punctuation or symbol): characters in each class
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line)
    - ``n_repeat_words``: words covered by a three-word window that occurs more than once
    """
    content = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    # Literal replacement plus a single-character split is four times as fast as a regex.
    normalised = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        WHITE_SPACE[1:],
        content,
    )
    tokenized = docs.select(
        pack_row(), F.coalesce(text, F.lit("")).alias("text")
    ).withColumns(
        {
            "words": F.array_remove(F.split(normalised, " "), ""),
            "lines": F.filter(
                F.split(content, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
            ),
            # Most characters are in no counted class, so strip them once to shorten each scan.
            "unusual": F.regexp_replace(content, "[a-z ]+", ""),
        }
    )

    def count_chars(character_class: str) -> Column:
        return F.regexp_count("unusual", F.lit(f"[{character_class}]"))

    counts = {
        "n_words": F.size(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_short_words": F.size(
            F.filter(words, lambda word: F.length(word) <= MAX_SHORT_WORD_LENGTH)
        ),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars(SYMBOLS),
        "n_digits": count_chars("0-9"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_exclamations": count_chars("!"),
        "n_sentence_ends": count_chars(SENTENCE_ENDS),
        "n_punctuation": count_chars(r"\p{P}\p{S}"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    return unpack_rows(
        tokenized.withColumn("windows", _sorted_windows(words)),
        [count.cast("long").alias(name) for name, count in counts.items()],
    )


def _sorted_windows(words: Column) -> Column:
    """Return the sliding window at each word position, sorted so that duplicates are adjacent.

    The last two windows are null-padded, so they never match another window.
    """
    shifted = (
        F.slice(words, 1 + n, F.size(words)).alias(f"word_{n}")
        for n in range(WINDOW_WORDS)
    )
    positions = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)))
    return F.sort_array(F.arrays_zip(*shifted, positions.alias("position")))


def _count_repeated_words(windows: Column) -> Column:
    def equals_next(index: Column) -> Column:
        left = windows[index]
        right = F.get(windows, index + 1)
        # Compare the last word first, since adjacent sorted windows most often differ there.
        return reduce(
            and_,
            (
                left[f"word_{n}"] == right[f"word_{n}"]
                for n in range(WINDOW_WORDS)[::-1]
            ),
        )

    def covered_positions(index: Column) -> Column:
        starts = windows[index].position, windows[index + 1].position
        return F.array(*(start + n for start in starts for n in range(WINDOW_WORDS)))

    duplicate_indices = F.filter(F.sequence(F.lit(0), F.size(windows) - 1), equals_next)
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, covered_positions)))
    )
