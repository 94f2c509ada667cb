"""Detect and redact secrets using fixed patterns and guess cost estimates.

Matches of the three base patterns are always reported. In addition, every value found in a
credential context is segmented by :mod:`guess_cost`. Values with a high guess cost are classified
as ``strong``. The rest are ``guessable``, except for plain words and masked values, as in "the
password is required" or ``pwd=********``, which are ignored.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.batches import map_chunks, text_or_empty
from registry_lake.llm.guess_cost import GuessEstimate, GuessEstimator

# (kind, regex, minimum value length). The full match is the span and group 1 is the value.
BASE_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
BASE_KINDS = tuple(kind for kind, _, _ in BASE_PATTERNS)
KINDS = (*BASE_KINDS, "strong", "guessable")

# Contexts in which credentials appear. The last matched capture group is the value.
_PASSWORD = "pass(?:word|wd|phrase|code)|pwd"
_NAME = (
    f"(?i:{_PASSWORD}|secret|token|credential|(?:api|access|secret|private)[_-]?key)"
)
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;:)]))"""
CONTEXT_PATTERNS = (
    rf"""{_NAME}["']?[ \t]*(?::=|=>|[:=])[ \t]*{_VALUE}""",
    rf"(?i:{_PASSWORD}) (?:is|was):? {_VALUE}",
    rf"--{_NAME} {_VALUE}",
    r"://[^\s/:@]*:([^\s/@]+)@",
    r"(?i:authorization: *(?:bearer|basic)) ([A-Za-z0-9+/_.=~-]+)",
)

MIN_CREDENTIAL_LENGTH = 4

# A value with at least this cost (log10 guesses) is a secret regardless of its contents.
STRONG_COST = 14.0

# Matches references to a secret: variables, template placeholders and function calls.
_REFERENCE = re.compile(
    r"\$[A-Z_]+|[$%]?[<{\[(].*|%\w+%|[A-Za-z_][A-Za-z_.]+[(\[][a-z_.]*\]?"
)

_SPAN_FIELDS = {
    "kind": "string",
    "start": "int64",
    "end": "int64",
    "log10_guesses": "double",
}
_SPANS = (
    "array<struct<kind: string, start: bigint, end: bigint, log10_guesses: double>>"
)

Span = tuple[str, int, int, float | None]


def find_secrets(
    docs: DataFrame, estimator: GuessEstimator, text_column: str = "text"
) -> DataFrame:
    """Scan each full text and add a ``secrets`` array of ``(kind, start, end, log10_guesses)``.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then in ``KINDS`` order, and spans of different kinds may overlap. Base kinds have no guess cost
    and cover the full match, so an ``assign`` span runs from the name to the end of the value.
    Null or empty text has no spans. No shuffle is required.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_scan_all(texts, estimator)), pa.list_(pa.struct(_SPAN_FIELDS))
        )

    return docs.withColumn(
        "secrets", map_chunks(text_or_empty(text_column), scan, _SPANS)
    )


def redact_secrets(
    docs: DataFrame,
    estimator: GuessEstimator,
    text_column: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace every value detected by :func:`find_secrets` with ``mask``, merging overlaps.

    All rows and all other text are preserved, including names in assignments. Null text stays null.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted = [
            _mask_spans(texts[row].as_py(), spans, mask) if spans else None
            for row, spans in enumerate(_scan_all(texts, estimator, values_only=True))
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        text_column,
        F.coalesce(
            map_chunks(text_or_empty(text_column), redact, "string"), text_column
        ),
    )


def _scan_all(
    texts: pa.Array, estimator: GuessEstimator, values_only: bool = False
) -> Iterator[list[Span]]:
    """Yield each text's spans. A linear-time regex prefilter lets most texts skip the full scan."""
    combined_pattern = "|".join(
        [*(pattern for _, pattern, _ in BASE_PATTERNS), *CONTEXT_PATTERNS]
    )
    for row, has_match in enumerate(
        pc.match_substring_regex(texts, combined_pattern).to_pylist()
    ):
        yield scan_text(texts[row].as_py(), estimator, values_only) if has_match else []


def scan_text(
    text: str, estimator: GuessEstimator, values_only: bool = False
) -> list[Span]:
    """Return a text's secret spans. With ``values_only``, ``assign`` spans start at the value."""
    spans: set[Span] = {
        (kind, *match.span(1 if values_only else 0), None)
        for kind, pattern, min_length in BASE_PATTERNS
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    }
    for context_pattern in CONTEXT_PATTERNS:
        for match in re.finditer(context_pattern, text, re.ASCII):
            value = match[match.lastindex]
            if len(value) >= MIN_CREDENTIAL_LENGTH and not _REFERENCE.fullmatch(value):
                estimate = estimator.guess(value)
                if kind := _classify_secret(value, estimate):
                    spans.add((kind, *match.span(match.lastindex), estimate.cost))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _classify_secret(value: str, estimate: GuessEstimate) -> str | None:
    def is_benign(pattern: str, part: str) -> bool:
        is_mask = pattern == "repeat" and not part.strip("xX")
        return (
            (pattern == "word" and part.isalpha())
            or is_mask
            or not any(map(str.isalnum, part))
        )

    if estimate.cost >= STRONG_COST:
        return "strong"
    all_benign = all(
        is_benign(x.pattern, value[x.start : x.end]) for x in estimate.segments
    )
    return None if all_benign else "guessable"


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
