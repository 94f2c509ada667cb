"""Format conversations with a loss mask for fine-tuning, and parse them back.

A turn is serialised as ``<turn>role<text>text</turn>`` followed by a newline. If a role or text
contains one of these three markers, with any number of backslashes after the ``<``, the marker is
escaped with one more backslash. This prevents a message from injecting a turn, is reversible, and
leaves all other text unchanged.

A formatted conversation is a row of ``tree_id``, ``branch_rank``, ``branch_score``, ``offset``,
``formatted`` and ``loss_spans``. Each loss span is the ``(start, end)`` of a text to train on, as
zero-based, end-exclusive code point offsets into ``formatted``. A conversation too long for one
value is split across rows at turn boundaries, and ``offset`` is the number of code points before
each row. A task therefore holds a bounded part of a conversation at a time, without truncation.
"""

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from registry_lake.llm.batches import text_or_empty
from registry_lake.llm.reply_trees import (
    MESSAGE_KEY,
    join_branch_contents,
    select_best_branches,
    message_score,
    turns_to_messages,
)

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

BRANCH_KEY = ["tree_id", "branch_rank"]

# Turns are bucketed into output rows by start offset. This is the bucket width in code points.
PART_CHARS = 4 << 20

_MARKER_TAIL = r"(\\*+(?:turn|text|/turn)>)"
_DIGESTS = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)


def format_conversations(
    messages: DataFrame,
    n_branches: int = 1,
    trained_role: str = "assistant",
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Format each reply tree's best branches (see :func:`select_best_branches`) as conversations.

    A message is ``(tree_id, message_id, parent_id, role, text, score)``; other columns are ignored.
    A null role or text is treated as empty. Messages are deduplicated by id, keeping the first in
    descending order of score, parent, role and text.
    """
    sort_cols = ["score", "parent_id", "role", "text"]
    messages = messages.select(*MESSAGE_KEY, *sort_cols).withColumn(
        "score", message_score()
    )
    branch_messages = join_branch_contents(
        messages, select_best_branches(messages, n_branches)
    )
    dedup_window = Window.partitionBy(*BRANCH_KEY, "depth").orderBy(
        *map(F.desc, sort_cols)
    )
    ranked = branch_messages.withColumn("version", F.row_number().over(dedup_window))
    return _format_branches(ranked.where("version = 1"), trained_role, part_chars)


def format_turns(
    turns: DataFrame, trained_role: str = "assistant", part_chars: int = PART_CHARS
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows, treating each conversation as a single branch.

    Every row with a ``conv_id`` is included, even duplicates, ordered by turn (nulls last), role
    and text. A null role or text is treated as empty, and other columns are ignored.
    """
    links, contents = turns_to_messages(turns)
    return _format_branches(
        join_branch_contents(contents, select_best_branches(links)),
        trained_role,
        part_chars,
    )


def parse_turns(formatted: str) -> list[tuple[str, ...]]:
    """Parse ``formatted`` into one unescaped ``(role, text)`` pair per turn."""
    return [
        tuple(map(_unescape, turn.removeprefix(TURN_START).split(TEXT_START)))
        for turn in formatted.split(TURN_END)[:-1]
    ]


def extract_loss_text(formatted: str, loss_spans: Iterable) -> str:
    """Return the concatenated, unescaped text of all loss spans."""
    return "".join(
        _unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
    )


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and SHA-256 digests for each branch.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and
    ``loss_sha256`` covers the text in the loss spans. Hashing is sequential, so a branch's rows are
    streamed through one task in order rather than collected.
    """
    key_schema = conversations.select(BRANCH_KEY).schema
    schema = StructType([*key_schema, *StructType.fromDDL(_DIGESTS)])
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            (*key, *_compute_digests(group))
            for key, group in groupby(parts, itemgetter(*BRANCH_KEY))
        )
        while chunk := list(islice(rows, 4096)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    # The window also partitions and sorts the rows, with no shuffle if they were just formatted.
    branch_window = Window.partitionBy(*BRANCH_KEY).orderBy("offset")
    ordered = conversations.withColumn(
        "end", F.sum(F.length("formatted")).over(branch_window)
    )
    return ordered.sortWithinPartitions(*BRANCH_KEY, "offset").mapInArrow(
        digest_partition, schema
    )


def _format_branches(
    branch_messages: DataFrame, trained_role: str, part_chars: int
) -> DataFrame:
    branch_window = Window.partitionBy(*BRANCH_KEY).orderBy("depth", "role", "text")
    running_window = branch_window.rowsBetween(Window.unboundedPreceding, 0)
    header = F.concat(F.lit(TURN_START), _escape("role"), F.lit(TEXT_START))
    turns = (
        branch_messages.withColumn(
            "written", F.concat(header, _escape("text"), F.lit(TURN_END))
        )
        .withColumn("end", F.sum(F.length("written")).over(running_window))
        .withColumn("start", F.col("end") - F.length("written"))
    )
    body = F.struct(
        (F.col("start") + F.length(header)).alias("start"),
        (F.col("end") - len(TURN_END)).alias("end"),
    )
    parts = turns.groupBy(*BRANCH_KEY, F.expr(f"start div {part_chars}")).agg(
        F.max("branch_score").alias("branch_score"),
        F.min("start").alias("offset"),
        F.sort_array(F.collect_list(F.struct("start", "written"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, body))).alias(
            "bodies"
        ),
    )

    def to_relative_span(span: Column) -> Column:
        return F.struct(
            *((span[name] - F.col("offset")).alias(name) for name in ("start", "end"))
        )

    return parts.select(
        *BRANCH_KEY,
        "branch_score",
        "offset",
        F.array_join("turns.written", "").alias("formatted"),
        F.transform("bodies", to_relative_span).alias("loss_spans"),
    )


def _compute_digests(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for role, text in parse_turns(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = extract_loss_text(part["formatted"], part["loss_spans"])
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars = part["end"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _escape(text: str) -> Column:
    return F.regexp_replace(text_or_empty(text), f"<{_MARKER_TAIL}", r"<\\$1")


def _unescape(text: str) -> str:
    return re.sub(rf"<\\{_MARKER_TAIL}", r"<\1", text)
