"""Sequence packing: concatenate all documents and split the tokens into fixed-length sequences.

A document's global offset is a prefix sum computed in two passes. The first materializes each
document with the running token count within its partition. The second adds the totals of the
preceding partitions, which takes only one value per partition. Tokens are not shuffled until
sequences are assembled, and only the last sequence can be incomplete.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    map_chunks,
    cache_per_worker,
    to_struct_array,
    iter_task_chunks,
    text_or_empty,
)
from registry_lake.llm.vocabularies import ID_TYPE
from registry_lake.sources.scratch import materialize

# Maps an array of texts to token ids, e.g. ``WordTokenizer.encode`` or ``BytePairCodec.encode``.
Encoder = Callable[[pa.Array], pa.Array]


def pack_documents(
    docs: DataFrame,
    encode: Encoder,
    sequence_length: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them at sequence boundaries.

    Returns one row per piece, which also serves as its boundary record: the document id, ``start``
    (token offset in the document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (token
    offset in the sequence) and the piece's ``ids``. Other input columns are ignored.

    Every row is treated as a document, even with a null or duplicate id. Null or empty text encodes
    to just ``end_id``, and long text can span any number of sequences. Input partition order is
    preserved, so the same files and settings produce the same sequences.
    """
    encode = cache_per_worker(docs.sparkSession, encode)
    encoded = _encode_with_offsets(text_or_empty(text_column), encode, end_id).alias(
        "encoded"
    )
    tokenized = materialize(
        docs.select(F.col(id_column).alias("document"), encoded).select(
            "document", "encoded.*", F.spark_partition_id().alias("partition")
        )
    )

    # The global window and the broadcast are safe: there is only one row per input partition.
    preceding = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        tokenized.groupBy("partition")
        .agg(F.sum("doc_tokens").alias("total"))
        .select(
            "partition",
            F.coalesce(F.sum("total").over(preceding), F.lit(0)).alias("base"),
        )
    )
    with_offsets = tokenized.join(
        F.broadcast(partition_offsets), "partition"
    ).withColumns(
        {
            "first": F.expr("base + in_partition"),
            "last": F.expr("base + in_partition + doc_tokens - 1"),
        }
    )

    sequence_ids = F.expr(
        f"sequence(first div {sequence_length}, last div {sequence_length})"
    )
    sequence_start = F.col("sequence_id") * sequence_length
    global_start = F.greatest("first", sequence_start)
    start = global_start - F.col("first")
    length = F.least(F.col("last") + 1, sequence_start + sequence_length) - global_start
    return with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        F.col("document").alias(id_column),
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (global_start - sequence_start).alias("offset"),
        F.substring(
            "ids", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
        ).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int, id_column: str = "doc_id"
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, input_ids, boundaries)`` rows.

    ``boundaries`` lists each piece's offset, length, document id and start within the document, for
    building attention masks and position ids. A short sequence is padded with ``pad_id`` unless its
    length is a power of two. Each aggregation group holds at most one sequence.
    """
    boundary_fields = ("offset", "length", id_column, "start")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*boundary_fields, "ids"))).alias("pieces"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_pads = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.array_repeat(F.lit(pad_id), n_pads.cast("int"))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.concat(map_chunks(concatenated, _as_lists, "array<int>"), padding).alias(
            "input_ids"
        ),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_with_offsets(texts: Column, encode: Encoder, end_id: int) -> Column:
    """Encode each text as ``ids``, ``doc_tokens`` and ``in_partition`` (its local token offset)."""
    end_bytes = np.array(end_id, ID_TYPE).tobytes()

    @F.arrow_udf("ids binary, doc_tokens bigint, in_partition bigint")
    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = 0
        for chunk in iter_task_chunks(batches):
            ids = pc.binary_join_element_wise(encode(chunk), end_bytes, b"")
            offsets = running_total + lengths_to_offsets(
                pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize
            )
            running_total = offsets[-1]
            yield to_struct_array(
                ids=ids, doc_tokens=np.diff(offsets), in_partition=offsets[:-1]
            )

    return encode_partition.asNondeterministic()(texts)


def _as_lists(encoded: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(encoded)
    return pa.ListArray.from_arrays(
        offsets // ID_TYPE.itemsize, data.view(ID_TYPE).astype(np.int32)
    )
