"""Best-fit bin packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing treats chunks of equal length as interchangeable, and likewise sequences with
equal free space. It can therefore run on counts, at a cost that depends on the sequence length
rather than the corpus size. The plan allocates slots to each length, and a chunk is assigned a slot
by its rank within that length. The result is equivalent to packing the chunks one at a time.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm import buffers
from loanloom.llm.scratch import SMALL_BATCH_CONF, stored
from loanloom.llm.tokenization import ID_TYPE, Vocabulary
from loanloom.session import create_local_df

_CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Slots(NamedTuple):
    """An allocation of `per_sequence` equal-length chunks to each sequence in a range."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each text, splitting those over `capacity` tokens into full chunks and a remainder.

    Returns `doc_id`, `piece`, `start`, `length` and `ids`. Rows with a null or duplicate `doc_id`
    are kept. A null or empty text produces one chunk containing the end token.
    """
    encode = vocabulary.batch_encoder(docs.sparkSession)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode(batches):
            data, offsets = buffers.flatten_bytes(batch["ids"])
            offsets //= ID_TYPE.itemsize
            chunk_counts = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            chunk_indices = buffers.concat_ranges(
                np.zeros_like(chunk_counts), chunk_counts
            )
            chunk_offsets = np.append(
                offsets[row_indices] + chunk_indices * capacity, offsets[-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": buffers.to_binary_array(data.view(ID_TYPE), chunk_offsets),
                }
            )

    return docs.selectExpr("bigint(doc_id)", "text").mapInArrow(
        chunk_batches, _CHUNKS_SCHEMA
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk (`doc_id`, `piece`, `length`).

    Sequences are numbered from 0 and filled without gaps. Existing `sequence_id` and `offset`
    columns are replaced; all others are preserved. Raises ValueError if a length is null, below 1
    or above `capacity`.
    """
    spark = chunks.sparkSession
    chunks = stored(chunks.drop("sequence_id", "offset"), SMALL_BATCH_CONF)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    schema = ", ".join(f"{name} bigint" for name in Slots._fields)
    plan = F.broadcast(create_local_df(spark, plan_slots(histogram, capacity), schema))
    return (
        _rank_within_length(chunks)
        .join(plan, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing on a histogram of chunk lengths.

    Each length creates at most two new groups of equivalent sequences, and a sequence holds fewer
    than sqrt(2 * capacity) distinct lengths. This bounds the plan size regardless of the counts.
    """
    plan, num_sequences = [], 0
    groups: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence id, sequence count)
    for length, total in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := total - rank:
            best_fit = bisect_left(groups, (length,))
            if best_fit < len(groups):
                space, first_id, available = groups.pop(best_fit)
            else:
                space = capacity
                first_id = num_sequences
                available = -(-remaining // (capacity // length))
                num_sequences += available
            per_seq = min(space // length, remaining)
            used = min(available, remaining // per_seq)
            plan.append(
                Slots(
                    length,
                    rank,
                    rank + used * per_seq,
                    first_id,
                    per_seq,
                    capacity - space,
                )
            )
            rank += used * per_seq
            insort(groups, (space - per_seq * length, first_id, used))
            if used < available:
                insort(groups, (space, first_id + used, available - used))
    return plan


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Rank chunks from 0 within each length, salting the window to handle skewed lengths."""
    num_buckets = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_buckets))
    salted_df = chunks.select("length", salt.alias("lane"), F.struct("*").alias("row"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    counts = salted_df.groupBy("length", "lane").count()
    rank_offsets = counts.select(
        "length", "lane", (running_total - F.col("count")).alias("base")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece", F.xxhash64("row")
    )
    return (
        salted_df.withColumn("turn", F.row_number().over(bucket_window))
        .join(rank_offsets, ["length", "lane"])
        .selectExpr("length", "base + turn - 1 AS rank", "row")
    )
