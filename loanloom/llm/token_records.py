"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a directory with three parts:

    records/   record files, in ascending doc_id order within and across files
    index/     Parquet: each record's doc_id, file, byte offset, size and token count
    files/     Parquet: each file and its global token offset; written last

All integers are little-endian. A record is framed as

    uint64 length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of payload

and its payload is `int64 doc_id | uint8 bytes per id (2 or 4) | ids`. Checksums are masked with a
rotation and an addition, because a CRC over data with embedded CRCs is weak.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.llm import shards
from loanloom.llm.buffers import batch_rows
from loanloom.llm.corpus import drop_null_doc_ids
from loanloom.llm.scratch import write_table
from loanloom.llm.tokenization import ID_TYPE, Vocabulary

FILE_BYTES = 256 << 20

_INDEX_SCHEMA = (
    "doc_id bigint, file string, offset bigint, size bigint, n_tokens bigint"
)
_FILES_SCHEMA = "file string, size bigint, start bigint"
_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_PAYLOAD_HEADER_FORMAT = "<qB"
_MASK_DELTA = 0xA282EAD8
_READ_AHEAD_BYTES = 4 << 20
# A file's index entries are buffered in memory until it is closed.
_RECORDS_PER_FILE = 200_000


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def write_records(
    docs: DataFrame,
    dataset_dir: str,
    vocabulary: Vocabulary,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize every text and write a new dataset.

    Rows are sorted before tokenization because texts are smaller than their token ids. A null or
    empty text produces a record with only the end-of-document id. Rows with a null `doc_id` are
    dropped, and rows that share a `doc_id` each get a record, ordered by text hash.
    """
    records_uri = shards.qualify_uri(docs.sparkSession, f"{dataset_dir}/records")
    id_bytes = 2 if vocabulary.largest_id() < 1 << 16 else 4
    encode = vocabulary.batch_encoder(docs.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in encode(batches))
        for shard_index, first_row in zip(count(), rows):
            file_name = shards.make_shard_name(shard_index, ".records")
            yield _write_file(
                records_uri, file_name, chain([first_row], rows), id_bytes, file_bytes
            )

    sorted_docs = (
        drop_null_doc_ids(docs)
        .selectExpr("bigint(doc_id)", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    index = write_table(
        sorted_docs.mapInArrow(write_partition, _INDEX_SCHEMA), f"{dataset_dir}/index"
    )
    files = index.groupBy("file").agg(
        F.sum("size").alias("size"), F.sum("n_tokens").alias("ids")
    )
    token_offset = F.sum("ids").over(Window.orderBy("file")) - F.col("ids")
    write_table(
        files.select("file", "size", token_offset.alias("start")),
        f"{dataset_dir}/files",
    )


def read_records(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Scan and validate all records, returning `doc_id`, `start` (global token offset) and `ids`."""
    records_uri = shards.qualify_uri(spark, f"{dataset_dir}/records")

    def scan_file(file: str, size: int, start: int) -> Iterator[dict]:
        with shards.open_file(f"{records_uri}/{file}") as raw_stream:
            stream = pa.BufferedInputStream(raw_stream, _READ_AHEAD_BYTES)
            while size:
                payload = _read_frame(stream)
                record = _parse_payload(payload)
                yield {"start": start, **record}
                start += len(record["ids"]) // ID_TYPE.itemsize
                size -= len(payload) + _LENGTH_BYTES + 2 * _CHECKSUM_BYTES

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _batch_records(scan_file(**file_info))

    files = shards.spread(
        spark.read.schema(_FILES_SCHEMA).parquet(f"{dataset_dir}/files")
    )
    records = files.mapInArrow(
        scan_partition, "start bigint, doc_id bigint, ids binary"
    )
    return records.select("doc_id", "start", "ids")


def read_index(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the record offset index. Filter or sort it, then pass it to `fetch_records`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{dataset_dir}/index")


def fetch_records(index_entries: DataFrame, dataset_dir: str) -> DataFrame:
    """Fetch `doc_id` and `ids` for the records in `index_entries`, preserving their order."""
    records_uri = shards.qualify_uri(
        index_entries.sparkSession, f"{dataset_dir}/records"
    )

    def fetch_record(file: str, offset: int, size: int) -> dict:
        with shards.open_file(f"{records_uri}/{file}") as stream:
            return _parse_payload(
                _read_frame(pa.BufferReader(stream.read_at(size, offset)))
            )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_records(
            fetch_record(**entry) for batch in batches for entry in batch.to_pylist()
        )

    locations = index_entries.select("file", "offset", "size")
    return locations.mapInArrow(fetch_partition, "doc_id bigint, ids binary")


def read_shuffled(spark: SparkSession, dataset_dir: str, seed: int) -> DataFrame:
    """Read all records in a random order determined by `seed`. Only the index is shuffled."""
    index_entries = read_index(spark, dataset_dir).orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "file", "offset"
    )
    return fetch_records(index_entries, dataset_dir)


def _write_file(
    records_uri: str,
    file_name: str,
    rows: Iterator[dict],
    id_bytes: int,
    file_bytes: int,
) -> pa.RecordBatch:
    """Write rows until the file reaches its size or record limit; return their index entries."""
    index_entries, offset = [], 0
    with shards.create(records_uri, file_name) as stream:
        for row in rows:
            ids = np.frombuffer(row["ids"], ID_TYPE).astype(f"<u{id_bytes}")
            header = struct.pack(_PAYLOAD_HEADER_FORMAT, row["doc_id"], id_bytes)
            size = stream.write(_encode_frame(header + ids.tobytes()))
            index_entries.append((row["doc_id"], file_name, offset, size, len(ids)))
            offset += size
            if offset >= file_bytes or len(index_entries) >= _RECORDS_PER_FILE:
                break
    columns = [pa.array(column) for column in zip(*index_entries)]
    return pa.record_batch(columns, ["doc_id", "file", "offset", "size", "n_tokens"])


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    masked = (checksum >> 15 | checksum << 17) + _MASK_DELTA
    return (masked & 0xFFFFFFFF).to_bytes(_CHECKSUM_BYTES, "little")


def _encode_frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def _read_frame(stream: pa.NativeFile) -> bytes:
    def read_and_verify(size: int, field_name: str) -> bytes:
        data = stream.read(size)
        if stream.read(_CHECKSUM_BYTES) != _masked_checksum(data):
            raise CorruptRecordError(
                f"the {field_name} of a record does not match its checksum"
            )
        return data

    return read_and_verify(
        int.from_bytes(read_and_verify(_LENGTH_BYTES, "length"), "little"), "payload"
    )


def _parse_payload(payload: bytes) -> dict:
    doc_id, id_bytes = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{id_bytes}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return {"doc_id": doc_id, "ids": ids.astype(ID_TYPE).tobytes()}


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return batch_rows(records, lambda record: len(record["ids"]))
