"""Write WARC archives with revisit records and read them in parallel by byte range.

A record's magic bytes can also appear inside a payload, which may even embed a complete record,
so a task cannot determine record boundaries from its byte range alone. Instead, each task lists
every candidate offset in its range along with the offset of the next record. The real records are
those reachable from offset 0. Pointer jumping finds them, first within each range and then across
ranges, in a number of passes that is logarithmic in the number of ranges per file.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm import shards, warc_format
from loanloom.llm.buffers import batch_rows
from loanloom.llm.scratch import broadcast_if_small, stored, stored_briefly, write_table
from loanloom.operators.joins import join_lookup

FILE_BYTES = 1 << 30
RANGE_BYTES = 4 << 20

_MAGIC_PATTERNS = re.compile(re.escape(warc_format.PLAIN_MAGIC)), re.compile(
    warc_format.GZIP_MAGIC
)
_FILES_SCHEMA = "path string, size bigint"
_RECORDS_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, refers_to string, "
    "url string, date string, payload_bytes bigint, payload_digest string, is_intact boolean"
)


class CorruptArchiveError(ValueError):
    """Raised when the chain of valid records ends before the end of a file."""


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    *,
    crawled_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return each file's path and size.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` is written as
    the response and the others as revisit records. The file manifest is saved as Parquet in
    `output_dir/files`. Null html becomes an empty payload and a null url becomes `about:blank`.
    Rows with a null `page_id` are dropped, and duplicate rows are written with the same record id.
    """
    archive_uri = shards.qualify_uri(pages_df.sparkSession, f"{output_dir}/archives")
    crawled_at = (crawled_at or datetime.now(UTC)).astimezone(UTC)
    date = f"{crawled_at:%Y-%m-%dT%H:%M:%SZ}"
    id_prefix = f"urn:page:{crawled_at:%Y%m%d%H%M%S%f}:"

    def serialize_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for row in chain.from_iterable(zip(*batch.columns) for batch in batches):
            page_id, url, payload, original_id = (value.as_py() for value in row)
            refers_to = None if original_id is None else f"{id_prefix}{original_id}"
            record_id = f"{id_prefix}{page_id}"
            yield warc_format.build_record(
                record_id, url, date, payload, refers_to, compress
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = serialize_records(batches)
        for shard_index, first_record in zip(count(), records):
            file_name = shards.make_shard_name(
                shard_index, ".warc.gz" if compress else ".warc"
            )
            with shards.create(archive_uri, file_name) as stream:
                size = stream.write(first_record)
                while size < file_bytes and (record := next(records, None)):
                    size += stream.write(record)
            yield pa.record_batch(
                {"path": [f"{archive_uri}/{file_name}"], "size": [size]}
            )

    payloads_df = pages_df.where("page_id IS NOT NULL").selectExpr(
        "page_id",
        "nvl(url, 'about:blank') AS url",
        "binary(nvl(html, '')) AS payload",
        "unhex(sha2(nvl(html, ''), 256)) AS digest",
    )
    records_df = payloads_df.join(
        _find_revisits(payloads_df, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    records_df = records_df.select("page_id", "url", "payload", "original")
    return write_table(
        records_df.mapInArrow(write_partition, _FILES_SCHEMA), f"{output_dir}/files"
    )


def extract_page_id(record_id_col: str) -> Column:
    """Extract the `page_id` from a column of record ids generated by `write_archives`."""
    return F.substring_index(record_id_col, ":", -1).cast("bigint")


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` and `size` of files matching a glob, for archives written by other tools."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(
            F.col("_metadata.file_path").alias("path"), F.col("length").alias("size")
        )
    )


def read_archives(
    files_df: DataFrame,
    *,
    with_payloads: bool = True,
    skip_damaged_ends: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read all records, plain or individually gzipped, from files listed by `path` and `size`.

    For a response, `payload_bytes` and `payload_digest` are computed from the payload, and
    `is_intact` indicates whether the digest matches the header. A revisit has a null payload and
    reports its declared values. A broken record chain raises `CorruptArchiveError` unless
    `skip_damaged_ends` is set, in which case the records before the corruption are returned.
    """
    schema = StructType.fromDDL(_RECORDS_SCHEMA + ", payload binary" * with_payloads)
    arrow_schema = to_arrow_schema(schema)

    def read_range(path: str, offset: int, exit: int) -> Iterator[dict]:
        with shards.open_file(path) as file:
            read_at = _make_buffered_reader(
                file, offset, exit - offset + warc_format.MAX_HEADER_BYTES
            )
            while offset < exit:
                record, end = warc_format.read_record(read_at, offset)
                yield {"path": path, "offset": offset, **record}
                offset = end

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_records = (
            read_range(**row) for batch in batches for row in batch.to_pylist()
        )
        records = chain.from_iterable(range_records)
        return batch_rows(
            records, lambda record: len(record["payload"] or b""), arrow_schema
        )

    files_df = files_df.select("path", "size").where("size > 0").distinct()
    ranges_df = _find_reachable_ranges(files_df, range_bytes)
    if not skip_damaged_ends:
        end_offsets_df = ranges_df.groupBy("path").agg(F.max("exit").alias("end"))
        if (
            corrupt_file := files_df.join(end_offsets_df, "path", "left")
            .where("nvl(end, 0) != size")
            .first()
        ):
            raise CorruptArchiveError(
                f"no record starts at byte {corrupt_file.end or 0} of {corrupt_file.path}"
            )
    return shards.spread(ranges_df).mapInArrow(read_partition, schema)


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Find duplicate pages, with `original` set to the smallest `page_id` sharing the payload."""
    digests_df = stored(
        df.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest")
    )
    originals_df = digests_df.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits_df = join_lookup(digests_df, originals_df, "digest").where(
        "page_id > original"
    )
    return broadcast_if_small(stored(revisits_df.distinct()))


def _find_reachable_ranges(files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Return the first record `offset` and chain `exit` of each range where real records start."""
    starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes)))
    ranges_df = shards.spread(files_df.select("path", starts.alias("start")))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _scan_candidates(**row, size=range_bytes) for row in batch.to_pylist()
            )

    schema = "path string, start bigint, offsets array<bigint>, exits array<bigint>"
    with stored_briefly(ranges_df.mapInArrow(scan_partition, schema)) as candidates_df:
        links_df = stored(_build_range_links(candidates_df, range_bytes))
    max_hops = ((files_df.agg(F.max("size")).first()[0] or 1) - 1) // range_bytes
    for _ in range(max_hops.bit_length()):
        links_df = stored(_jump_pointers(links_df))
    return links_df.where("is_reached").select("path", "offset", "exit")


def _build_range_links(candidates_df: DataFrame, range_bytes: int) -> DataFrame:
    """Link each entry candidate (offset 0 or where a chain enters a range) to its `exit` offset."""
    entries_df = candidates_df.selectExpr(
        "path", "explode(array_union(exits, array(0L))) AS offset"
    )
    return (
        entries_df.distinct()
        .withColumn("start", F.col("offset") - F.col("offset") % range_bytes)
        .join(candidates_df, ["path", "start"])
        .withColumn(
            "exit", F.expr("get(exits, int(array_position(offsets, offset)) - 1)")
        )
        .where("exit IS NOT NULL")
        .selectExpr(
            "path", "offset", "exit", "exit AS target", "offset = 0 AS is_reached"
        )
    )


def _jump_pointers(links_df: DataFrame) -> DataFrame:
    """Mark the targets of reached candidates, then point every candidate at its target's target."""
    reached_df = links_df.where("is_reached").selectExpr(
        "path", "target AS offset", "true AS is_marked"
    )
    next_hops_df = links_df.selectExpr("path", "offset AS target", "target AS beyond")
    return (
        links_df.join(reached_df, ["path", "offset"], "left")
        .join(next_hops_df, ["path", "target"], "left")
        .selectExpr(
            "path", "offset", "exit", "beyond", "is_reached OR is_marked IS TRUE"
        )
        .toDF(*links_df.columns)
    )


def _scan_candidates(path: str, start: int, size: int) -> pa.RecordBatch:
    """Find a range's candidate record offsets and where each chain exits the range or breaks."""
    with shards.open_file(path) as file:
        read_at = _make_buffered_reader(
            file, start, size + warc_format.MAX_HEADER_BYTES
        )
        data = read_at(size + len(warc_format.PLAIN_MAGIC), start)
        positions = sorted(
            match.start() for magic in _MAGIC_PATTERNS for match in magic.finditer(data)
        )
        offsets = [start + pos for pos in positions if pos < size]
        spans = [
            (pos, end)
            for pos in offsets
            if (end := warc_format.find_next_record_offset(read_at, pos))
        ]
    offsets, exits = np.array(spans, np.int64).reshape(-1, 2).T.copy()
    while (has_successor := np.isin(exits, offsets)).any():
        exits[has_successor] = exits[np.searchsorted(offsets, exits[has_successor])]
    row = {"path": path, "start": start, "offsets": offsets, "exits": exits}
    return pa.RecordBatch.from_pylist([row])


def _make_buffered_reader(
    file: pa.NativeFile, start: int, size: int
) -> warc_format.ReadAt:
    """Return a reader from `start` that buffers `size` bytes and reads the file directly after."""
    file_size = file.size()
    buffer = memoryview(file.read_at(min(size, file_size - start), start))

    def read_at(length: int, offset: int) -> bytes | memoryview:
        end = min(offset + length, file_size)
        if end <= start + len(buffer) or end <= offset:
            return buffer[offset - start : end - start]
        return file.read_at(end - offset, offset)

    return read_at
