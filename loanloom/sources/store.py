"""A store of partitioned Parquet tables with atomic multi-table commits.

Posting a payment changes wallets, loans and the ledger, but Spark's file sink commits one table at
a time. Each write therefore gets a number, used as the innermost partition column. A small
manifest, renamed into place last, records which writes are active in each partition. Files left by
a job that fails partway through are never visible to readers.

    <root>/<table>/[<column>=<value>/]write_no=<number>/*.parquet
    <root>/_commits/<commit>.json
"""

import bisect
import json
from collections.abc import Iterable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.session import run_in_parallel, new_work_folder_path
from loanloom.sources.files import Folder

_WRITE_NO_COLUMN = "write_no"
# Holds the partition value for tables partitioned by an expression; hidden from readers.
_DERIVED_PARTITION_COLUMN = "partition_key"
_MAX_COMMITS = 10**9


class WriteResult(NamedTuple):
    """The write number, row count and partition values of a staged write."""

    number: int
    rows: int
    partitions: list[str]


class Write(NamedTuple):
    """A pending write to one table; create it with one of the factory functions below."""

    table: str
    rows: DataFrame
    # A column or SQL expression whose values are non-null dates, numbers or simple strings.
    partition_by: str | None = None
    # The existing partitions to overwrite; None overwrites the whole table.
    replaced: Sequence[str] | None = ()
    # The partition value shared by all rows, if known. Lets Spark skip sorting by partition.
    sole_partition: str | None = None
    written: WriteResult | None = None


class TableMetadata(NamedTuple):
    """A table's manifest entry. Its size does not grow with the number of successful writes."""

    schema: dict
    partition_by: str | None
    # The first and last active write number per partition; unpartitioned tables use the key "".
    partitions: dict[str, list[int]]
    last_write: int = 0
    abandoned_writes: Sequence[int] = ()


def append(table: str, df: DataFrame, partition_by: str | None = None) -> Write:
    """Build a write that appends `df` to the table."""
    return Write(table, df, partition_by)


def replace(table: str, df: DataFrame, partition_by: str | None = None) -> Write:
    """Build a write that overwrites the whole table with `df`."""
    return Write(table, df, partition_by, replaced=None)


def replace_partitions(
    table: str, df: DataFrame, partition_by: str, values: Iterable
) -> Write:
    """Build a write that drops the partitions in `values`, then appends `df`."""
    return Write(table, df, partition_by, list(map(str, values)))


def replace_partition(
    table: str, df: DataFrame, column: str, value, *values_to_drop
) -> Write:
    """Overwrite partition `value`, to which all rows must belong, and drop `values_to_drop`."""
    return Write(
        table, df, column, list(map(str, (value, *values_to_drop))), str(value)
    )


def replace_run(
    table: str, df: DataFrame, run_id: int, abandoned_runs: Sequence[int] = ()
) -> Write:
    """Build a write that overwrites the `run_id` partition and drops those of abandoned runs."""
    run_df = df.selectExpr(f"{run_id:d} AS run_id", "*")
    return replace_partition(table, run_df, "run_id", run_id, *abandoned_runs)


class TableStore:
    """The tables under `root` as of the last commit; defaults to a new shared work directory.

    Supports one writer at a time: a commit fails if another writer committed since it was opened.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, root or new_work_folder_path(spark, "store"))
        self.root = self._folder.path
        self.commits = self._count_commits() if root else 0
        manifest = (
            self._folder.read_text(_manifest_name(self.commits))
            if self.commits
            else "{}"
        )
        self._tables = {
            name: TableMetadata(**entry) for name, entry in json.loads(manifest).items()
        }

    def tables(self) -> list[str]:
        """Return the sorted names of all committed tables."""
        return sorted(self._tables)

    def read(self, table: str, partitions: Iterable | None = None) -> DataFrame:
        """Read the table, or only the given `partitions` without listing files in the others."""
        if table not in self._tables:
            raise LookupError(f"{self.root} has no table {table}")
        values = None if partitions is None else sorted(set(map(str, partitions)))
        return self._scan(table, self._tables[table], values)

    def find(self, table: str, partitions: Iterable | None = None) -> DataFrame | None:
        """Like `read`, but return None if the table does not exist."""
        return self.read(table, partitions) if table in self._tables else None

    def write_ahead(self, *writes: Write) -> list[Write]:
        """Stage files for the next commit and return writes whose `rows` read from those files.

        This serves as a checkpoint when other tables in the same commit derive from these rows.
        """
        staged = run_in_parallel(self.spark, self._write, writes)
        return [
            w._replace(rows=self._scan(w.table, _build_table_metadata(w, None)))
            for w in staged
        ]

    def commit(self, *writes: Write) -> dict[str, int]:
        """Run the writes in parallel, commit them atomically and return row counts by table."""
        if len({write.table for write in writes}) < len(writes):
            raise ValueError("a commit takes one write per table")
        if staged := run_in_parallel(self.spark, self._write, writes):
            self.publish(
                {
                    w.table: _build_table_metadata(w, self._tables.get(w.table))
                    for w in staged
                }
            )
        return {w.table: w.written.rows for w in staged}

    def publish(self, changed_tables: dict[str, TableMetadata]) -> None:
        """Publish the next manifest with an atomic rename, which is the commit point."""
        tables = self._tables | changed_tables
        manifest = json.dumps(
            {name: metadata._asdict() for name, metadata in tables.items()}
        )
        self._folder.publish_text(_manifest_name(self.commits + 1), manifest)
        self._tables, self.commits = tables, self.commits + 1

    def unused_folders(self) -> list[str]:
        """List replaced and abandoned write directories for retention cleanup while no job runs."""
        folders = {
            *self._folder.glob(f"*/{_WRITE_NO_COLUMN}=*"),
            *self._folder.glob(f"*/*/{_WRITE_NO_COLUMN}=*"),
        }
        for name, metadata in self._tables.items():
            folders.difference_update(
                self._folders(name, metadata, metadata.partitions)
            )
        return [f"{self.root}/{folder}" for folder in sorted(folders)]

    def _count_commits(self) -> int:
        def is_missing(commit: int) -> bool:
            return not self._folder.exists(_manifest_name(commit))

        return bisect.bisect(range(1, _MAX_COMMITS), False, key=is_missing)

    def _folders(
        self, name: str, metadata: TableMetadata, values: Iterable[str]
    ) -> list[str]:
        column = _partition_column(
            metadata.partition_by, StructType.fromJson(metadata.schema).names
        )
        folders = []
        for value in filter(metadata.partitions.__contains__, values):
            prefix, (first, last) = (
                _partition_path_prefix(name, column, value),
                metadata.partitions[value],
            )
            for folder in (
                [f"{prefix}{last}"]
                if first == last
                else self._folder.glob(f"{prefix}*")
            ):
                write_no = int(folder.removeprefix(prefix))
                if (
                    first <= write_no <= last
                    and write_no not in metadata.abandoned_writes
                ):
                    folders.append(folder)
        return folders

    def _scan(
        self, name: str, metadata: TableMetadata, values: list[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(metadata.schema)
        folders = self._folders(
            name, metadata, metadata.partitions if values is None else values
        )
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        df = reader.parquet(*[f"{self.root}/{folder}" for folder in folders])
        if values is not None:
            column = _partition_column(metadata.partition_by, schema.names)
            df = df.filter(f"string({column}) IN ({', '.join(map(repr, values))})")
        return df.selectExpr(schema.names)

    def _write(self, write: Write) -> Write:
        if write.written:
            return write
        metadata = self._tables.get(write.table)
        observation = Observation()
        candidates = count(metadata.last_write + 1 if metadata else 1)
        write_no = next(
            n for n in candidates if self._folder.claim(f"{write.table}/_writes/{n}")
        )
        column = _partition_column(write.partition_by, write.rows.columns)
        partition_expr = F.expr(write.partition_by or "''")
        df = (
            write.rows.withColumn(column, partition_expr)
            if column == _DERIVED_PARTITION_COLUMN
            else write.rows
        )
        partition_values = F.collect_set(F.array(partition_expr.cast("string"))).alias(
            "values"
        )
        df = df.observe(observation, F.expr("count(*) AS rows"), partition_values)
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
        if column and write.sole_partition is None:
            writer = df.withColumn(_WRITE_NO_COLUMN, F.lit(write_no)).write.options(
                **write_options
            )
            writer.parquet(
                f"{self.root}/{write.table}", "append", [column, _WRITE_NO_COLUMN]
            )
        else:
            prefix = _partition_path_prefix(write.table, column, write.sole_partition)
            writer = (df.drop(column) if column else df).write.options(**write_options)
            writer.parquet(f"{self.root}/{prefix}{write_no}")
        if [None] in observation.get["values"]:
            raise ValueError(f"rows of {write.table} have a null {write.partition_by}")
        partitions = [value for (value,) in observation.get["values"]]
        return write._replace(
            written=WriteResult(write_no, observation.get["rows"], partitions)
        )


def _build_table_metadata(
    write: Write, metadata: TableMetadata | None
) -> TableMetadata:
    schema = write.rows.schema.jsonValue()
    write_no = write.written.number
    metadata = metadata or TableMetadata(schema, write.partition_by, {}, write_no - 1)
    partitions = {}
    if write.replaced is not None:
        _check_write_compatibility(write, metadata)
        retained_partitions = metadata.partitions.keys() - write.replaced
        partitions = {
            value: metadata.partitions[value] for value in sorted(retained_partitions)
        }
    for value in write.written.partitions:
        partitions[value] = [partitions.get(value, [write_no])[0], write_no]
    abandoned_writes = [
        *metadata.abandoned_writes,
        *range(metadata.last_write + 1, write_no),
    ]
    return TableMetadata(
        schema, write.partition_by, partitions, write_no, abandoned_writes
    )


def _check_write_compatibility(write: Write, metadata: TableMetadata) -> None:
    if write.partition_by != metadata.partition_by:
        raise ValueError(f"{write.table} is partitioned by {metadata.partition_by}")
    stored_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromJson(metadata.schema)
    }
    if mismatched := [
        name
        for name, dtype in write.rows.dtypes
        if stored_types.get(name, dtype) != dtype
    ]:
        raise TypeError(f"stored files have another type for {', '.join(mismatched)}")


def _partition_column(partition_by: str | None, columns: Sequence[str]) -> str | None:
    return (
        partition_by if partition_by in (None, *columns) else _DERIVED_PARTITION_COLUMN
    )


def _partition_path_prefix(table: str, column: str | None, value: str | None) -> str:
    return (
        f"{table}/{column}={value}/{_WRITE_NO_COLUMN}="
        if column
        else f"{table}/{_WRITE_NO_COLUMN}="
    )


def _manifest_name(commit: int) -> str:
    return f"_commits/{commit:010d}.json"
