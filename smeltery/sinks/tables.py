"""Versioned tables, stored as one Parquet folder per write plus a run log.

Spark cannot overwrite Parquet data while reading it, and a failed overwrite destroys the table. Each
write therefore goes to a new folder and is committed by adding a one-line record to the log:

    <table>/data/_write=<random name>/    the Parquet output of one write
    <table>/log/0000000007.json           version 7: its folder, schema, counts and origin

A write either overwrites the table or appends to it. Failed writes are never visible, replayed batches
are skipped, and earlier versions remain readable. Each table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.execution import WriteMetricsSpec
from smeltery.functions.columns import quoted
from smeltery.schemas import create_empty_df, merge_schemas
from smeltery.storage import Storage, escape_glob_paths

_HISTORY_COLUMNS = """version bigint, operation string, written_at timestamp, rows_written bigint, row_count bigint,
    metrics map<string, bigint>, input_tables array<string>, input_files array<string>"""
_log = logging.getLogger(__name__)


class TableNotFound(LookupError):
    """Raised when a table or table version does not exist."""


@dataclass(frozen=True)
class WriteOrigin:
    """The source tables, files and stream batch of a write.

    A table commits each `batch` ID of a `stream` once, in ascending order, and skips replays.
    """

    tables: Sequence[str] = ()
    files: Sequence[str] = ()
    stream: str | None = None
    batch: int = 0


@dataclass(frozen=True)
class WriteRecord:
    """A run log record. Its table snapshot consists of the folders of versions `since` through `version`."""

    version: int = -1
    operation: str = ""
    written_at: str = ""
    folder: str | None = None
    rows_written: int = 0
    metrics: dict[str, int] = field(default_factory=dict)
    input_tables: list[str] = field(default_factory=list)
    input_files: list[str] = field(default_factory=list)

    since: int = 0
    schema_json: str = StructType().json()
    row_count: int = 0
    open_rows: int = 0
    last_batches: dict[str, int] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    required: Sequence[str] = ()
    tombstone: str | None = None
    open_flag: str | None = None
    unique_by: Sequence[str] = ()

    @property
    def schema(self) -> StructType:
        """The table schema at this version."""
        return StructType.fromJson(json.loads(self.schema_json))


class Table:
    """A versioned table stored in `folder`. `name` identifies it in lineage, logs and error messages."""

    def __init__(self, spark: SparkSession, folder: str, name: str = ""):
        self.spark = spark
        self.storage = Storage(spark)
        self.folder = self.storage.qualified(folder)
        self.data_folder, self.log_folder = f"{self.folder}/data", f"{self.folder}/log"
        self.name = name or self.folder
        self._records = {-1: WriteRecord()}

    def latest(self) -> WriteRecord:
        """Return the latest log record. Its version is -1 if the table does not exist."""
        version, stride = max(self._records), 1
        while stride:
            if self.storage.exists(self._record_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return self.record(version)

    def record(self, version: int) -> WriteRecord:
        """Return the log record for `version`."""
        if version not in self._records:
            if not self.storage.exists(self._record_path(version)):
                raise TableNotFound(f"{self.name} has no version {version}")
            self._records[version] = WriteRecord(
                **json.loads(self.storage.read_text(self._record_path(version)))
            )
        return self._records[version]

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self.latest().version >= 0

    def folders(self, version: int) -> list[str]:
        """Return the data folders referenced by `version`."""
        records = map(self.record, range(self.record(version).since, version + 1))
        return [record.folder for record in records if record.rows_written]

    def is_readable(self, version: int) -> bool:
        """Return whether all data folders of `version` still exist."""
        return all(map(self.storage.exists, self.folders(version)))

    def has_taken(self, origin: WriteOrigin) -> bool:
        """Return whether the batch identified by `origin` has already been committed."""
        last_batches = self.latest().last_batches
        return (
            origin.stream in last_batches
            and last_batches[origin.stream] >= origin.batch
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this table."""
        return f"{self.folder}/checkpoints/{stream_name}"

    def read(
        self, version: int | None = None, *, tombstones: bool = False
    ) -> DataFrame:
        """Read the snapshot at `version`, or the latest by default. Later writes do not affect the DataFrame."""
        record = self.latest() if version is None else self.record(version)
        if record.version < 0:
            raise TableNotFound(f"{self.name} does not exist")
        prior_versions = range(record.since, record.version)
        if record.open_flag:
            df = (
                self.scan(prior_versions, record)
                .filter(~F.col(record.open_flag))
                .union(self.scan([record.version], record))
            )
        else:
            df = self.scan([*prior_versions, record.version], record)
        return (
            df.filter(~F.col(record.tombstone)).drop(record.tombstone)
            if record.tombstone and not tombstones
            else df
        )

    def scan(self, versions: Iterable[int], snapshot: WriteRecord) -> DataFrame:
        """Read the rows written by `versions` using the schema of `snapshot`. Columns added later are null."""
        folders = escape_glob_paths(
            record.folder
            for record in map(self.record, versions)
            if record.rows_written
        )
        if not folders:
            return create_empty_df(self.spark, snapshot.schema)
        reader = self.spark.read.schema(snapshot.schema)
        if not snapshot.partition_by:
            return reader.parquet(*folders)
        return (
            reader.option("basePath", self.data_folder)
            .parquet(*folders)
            .select(*map(quoted, snapshot.schema.names))
        )

    def history(self) -> DataFrame:
        """Return one row per write with its version, operation, timestamp, row counts, metrics and inputs."""
        if not self.exists():
            raise TableNotFound(f"{self.name} does not exist")
        return self.spark.read.schema(_HISTORY_COLUMNS).json(
            escape_glob_paths([self.log_folder])
        )

    def create(
        self,
        schema: StructType,
        required: Sequence[str] = (),
        tombstone: str | None = None,
        open_flag: str | None = None,
    ) -> None:
        """Create an empty table if it does not exist.

        Subsequent writes fail on a null in a `required` column. Rows where the `tombstone` column is true
        are stored but hidden from `read`. Rows where the `open_flag` column is true are stored in
        a separate partition, which each append overwrites.
        """
        if not self.exists():
            partition_by = [open_flag] if open_flag else []
            initial = WriteRecord(
                partition_by=partition_by,
                required=required,
                tombstone=tombstone,
                open_flag=open_flag,
            )
            self.publish(initial, "create", schema, WriteOrigin())

    def adopt(self, path: str) -> WriteRecord:
        """Register existing unpartitioned Parquet data as the table's contents without copying it."""
        df = self.spark.read.parquet(path)
        row_count = df.count()
        base = _as_truncated(self.latest(), partition_by=())
        pending = replace(
            base,
            folder=self.storage.qualified(path),
            rows_written=row_count,
            row_count=row_count,
            metrics={},
        )
        return self.publish(pending, "overwrite", df.schema, WriteOrigin(files=[path]))

    def overwrite(
        self,
        df: DataFrame,
        origin: WriteOrigin = WriteOrigin(),
        tally: WriteMetricsSpec = WriteMetricsSpec(),
        *,
        operation: str = "overwrite",
        partition_by: Sequence[str] = (),
        unique_by: Sequence[str] = (),
    ) -> WriteRecord:
        """Overwrite the data, schema and partitioning. `operation` labels the write in the table history.

        `unique_by` declares a unique key, which is not enforced. It is recorded for this version only.
        """
        return self._write(
            _as_truncated(self.latest(), partition_by, unique_by),
            df,
            operation,
            origin,
            tally,
        )

    def append(
        self,
        df: DataFrame,
        origin: WriteOrigin = WriteOrigin(),
        tally: WriteMetricsSpec = WriteMetricsSpec(),
        *,
        operation: str = "append",
    ) -> WriteRecord:
        """Append rows. New columns are merged into the table schema without rewriting existing files."""
        return self._write(
            replace(self.latest(), unique_by=()), df, operation, origin, tally
        )

    def discard_earlier_versions(self) -> list[str]:
        """Delete this instance's folders that the current version does not use. Return those left by other runs."""
        referenced = set(self.folders(self.latest().version))
        self.storage.remove_own_folders(but=referenced)
        return [
            folder
            for folder in self.storage.glob(self.data_folder, "*")
            if folder not in referenced
        ]

    def publish(
        self,
        pending: WriteRecord,
        operation: str,
        schema: StructType,
        origin: WriteOrigin,
    ) -> WriteRecord:
        """Commit a write to the log. `pending` is the previous record updated with the new folder and counts."""
        record = replace(
            pending,
            version=pending.version + 1,
            operation=operation,
            written_at=datetime.now(timezone.utc).isoformat(),
            input_tables=list(origin.tables),
            input_files=list(origin.files),
            schema_json=merge_schemas(pending.schema, schema).json(),
            last_batches=pending.last_batches
            | ({origin.stream: origin.batch} if origin.stream else {}),
        )
        self.storage.publish_text(
            self._record_path(record.version), json.dumps(asdict(record))
        )
        self._records[record.version] = record
        _log.info(
            "%s version %d: %s wrote %d rows",
            self.name,
            record.version,
            operation,
            record.rows_written,
        )
        return record

    def _write(
        self,
        base: WriteRecord,
        df: DataFrame,
        operation: str,
        origin: WriteOrigin,
        tally: WriteMetricsSpec,
    ) -> WriteRecord:
        """Write `df` to a new folder, collecting row counts in the same pass, and commit on top of `base`."""
        if self.has_taken(origin):
            return self.latest()
        row_filter = F.lit(True) if tally.keep is None else tally.keep
        is_open = row_filter & F.col(base.open_flag) if base.open_flag else F.lit(False)
        observation = Observation()
        counts = F.array(
            *map(F.count_if, [row_filter, is_open, *tally.counts.values()])
        )
        df = (
            df.observe(observation, counts.alias("counts"))
            .filter(row_filter)
            .drop(*tally.helpers)
        )
        for name in base.required:
            df = df.withColumn(
                name,
                F.coalesce(name, F.raise_error(f"{self.name} refuses a null {name}")),
            )
        folder = self.storage.make_own_folder(f"{self.data_folder}/_write=")
        df.write.partitionBy(*base.partition_by).parquet(folder, mode="append")
        rows_written, open_rows, *metric_values = observation.get["counts"]
        pending = replace(
            base,
            folder=folder,
            rows_written=rows_written,
            metrics=dict(zip(tally.counts, metric_values)),
            row_count=base.row_count - base.open_rows + rows_written,
            open_rows=open_rows,
        )
        return self.publish(pending, operation, df.schema, origin)

    def _record_path(self, version: int) -> str:
        return f"{self.log_folder}/{version:010d}.json"


def origin_from_tables(*tables: Table) -> WriteOrigin:
    """Build the origin for a write derived from `tables`."""
    return WriteOrigin(tables=[table.name for table in tables])


def origin_from_current_version(source: Table) -> WriteOrigin:
    """Build an origin with the current version of `source` as its batch ID, so the target records it as processed."""
    return WriteOrigin(
        tables=[source.name], stream=source.folder, batch=source.latest().version
    )


def _as_truncated(
    record: WriteRecord, partition_by: Sequence[str], unique_by: Sequence[str] = ()
) -> WriteRecord:
    reset_fields = {"schema_json": StructType().json(), "row_count": 0, "open_rows": 0}
    return replace(
        record,
        since=record.version + 1,
        partition_by=partition_by,
        unique_by=unique_by,
        **reset_fields,
    )
