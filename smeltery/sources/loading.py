"""Incremental batch loading that ingests each landed file exactly once."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.schemas import load_schema, save_schema, merge_schemas
from smeltery.sinks.tables import WriteOrigin, Table, WriteRecord
from smeltery.sources.provenance import INGESTED_AT, get_data_schema
from smeltery.storage import escape_glob_paths


class FileFormat(Protocol):
    """Interface for reading files into a DataFrame.

    Implemented by `EvolvingDelimitedFormat`, `FixedDelimitedFormat`, `JsonLinesFormat`,
    `SavedSchemaFormat` and `TableBackedFormat`.
    """

    def initial_schema(self) -> StructType:
        """Return the table schema before any file is loaded."""

    def read(
        self, spark: SparkSession, files: Sequence[str], known: StructType
    ) -> DataFrame:
        """Read `files`, adding file path and modification time. `known` holds the fields typed by earlier loads."""


@dataclass(frozen=True)
class SavedSchemaFormat:
    """Wrapper for `file_format` that applies the schema saved in the `location` folder and adds new fields to it."""

    file_format: FileFormat
    location: str

    def initial_schema(self) -> StructType:
        """Return the table schema before any file is loaded."""
        return self.file_format.initial_schema()

    def read(
        self, spark: SparkSession, files: Sequence[str], known: StructType
    ) -> DataFrame:
        """Read `files`. The schema is saved before any rows are written, so a retried load uses the same types."""
        saved_schema = merge_schemas(load_schema(spark, self.location), known)
        df = self.file_format.read(spark, files, saved_schema)
        save_schema(
            spark,
            self.location,
            merge_schemas(saved_schema, get_data_schema(df.schema)),
        )
        return df


@dataclass(frozen=True)
class TableBackedFormat:
    """Wrapper that avoids reparsing files by reusing an identical load from `table`, which also uses `file_format`."""

    file_format: FileFormat
    table: Table

    def initial_schema(self) -> StructType:
        """Return the table schema before any file is loaded."""
        return self.file_format.initial_schema()

    def read(
        self, spark: SparkSession, files: Sequence[str], known: StructType
    ) -> DataFrame:
        """Read `files`, reusing a load only if its file list and `known` schema match, since both affect the types."""
        latest_write = self.table.latest()
        # Data folders that predate the table's last rewrite may have been deleted.
        for write in map(
            self.table.record, range(latest_write.version, latest_write.since, -1)
        ):
            has_same_files = write.rows_written and write.input_files == list(files)
            if (
                has_same_files
                and get_data_schema(self.table.record(write.version - 1).schema)
                == known
            ):
                return self.table.scan([write.version], write).drop(INGESTED_AT)
        return self.file_format.read(spark, files, known)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of each non-empty file in `folder`, skipping names that start with `_` or `.`."""
    return spark.read.load(
        escape_glob_paths([folder]), format="binaryFile", recursiveFileLookup=True
    ).select("path")


def collect_paths(files_df: DataFrame) -> list[str]:
    """Collect the `path` column into a sorted list that can be passed to Spark's readers."""
    return sorted(row.path for row in files_df.collect())


def get_loaded_files(table: Table) -> DataFrame:
    """Return the `path` of every file loaded into `table` and the `version` that loaded it."""
    return table.history().select("version", F.explode("input_files").alias("path"))


def append_files(
    table: Table,
    files: Sequence[str],
    file_format: FileFormat,
    origin: WriteOrigin = WriteOrigin(),
) -> WriteRecord:
    """Append the rows of `files` with a single ingestion timestamp.

    The rows, evolved schema and file names are committed atomically.
    """
    if table.has_taken(origin):
        return table.latest()
    df = file_format.read(table.spark, files, get_data_schema(table.latest().schema))
    return table.append(
        df.withColumn(INGESTED_AT, F.lit(datetime.now(timezone.utc))),
        replace(origin, files=files),
    )


def load_new_files(table: Table, folder: str, file_format: FileFormat) -> WriteRecord:
    """Append the files under `folder` that are not yet in the table's history. No checkpoint is needed."""
    table.create(file_format.initial_schema())
    new_files_df = list_files(table.spark, folder).join(
        get_loaded_files(table), "path", "left_anti"
    )
    return append_files(table, collect_paths(new_files_df), file_format)
