"""Readers for delimited text files that resolve columns by header name.

Spark applies an explicit schema by position, so a file with reordered columns would silently swap
values. This module reads all files positionally in one splittable CSV scan, then maps positions to
columns through a per-file lookup table. The query plan is the same for two layouts as for thousands.
"""

import csv
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from smeltery.execution import first_row_per_partition
from smeltery.functions.columns import let, quoted
from smeltery.functions.conversion import convert
from smeltery.operators.joins import Lookup
from smeltery.operators.shaping import conform_to_schema
from smeltery.schemas import add_fields, create_empty_df, sent_name, merge_schemas
from smeltery.sources import provenance
from smeltery.sources.inference import TYPES, profile_text_values, infer_type_name
from smeltery.storage import escape_glob_paths

# A line is non-blank if it has a character above U+0020 (space); Spark's CSV reader skips all other lines.
NOT_BLANK = r"[^\x00-\x20]"
# Force one partition per file, so that files are neither split nor combined.
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

Header = tuple[str, ...]


def split_line(line: Column, separator: str, num_columns: int) -> Column:
    """Split a line into an array that includes at least its first `num_columns` cells, where present.

    Empty cells become null or an empty string. Only lines containing a quote need the CSV parser;
    the rest use a plain split.
    """
    column_names = [f"c{position}" for position in range(num_columns)]
    record = F.from_csv(
        line,
        ", ".join(f"{name} string" for name in column_names),
        _csv_options(separator),
    )
    parsed_cells = let(
        record, lambda cells: F.array(*(cells[name] for name in column_names))
    )
    return F.when(line.contains('"'), parsed_cells).otherwise(
        F.split(line, re.escape(separator))
    )


def read_file_headers(
    spark: SparkSession, files: Sequence[str], separator: str
) -> dict[str, Header]:
    """Return each file's header (its first non-blank line), keyed by file URL. Blank files are omitted."""
    header_lines = sorted(_read_first_lines(spark, files))
    return {
        url: tuple(next(csv.reader([line], delimiter=separator)))
        for url, line in header_lines
    }


def read_raw_rows(
    spark: SparkSession,
    files: Sequence[str],
    separator: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Read all data rows as strings, with file metadata. `columns` are included even if no file has them."""
    base_schema = StructType([StructField(name, StringType()) for name in columns])
    return _scan_files(
        spark, read_file_headers(spark, files, separator), separator, base_schema
    )


def preview_raw_rows(
    spark: SparkSession,
    files: Sequence[str],
    separator: str,
    columns: Sequence[str],
    rows: int,
) -> DataFrame:
    """Return `columns` for up to `rows` rows, opening more files only while the limit has not been reached."""
    num_files = 1
    while True:
        preview_df = (
            read_raw_rows(spark, files[:num_files], separator, columns)
            .select(*map(quoted, columns))
            .limit(rows)
        )
        if num_files >= len(files) or len(preview_df.head(rows)) == rows:
            return preview_df
        num_files *= 4


@dataclass(frozen=True)
class EvolvingDelimitedFormat:
    """Delimited file format with schema evolution: columns may be added, removed or reordered.

    A column's type is fixed when it first appears, from `hints` or otherwise by inference. Later values
    that fail conversion become null and are preserved in `_rescued_data`.
    """

    separator: str = ","
    hints: StructType = field(default_factory=StructType)

    def initial_schema(self) -> StructType:
        """Return the table schema before any file is loaded."""
        return StructType(
            [provenance.RESCUED_DATA_FIELD, *provenance.INGEST_METADATA_FIELDS]
        )

    def read(
        self, spark: SparkSession, files: Sequence[str], known: StructType | None = None
    ) -> DataFrame:
        """Read `files` as typed rows with the `known` columns plus any new columns in the files."""
        known = known or StructType()
        headers = read_file_headers(spark, files, self.separator)
        source_names = {name for header in headers.values() for name in header}
        base_schema = merge_schemas(known, self.hints)
        raw_df = _scan_files(spark, headers, self.separator, base_schema)
        columns = [
            column
            for column in provenance.get_data_schema(raw_df.schema)
            if column.name in known.names or sent_name(column) in source_names
        ]
        column_types = {column.name: column.dataType for column in base_schema}
        column_types |= _infer_types(
            raw_df,
            [column.name for column in columns if column.name not in column_types],
        )

        typed_columns, rescued_columns = [], {}
        for column in columns:
            if column_types[column.name] == StringType():
                typed_columns.append(quoted(column.name))
            else:
                raw_value = F.col(quoted(column.name))
                value = convert(raw_value, column_types[column.name])
                typed_columns.append(value.alias(column.name, metadata=column.metadata))
                rescued_columns[column.name] = F.when(value.isNull(), raw_value)
        return raw_df.select(
            *typed_columns,
            provenance.build_rescued_data(rescued_columns),
            provenance.SOURCE_FILE,
            provenance.FILE_MODIFIED_AT,
        )


@dataclass(frozen=True)
class FixedDelimitedFormat:
    """Delimited file format that reads only `columns`. Invalid values become null, or fail the load if `strict`."""

    separator: str
    columns: StructType
    strict: bool = False

    def initial_schema(self) -> StructType:
        """Return the fixed table schema."""
        return StructType([*self.columns, *provenance.INGEST_METADATA_FIELDS])

    def read(
        self, spark: SparkSession, files: Sequence[str], known: StructType | None = None
    ) -> DataFrame:
        """Read `files` as typed rows. `known` is ignored."""
        raw_df = read_raw_rows(spark, files, self.separator, self.columns.names)
        output_columns = [
            *map(quoted, self.columns.names),
            provenance.SOURCE_FILE,
            provenance.FILE_MODIFIED_AT,
        ]
        return conform_to_schema(raw_df, self.columns, strict=self.strict).select(
            output_columns
        )


def _csv_options(separator: str) -> dict[str, str]:
    """Return CSV options in which quotes are escaped by doubling and backslashes are literal."""
    return {"sep": separator, "escape": '"'}


def _read_first_lines(spark: SparkSession, files: Sequence[str]) -> list[Row]:
    """Collect each file's path and first non-blank line. Each task stops reading at that line."""
    session = spark.newSession()
    storage_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if name.startswith("fs.")
    }
    for name, value in (storage_conf | _ONE_TASK_PER_FILE).items():
        session.conf.set(name, value)
    lines_df = session.read.text(
        escape_glob_paths(files), recursiveFileLookup=True
    ).filter(F.col("value").rlike(NOT_BLANK))
    return first_row_per_partition(
        lines_df.select("_metadata.file_path", "value")
    ).collect()


def _scan_files(
    spark: SparkSession,
    headers: Mapping[str, Header],
    separator: str,
    base_schema: StructType,
) -> DataFrame:
    header_fields = {
        (name,): StringType() for header in headers.values() for name in header
    }
    columns = {
        sent_name(column): StructField(
            column.name, StringType(), metadata=column.metadata
        )
        for column in add_fields(base_schema, header_fields, provenance.RESERVED_NAMES)
    }
    if not headers:
        return create_empty_df(
            spark, StructType([*columns.values(), *provenance.FILE_METADATA_FIELDS])
        )
    # Spark logs a warning for each file whose header differs from these names; they have no other effect.
    widest_header = max(headers.values(), key=len)
    positional_schema = StructType()
    for position, name in enumerate(widest_header):
        positional_schema.add(
            (
                columns[name].name
                if widest_header.index(name) == position
                else f"_repeat_{position}"
            ),
            StringType(),
        )
    reader = spark.read.schema(positional_schema).options(**_csv_options(separator))
    raw_df = reader.csv(
        escape_glob_paths(map(unquote, headers)), header=True, recursiveFileLookup=True
    )
    cells_expr = f"array({', '.join(map(quoted, positional_schema.names))}) AS cells"
    cells_df = _with_column_positions(
        raw_df.selectExpr(cells_expr, *provenance.FILE_METADATA_EXPRESSIONS),
        headers,
        list(columns),
    )
    resolved_columns = (
        F.expr(f"get(cells, positions[{index}])").alias(
            column.name, metadata=column.metadata
        )
        for index, column in enumerate(columns.values())
    )
    return cells_df.select(
        *resolved_columns, provenance.SOURCE_FILE, provenance.FILE_MODIFIED_AT
    )


def _with_column_positions(
    df: DataFrame, headers: Mapping[str, Header], column_names: Sequence[str]
) -> DataFrame:
    """Add a `positions` array with the first index of each column in the source file's header, or -1 if absent."""
    positions_by_header = {
        header: [header.index(name) if name in header else -1 for name in column_names]
        for header in set(headers.values())
    }
    lookup_rows = [
        (url, positions_by_header[header]) for url, header in headers.items()
    ]
    if len(positions_by_header) == 1:
        # Literal positions allow constant folding and column pruning, so Spark parses only the cells in use.
        return df.withColumn("positions", F.lit(lookup_rows[0][1]))
    lookup_df = df.sparkSession.createDataFrame(
        lookup_rows, f"{provenance.SOURCE_FILE} string, positions array<int>"
    )
    return Lookup(lookup_df, [provenance.SOURCE_FILE]).attach(df)


def _infer_types(raw_df: DataFrame, column_names: Sequence[str]) -> dict[str, DataType]:
    if not column_names:
        return {}
    profile_df = profile_text_values(
        raw_df.unpivot([], list(map(quoted, column_names)), "name", "cell"), ["name"]
    )
    inferred_types = dict(
        profile_df.select("name", infer_type_name("type_bits")).collect()
    )
    return {name: TYPES[inferred_types.get(name, "string")] for name in column_names}
