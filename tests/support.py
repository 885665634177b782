"""Helpers for building test data and comparing results."""

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from smeltery.retail.formats import ORDER
from smeltery.sources.provenance import INGESTED_AT


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def second(epoch_seconds):
    """Convert epoch seconds to a UTC datetime, passing None through."""
    return (
        None
        if epoch_seconds is None
        else datetime.fromtimestamp(epoch_seconds, timezone.utc)
    )


def make_arrow_table(schema_ddl, rows):
    """Build an Arrow table from a DDL schema and tuple or dict rows. Missing dict keys become null."""
    schema = to_arrow_schema(DataType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, schema_ddl, rows):
    return spark.createDataFrame(make_arrow_table(schema_ddl, rows))


def raw_orders(spark: SparkSession, columns, *lines):
    """Build Bronze orders from valid defaults. Each line overrides the space-separated `columns`; `-` means null."""
    defaults = {
        "customer_id": "C",
        "quantity": "1",
        "total_amount": "10",
        "order_date": "2026-01-01",
        "status": "shipped",
    }
    rows = []
    for index, line in enumerate(lines):
        overrides = {
            name: None if value == "-" else value
            for name, value in zip(columns.split(), line.split(), strict=True)
        }
        ingested_at = parse_utc(overrides.pop("loaded", "2026-01-01"))
        rows.append(
            {"order_id": f"O{index}", **defaults, **overrides, INGESTED_AT: ingested_at}
        )
    return make_df(
        spark,
        ", ".join(
            [*(f"{name} string" for name in ORDER.names), f"{INGESTED_AT} timestamp"]
        ),
        rows,
    )


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as tuples, preserving row order and normalizing timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows_equal(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_counts, expected_counts = (
        Counter(rows if isinstance(rows, list) else collect_tuples(rows))
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def evaluate_column_function(spark, function, data_type, values):
    """Apply a column function to `values` of SQL type `data_type` and return the results as a list."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_tuples(df.select(function(F.col("value"))))]


def run_duckdb_query(sql, data_dir):
    """Run `sql` in DuckDB against an extract's Parquet files and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def land(landing_dir, filename, *lines):
    """Write a text file to a landing directory and return its path."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / filename).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(landing_dir / filename)


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition of `df`."""
    partition_sizes = Counter(
        row[0] for row in collect_tuples(df.select(F.spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return "NaN" if value != value else value
