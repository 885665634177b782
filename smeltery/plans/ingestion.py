"""Ingestion and profiling of the archived order, event and CDC files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.execution import run_in_parallel, settle
from smeltery.functions.columns import file_name
from smeltery.jobs import bronze, names
from smeltery.operators.shaping import conform_to_schema, union_with_label
from smeltery.plans.extract import Extract
from smeltery.retail import events, formats
from smeltery.schemas import add_fields, get_leaf_paths, load_schema, save_schema
from smeltery.sinks.namespaces import Namespace
from smeltery.sources import archive, loading
from smeltery.sources.delimited import preview_raw_rows
from smeltery.sources.inference import TYPES
from smeltery.sources.provenance import (
    RESERVED_NAMES,
    SOURCE_FILE,
    get_data_schema,
    count_field_values,
    rescued_values,
    was_rescued,
)
from smeltery.streaming.replay import replay_deliveries


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order files one delivery at a time and return the Bronze table.

    Files may add, omit or reorder columns. `is_rescued` flags rows with a value that does not match its column type.
    """
    bronze_df = _ingest(
        Extract(spark, data_dir), "order_file_lines", bronze.ingest_orders
    )[names.BRONZE_ORDERS].read()
    schema = formats.ORDER_WITH_DISCOUNT_SCHEMA
    return conform_to_schema(bronze_df, schema).select(
        *schema.names, *_ingest_metadata_columns(schema)
    )


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event files one delivery at a time and return the flattened Bronze table.

    `is_rescued` flags lines that have a type mismatch or are not JSON objects.
    """
    bronze_df = _ingest(
        Extract(spark, data_dir), "event_file_lines", bronze.ingest_events
    )[names.BRONZE_EVENTS].read()
    return events.flat_events(bronze_df).select(
        *events.FLAT_EVENT_SCHEMA.names, *_ingest_metadata_columns(formats.EVENT_SCHEMA)
    )


def ingest_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CDC files one delivery at a time and return the Bronze table with columns named by field path."""
    bronze_df = _ingest(
        Extract(spark, data_dir), "change_file_lines", bronze.ingest_changes
    )[names.BRONZE_CHANGES].read()
    flat_columns = [
        bronze_df[path].alias(path.replace(".", "_"))
        for path in get_leaf_paths(formats.CHANGE_SCHEMA)
    ]
    return bronze_df.select(
        *flat_columns, *_ingest_metadata_columns(formats.CHANGE_SCHEMA)
    )


def refresh_typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fixed-schema orders table after each delivery and return it."""
    target = _ingest(
        Extract(spark, data_dir), "order_file_lines", bronze.refresh_typed_orders
    )
    return _with_file_name(target[names.TYPED_ORDERS].read()).select(
        *formats.ORDER.names, SOURCE_FILE
    )


def snapshot_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a flattened snapshot of all event files and return it."""
    extract = Extract(spark, data_dir)
    target = extract.workspace()
    bronze.snapshot_events(extract.landed("event_file_lines"), target)
    return _with_file_name(target[names.EVENT_SNAPSHOT].read())


def load_new_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load new order files and return per-run metrics from the table history.

    The load runs after each delivery, then once more with no new files.
    """
    extract = Extract(spark, data_dir)
    replay = extract.replay_files("order_file_lines")
    target = extract.workspace()
    runs = []
    for delivery in [*replay.deliveries, None]:
        replay.land(delivery)
        runs.append(bronze.load_orders(replay.folder, target))

    table = target[names.LOADED_ORDERS]
    file_counts_df = (
        loading.get_loaded_files(table)
        .groupBy("version")
        .agg(F.count("*").alias("files_loaded"))
    )
    column_counts = F.lit([len(get_data_schema(run.schema)) for run in runs])
    run_no = F.col("version").cast("int")
    return (
        table.history()
        .filter("operation = 'append'")
        .join(file_counts_df, "version", "left")
        .fillna({"files_loaded": 0})
        .select(
            run_no.alias("run_no"),
            "files_loaded",
            (
                F.sum("files_loaded").over(Window.orderBy("version"))
                - F.col("files_loaded")
            ).alias("files_skipped"),
            F.col("rows_written").alias("rows_loaded"),
            F.col("row_count").alias("table_rows"),
            F.element_at(column_counts, run_no).alias("table_columns"),
        )
    )


def preview_order_files(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Preview a few rows of the order files as raw strings, without loading them into a table."""
    paths = loading.collect_paths(
        loading.list_files(spark, Extract(spark, data_dir).landed("order_file_lines"))
    )
    return preview_raw_rows(
        spark, paths, formats.ORDER_SEPARATOR, formats.ORDER.names, rows
    )


def rescued_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order values that do not match their column type, by file, column and raw value."""
    paths = loading.collect_paths(
        loading.list_files(spark, Extract(spark, data_dir).landed("order_file_lines"))
    )
    rescued_df = _with_file_name(rescued_values(formats.ORDER_FILES.read(spark, paths)))
    return rescued_df.groupBy(rescued_df.columns).agg(F.count("*").alias("cells"))


def order_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, missing and reordered columns for each order file.

    Ingestion handles all three silently, so use this report to detect upstream schema drift.
    """
    return archive.detect_header_drift(
        Extract(spark, data_dir).read("order_file_lines"), formats.ORDER_SEPARATOR
    )


def infer_order_file_types(
    spark: SparkSession, data_dir: str, schema_location: str | None = None
) -> DataFrame:
    """Infer the column types of the order files and report how they widen across deliveries.

    The merged schema is saved for later loads, by default at the extract's `schema_location`.
    """
    extract = Extract(spark, data_dir)
    types_df = settle(
        archive.infer_column_types(
            extract.read("order_file_lines"), formats.ORDER_SEPARATOR
        )
    )
    final_types_df = types_df.groupBy(F.array("column_name")).agg(
        F.max_by("merged_type", "delivery_no")
    )
    _save_inferred_schema(
        final_types_df, schema_location or extract.schema_location("order_file_lines")
    )
    return types_df


def infer_event_file_schema(
    spark: SparkSession, data_dir: str, schema_location: str | None = None
) -> DataFrame:
    """Return the inferred type of each event field, before and after applying schema hints.

    The schema with hints applied is saved for later loads, by default at the extract's `schema_location`.
    """
    extract = Extract(spark, data_dir)
    types_df = archive.infer_json_field_types(
        extract.read("event_file_lines"), formats.EVENT_HINTS
    )
    _save_inferred_schema(
        types_df.select("path", "final_type"),
        schema_location or extract.schema_location("event_file_lines"),
    )
    return types_df.drop("path")


def load_with_saved_schema(
    spark: SparkSession, data_dir: str, **schema_locations: str
) -> DataFrame:
    """Load order and event files using saved schemas and report each field's type, first delivery and rescued count.

    The `orders` and `events` keyword arguments give the initial schema locations; by default both schemas start empty.
    """
    extract = Extract(spark, data_dir)
    target = extract.workspace()

    def load_dataset(dataset: str, archive_name: str, table_name: str) -> DataFrame:
        replay = extract.replay_files(archive_name)
        table = target[table_name]
        first_seen = {}
        location = schema_locations.get(dataset, f"{table.folder}/schemas")
        for delivery in replay.deliveries or [None]:
            replay.land(delivery)
            bronze.ingest_with_saved_schema(
                replay.folder, location, formats.INFERRED_FILES[dataset], table
            )
            first_seen = (
                dict.fromkeys(get_leaf_paths(load_schema(spark, location)), delivery)
                | first_seen
            )
        added_in = F.map_from_arrays(
            F.lit(list(first_seen)), F.lit(list(first_seen.values()))
        ).cast("map<string, int>")
        field_stats_df = count_field_values(table.read()).withColumn(
            "added_in", added_in[F.col("field_path")]
        )
        return field_stats_df.select(
            "field_path", "saved_type", "added_in", "stored_values", "rescued_values"
        )

    order_stats_df, event_stats_df = run_in_parallel(
        spark,
        lambda: load_dataset("orders", "order_file_lines", names.BRONZE_ORDERS),
        lambda: load_dataset("events", "event_file_lines", names.BRONZE_EVENTS),
    )
    return union_with_label(
        {"orders": order_stats_df, "events": event_stats_df}, "dataset"
    )


def _ingest(
    extract: Extract, archive_name: str, job: Callable[[str, Namespace], object]
) -> Namespace:
    replay = extract.replay_files(archive_name)
    target = extract.workspace()
    replay_deliveries(lambda: job(replay.folder, target), replay)
    return target


def _ingest_metadata_columns(expected_schema: StructType) -> list[Column]:
    return [
        was_rescued(expected_schema).alias("is_rescued"),
        file_name(SOURCE_FILE).alias(SOURCE_FILE),
    ]


def _with_file_name(rows: DataFrame) -> DataFrame:
    return rows.withColumn(SOURCE_FILE, file_name(SOURCE_FILE))


def _save_inferred_schema(fields: DataFrame, location: str) -> None:
    """Build a schema from (path, type name) rows and save it to `location`."""
    field_types = {
        tuple(path): TYPES[type_name] for path, type_name in sorted(fields.collect())
    }
    save_schema(
        fields.sparkSession,
        location,
        add_fields(StructType(), field_types, RESERVED_NAMES),
    )
