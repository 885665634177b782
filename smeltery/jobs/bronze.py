"""Raw file ingestion. Bronze retains every input line, including duplicates and malformed records.

`loaded` is another namespace that ingests the same directory. Data it has already parsed is copied, not reparsed.
"""

from smeltery.execution import run_in_parallel
from smeltery.jobs import names
from smeltery.retail import formats
from smeltery.sinks.namespaces import Namespace
from smeltery.sinks.tables import WriteOrigin, Table, WriteRecord
from smeltery.sources.delimited import FixedDelimitedFormat
from smeltery.sources.json_lines import parse_lines, read_lines
from smeltery.sources.loading import (
    TableBackedFormat,
    FileFormat,
    SavedSchemaFormat,
    list_files,
    load_new_files,
    collect_paths,
)
from smeltery.sources.provenance import SOURCE_FILE
from smeltery.streaming.ingest import ingest_files

# Maps each event snapshot column to its field path in the source event.
_SNAPSHOT_COLUMNS = {
    "event_id": "event_id",
    "event_type": "event_type",
    "event_time": "event_time",
    "platform": "platform",
    "user_id": "user.user_id",
    "device_type": "user.device_type",
    "product_id": "product.product_id",
    "product_price": "product.price",
}


def ingest_orders(
    folder: str, target: Namespace, loaded: Namespace | None = None
) -> None:
    """Append new order files to Bronze, evolving the schema for new columns and rescuing type-mismatched values."""
    _ingest(names.BRONZE_ORDERS, formats.ORDER_FILES, folder, target, loaded)


def ingest_events(
    folder: str, target: Namespace, loaded: Namespace | None = None
) -> None:
    """Append new event files to Bronze, keeping `user` and `product` nested."""
    _ingest(names.BRONZE_EVENTS, formats.EVENT_FILES, folder, target, loaded)


def ingest_orders_and_events(sources: names.Sources, target: Namespace) -> None:
    """Ingest orders and events, the two Bronze inputs to Silver, in parallel."""
    run_in_parallel(
        target.spark,
        lambda: ingest_orders(sources.orders, target),
        lambda: ingest_events(sources.events, target),
    )


def ingest_changes(
    folder: str, target: Namespace, loaded: Namespace | None = None
) -> None:
    """Append new CDC files to Bronze, preserving the full change envelopes."""
    _ingest(names.BRONZE_CHANGES, formats.CHANGE_FILES, folder, target, loaded)


def refresh_typed_orders(
    folder: str, target: Namespace, *, strict: bool = False
) -> None:
    """Append new order files to a fixed-schema table, for consumers that cannot handle schema evolution.

    If `strict` is set, a type mismatch fails the refresh and no rows are loaded.
    """
    ingest_files(
        target[names.TYPED_ORDERS],
        folder,
        FixedDelimitedFormat(formats.ORDER_SEPARATOR, formats.ORDER, strict),
    )


def load_orders(folder: str, target: Namespace) -> WriteRecord:
    """Batch-load new order files into a table with a fully inferred schema."""
    return load_new_files(
        target[names.LOADED_ORDERS], folder, formats.INFERRED_FILES["orders"]
    )


def ingest_with_saved_schema(
    folder: str, schema_location: str, hinted_format: FileFormat, table: Table
) -> None:
    """Append new files to `table` using the schema at `schema_location`, adding any new fields to that schema."""
    ingest_files(table, folder, SavedSchemaFormat(hinted_format, schema_location))


def snapshot_events(folder: str, target: Namespace) -> WriteRecord:
    """Overwrite the event snapshot table with a flattened subset of fields from all event files."""
    files = collect_paths(list_files(target.spark, folder))
    events_df = parse_lines(read_lines(target.spark, files), formats.EVENT_SCHEMA)
    flat_df = events_df.select(
        *(events_df[path].alias(name) for name, path in _SNAPSHOT_COLUMNS.items()),
        SOURCE_FILE
    )
    return target[names.EVENT_SNAPSHOT].overwrite(flat_df, WriteOrigin(files=[folder]))


def _ingest(
    name: str,
    file_format: FileFormat,
    folder: str,
    target: Namespace,
    loaded: Namespace | None,
) -> None:
    ingest_files(
        target[name],
        folder,
        file_format if loaded is None else TableBackedFormat(file_format, loaded[name]),
    )
