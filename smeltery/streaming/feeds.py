"""Micro-batch sources that tag each batch with an ID.

`foreachBatch` replays a batch if a run stops before it is committed to the checkpoint. Every batch
therefore carries a `WriteOrigin` that identifies it, and tables skip origins they have already
committed. This gives exactly-once semantics, even when one batch is written to several tables.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.schemas import create_empty_df
from smeltery.sinks.tables import WriteOrigin, Table
from smeltery.sources.loading import collect_paths
from smeltery.storage import escape_glob_paths

Transform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, WriteOrigin], object]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default Spark ignores files a week older than the newest one seen. Raise the limit so late files are not skipped.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class StreamFeed:
    """Feed of micro-batches from any streaming DataFrame."""

    stream: DataFrame

    def transform(self, step: Transform) -> "StreamFeed":
        """Return a new feed with the row-wise transformation `step` applied."""
        return StreamFeed(step(self.stream))

    def blank(self) -> DataFrame:
        """Return an empty DataFrame with the feed's schema, for creating targets before any data arrives."""
        return create_empty_df(self.stream.sparkSession, self.stream.schema)

    def drain(
        self, checkpoint: str, handler: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Call `handler` for each batch of data that has arrived since the last run with this `checkpoint`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a new checkpoint starts a new sequence of batch IDs.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(
                batch_df, WriteOrigin(stream=query_id or checkpoint, batch=batch_id)
            )

        writer = self.stream.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        writer.option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()


@dataclass(frozen=True)
class TableFeed:
    """Feed of the rows appended to a stored table.

    The stream reads the table's run log rather than its data folders, so it never sees files from a
    failed write or reprocesses compacted rows. With `one_by_one`, each append is a separate batch,
    regardless of backlog size. If rows were updated or deleted, the stream fails unless `rereads` is
    set. In that case it re-emits the whole table, which is suitable for idempotent consumers.
    """

    table: Table
    one_by_one: bool = False
    rereads: bool = False
    steps: tuple[Transform, ...] = ()

    def transform(self, step: Transform) -> "TableFeed":
        """Return a new feed with the row-wise transformation `step` applied."""
        return replace(self, steps=(*self.steps, step))

    def blank(self) -> DataFrame:
        """Return an empty DataFrame with the feed's schema, for creating targets before any data arrives."""
        return self._apply_steps(
            create_empty_df(self.table.spark, self.table.latest().schema)
        )

    def drain(self, checkpoint: str, handler: BatchHandler) -> None:
        """Call `handler` for each batch of rows appended since the last run with this `checkpoint`."""

        def process_log_files(paths: list[str], origin: WriteOrigin) -> None:
            versions = [
                int(path.rsplit("/", 1)[1].removesuffix(".json")) for path in paths
            ]
            for batch_versions in (
                [[version] for version in versions] if self.one_by_one else [versions]
            ):
                try:
                    batch_df = read_appended_rows(self.table, batch_versions)
                except NotAppendOnlyError:
                    if not self.rereads:
                        raise
                    batch_df = self.table.read(batch_versions[-1])
                if batch_df is not None:
                    handler(
                        self._apply_steps(batch_df),
                        replace(
                            origin, tables=[self.table.name], batch=batch_versions[-1]
                        ),
                    )

        process_new_files(
            self.table.spark, self.table.log_folder, checkpoint, process_log_files
        )

    def _apply_steps(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step(df)
        return df


Feed = StreamFeed | TableFeed


class NotAppendOnlyError(RuntimeError):
    """Raised when rows were updated or deleted in a table that is being read as a stream."""


def read_appended_rows(table: Table, versions: Sequence[int]) -> DataFrame | None:
    """Return the rows appended by `versions`, or None if there are none. `versions` must be in ascending order."""
    writes = [
        write for write in map(table.record, versions) if write.operation != "compact"
    ]
    for write in writes:
        if write.version > 0 and write.operation != "append":
            raise NotAppendOnlyError(
                f"Version {write.version} of {table.name} is a {write.operation}, not an append"
            )
    non_empty_versions = [write.version for write in writes if write.rows_written]
    return table.scan(non_empty_versions, writes[-1]) if non_empty_versions else None


def create_parquet_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    max_files_per_batch: int | None = None,
) -> StreamFeed:
    """Create a feed from a Parquet file or a folder that receives new files. An empty folder requires a `schema`."""
    # The file source requires a folder or a glob pattern. Braces turn a single file name into a pattern.
    parent, name = escape_glob_paths([path.rstrip("/")])[0].rsplit("/", 1)
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema).options(
        **_file_stream_options(max_files_per_batch)
    )
    return StreamFeed(reader.parquet(f"{parent}/{{{name}}}"))


def process_new_files(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    handler: Callable[[list[str], WriteOrigin], object],
    max_files_per_batch: int | None = None,
) -> None:
    """Call `handler` with the paths of new files under `folder`. The stream lists the files without opening them."""
    listing_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, **_file_stream_options(max_files_per_batch))
        .load(escape_glob_paths([folder])[0])
    )
    StreamFeed(listing_df.select("path")).drain(
        checkpoint, lambda files_df, origin: handler(collect_paths(files_df), origin)
    )


def _file_stream_options(max_files_per_batch: int | None) -> dict[str, str]:
    return _MAX_FILE_AGE_OPTIONS | (
        {"maxFilesPerTrigger": str(max_files_per_batch)} if max_files_per_batch else {}
    )
