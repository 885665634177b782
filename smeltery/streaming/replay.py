"""Replay archived input one delivery at a time.

Use this to rebuild tables from scratch or to test a modified job against real historical input.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from smeltery.execution import new_scratch_path
from smeltery.sources.archive import with_file_metadata
from smeltery.storage import Storage
from smeltery.streaming.feeds import StreamFeed, create_parquet_feed

_DELIVERY_COLUMN = "_delivery"


class Replay(ABC):
    """Base class that stages the output of `writer` in shared storage in one pass and moves it to `folder` on demand."""

    def __init__(self, spark: SparkSession, folder: str, writer: DataFrameWriter):
        self.folder = folder
        self._storage = Storage(spark)
        self._waiting = new_scratch_path(spark)
        writer.save(self._waiting)
        self._storage.make_folder(folder)
        self.deliveries = sorted(
            int(_value(path))
            for path in self._storage.glob(self._waiting, f"{_DELIVERY_COLUMN}=*")
        )

    def land(self, delivery_no: int | None = None) -> None:
        """Move one staged delivery into the landing folder, or all remaining ones if `delivery_no` is None."""
        with ThreadPoolExecutor(16) as pool:
            moves = self._moves(
                f"{_DELIVERY_COLUMN}={'*' if delivery_no is None else delivery_no}"
            )
            list(pool.map(self._storage.move, moves, moves.values()))

    @abstractmethod
    def _moves(self, partition_glob: str) -> dict[str, str]:
        """Map each staged file under `partition_glob` to its destination path."""


class FileReplay(Replay):
    """Rebuilds the original text files from `sources.archive` lines, with one subfolder per delivery.

    A text file must be written sequentially, so each is handled by a single task whose sort may spill to disk.
    """

    def __init__(self, lines_df: DataFrame, folder: str):
        partition_cols = [_DELIVERY_COLUMN, "file_name"]
        sorted_df = (
            with_file_metadata(lines_df)
            .withColumnRenamed("delivery_no", _DELIVERY_COLUMN)
            .repartition(*partition_cols)
            .sortWithinPartitions(*partition_cols, "line_no")
            .select(*partition_cols, "line_text")
        )
        writer = (
            sorted_df.write.format("text")
            .partitionBy(*partition_cols)
            .option("maxRecordsPerFile", 0)
        )
        super().__init__(lines_df.sparkSession, folder, writer)

    def _moves(self, partition_glob: str) -> dict[str, str]:
        staged_paths = self._storage.glob(self._waiting, f"{partition_glob}/*/part-*")
        return {
            path: f"{self.folder}/delivery-{'/'.join(map(_value, path.split('/')[-3:-1]))}"
            for path in staged_paths
        }


class TableReplay(Replay):
    """Partitions `rows` into Parquet deliveries by the integer expression `delivery_col`."""

    def __init__(self, rows: DataFrame, folder: str, delivery_col: Column):
        self._rows = rows
        writer = (
            rows.withColumn(_DELIVERY_COLUMN, delivery_col)
            .write.format("parquet")
            .partitionBy(_DELIVERY_COLUMN)
        )
        super().__init__(rows.sparkSession, folder, writer)

    def feed(self) -> StreamFeed:
        """Return a streaming feed that reads deliveries from the landing folder."""
        return create_parquet_feed(
            self._rows.sparkSession, self.folder, self._rows.schema
        )

    def _moves(self, partition_glob: str) -> dict[str, str]:
        staged_paths = self._storage.glob(self._waiting, f"{partition_glob}/part-*")
        return {
            path: f"{self.folder}/delivery{_value(path).replace('/', '-')}"
            for path in staged_paths
        }


def replay_deliveries(job: Callable[[], object], *replays: Replay) -> None:
    """Replay deliveries in order, running `job` after each. If there are no deliveries, run `job` once."""
    for delivery_no in sorted(
        {number for replay in replays for number in replay.deliveries}
    ) or [None]:
        for replay in replays:
            replay.land(delivery_no)
        job()


def _value(partition_folder: str) -> str:
    return unquote(partition_folder.rsplit("=", 1)[1])
