"""Execution utilities: shared scratch space, reliable checkpoints, observed metrics and concurrent jobs."""

import tempfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from smeltery.storage import Storage, escape_glob_paths


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="smeltery-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory. Its contents are deleted when the application exits."""
    return f"{Storage(spark).make_transient_folder(get_shared_dir(spark))}/work"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_as_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` to scratch space as Parquet and read it back.

    Prefer this to `settle` for large results: the data is compressed, and downstream steps read only what they need.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(*escape_glob_paths([path]))


def settle(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint `df` and return it with the value of the aggregate `metric`, computed in the same pass."""
    observation = Observation()
    checkpointed_df = settle(df.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"]


def first_row_per_partition(df: DataFrame) -> DataFrame:
    """Keep one row per partition using the `LocalLimit` of `limit(1)`, which the DataFrame API does not expose."""
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.logicalPlan().child()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit
        ),
        spark,
    )


@dataclass(frozen=True)
class WriteMetricsSpec:
    """Metrics to collect during a write, avoiding a second pass over the data.

    `counts` maps metric names to predicates, each counted over all rows. After counting, rows that
    fail the `keep` filter and the columns in `helpers` are dropped from the output.
    """

    counts: Mapping[str, Column] = field(default_factory=dict)
    keep: Column | None = None
    helpers: Sequence[str] = ()


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
