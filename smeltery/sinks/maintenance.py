"""Table maintenance: compaction and version comparison."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.layout import cluster, z_order
from smeltery.operators.shaping import union_by_name
from smeltery.sinks.tables import Table, WriteRecord
from smeltery.sinks.updates import rewrite

TARGET_FILE_BYTES = 256 * 2**20


def get_table_size_bytes(table: Table) -> int:
    """Return the total size in bytes of the current version's data folders."""
    return sum(map(table.storage.size, table.folders(table.latest().version)))


def compact(
    table: Table,
    cluster_by: Sequence[Column],
    id_cols: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    *,
    interleave: bool = False,
) -> WriteRecord:
    """Compact the table into files near the target size, sorted on `cluster_by` or, with `interleave`, Z-ordered.

    `id_cols` are the columns that uniquely identify a row. Data that fits in one file is sorted without Z-ordering.
    """
    num_files = max(1, math.ceil(get_table_size_bytes(table) / target_file_bytes))
    apply_layout = z_order if interleave and num_files > 1 else cluster
    return rewrite(
        table,
        lambda df: apply_layout(df, cluster_by, num_files, id_cols),
        operation="compact",
    )


def get_row_change_counts(table: Table) -> DataFrame:
    """Return `operation`, `rows_inserted` and `rows_updated` per `version`. Both counts are zero for compactions."""
    return table.history().selectExpr(
        "version",
        "operation",
        "if(operation IN ('overwrite', 'append'), rows_written, coalesce(metrics.inserted, 0)) AS rows_inserted",
        "coalesce(metrics.updated, 0) AS rows_updated",
    )


def aggregate_versions(
    table: Table, versions: Sequence[int], **aggregates: Column
) -> DataFrame:
    """Compute `aggregates` over each version's snapshot, returning one row per version."""
    measures = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return union_by_name(
        table.read(version).agg(
            F.lit(version).cast("bigint").alias("version"), *measures
        )
        for version in versions
    )
