"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from smeltery.functions.columns import all_of, quoted


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls sort lowest.

    Ties are broken by the highest values in the remaining orderable columns, from left to right, so
    input order and task retries do not affect the ranking. `extra_aggs` adds aggregates computed over
    all rows of each key.

    This uses an aggregation rather than a window: partial aggregation runs before the shuffle, so each
    task shuffles one row per key regardless of the number of duplicates.
    """
    other_fields = [
        field for field in rows.schema if field.name not in (*keys, *order_by)
    ]
    sort_cols = [
        *order_by,
        *(field.name for field in other_fields if _is_orderable(field.dataType)),
    ]
    unorderable_cols = [
        field.name for field in other_fields if not _is_orderable(field.dataType)
    ]
    sort_key = F.struct(*map(quoted, sort_cols))
    latest_aggs = [F.max(sort_key).alias("_ranked")]
    if unorderable_cols:
        latest_aggs.append(
            F.max_by(F.struct(*map(quoted, unorderable_cols)), sort_key).alias(
                "_carried"
            )
        )
    prefix_by_col = {name: "_ranked." for name in sort_cols} | {
        name: "_carried." for name in unorderable_cols
    }
    return (
        rows.groupBy(*map(quoted, keys))
        .agg(
            *latest_aggs,
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .selectExpr(
            *(
                prefix_by_col.get(name, "") + quoted(name)
                for name in (*rows.columns, *extra_aggs)
            )
        )
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once, with their `row_count`."""
    return (
        rows.filter(all_of(F.col(key).isNotNull() for key in keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def _is_orderable(data_type: DataType) -> bool:
    match data_type:
        case StructType():
            return all(_is_orderable(field.dataType) for field in data_type)
        case ArrayType():
            return _is_orderable(data_type.elementType)
        case _:
            return not isinstance(data_type, (MapType, VariantType))
