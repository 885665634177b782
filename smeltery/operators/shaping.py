"""Row-level reshaping transformations. All of them also support streaming DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from smeltery.functions.columns import quoted
from smeltery.functions.conversion import convert


def conform_to_schema(
    df: DataFrame, fields: Iterable[StructField], *, strict: bool = False
) -> DataFrame:
    """Cast and reorder the columns of `df` to match `fields`, keeping any extra columns at the end.

    Missing columns are filled with nulls. A value that cannot be converted becomes null, or fails the
    job if `strict` is set.
    """
    remaining_types = {field.name: field.dataType for field in df.schema}
    select_exprs = []
    for field in fields:
        source_type = remaining_types.pop(field.name, None)
        if source_type is None:
            select_exprs.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif source_type == field.dataType:
            select_exprs.append(quoted(field.name))
        else:
            raw_value = F.col(quoted(field.name)).cast("string")
            value = convert(raw_value, field.dataType)
            if strict:
                error_msg = F.concat(
                    F.lit(
                        f"{field.name} is not a valid {field.dataType.simpleString()}: "
                    ),
                    raw_value,
                )
                value = F.coalesce(
                    value, F.when(raw_value.isNotNull(), F.raise_error(error_msg))
                )
            select_exprs.append(value.alias(field.name))
    return df.select(*select_exprs, *map(quoted, remaining_types))


def prevent_filter_pushdown(df: DataFrame, expensive_cols: Sequence[str]) -> DataFrame:
    """Add an optimizer barrier so that downstream filters reuse the computed values of `expensive_cols`.

    Spark pushes a filter below the projection that defines its columns, and so evaluates each of them up to
    three times. It does not push through a generator. Filters on other columns are still pushed down to the scan.
    """
    barrier_expr = f"inline(array(struct({', '.join(map(quoted, expensive_cols))})))"
    other_cols = [quoted(name) for name in df.columns if name not in expensive_cols]
    return df.selectExpr(*other_cols, barrier_expr).selectExpr(*map(quoted, df.columns))


def flatten_fields(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Flatten nested fields, given by dotted path, into named top-level columns that replace their parent structs.

    Paths missing from the schema are skipped. Other columns are kept unless a flattened column has the same name.
    """
    path_parts = {name: path.split(".") for name, path in paths.items()}
    replaced_cols = {name.lower() for name in path_parts} | {
        path[0].lower() for path in path_parts.values()
    }
    flattened_exprs = [
        f"{'.'.join(map(quoted, path))} AS {quoted(name)}"
        for name, path in path_parts.items()
        if _has_field_path(df.schema, path)
    ]
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name.lower() not in replaced_cols),
        *flattened_exprs,
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    first_df, *other_dfs = dfs
    if not other_dfs:
        return first_df
    # A balanced union tree keeps plan analysis time from growing quadratically with the number of DataFrames.
    midpoint = len(other_dfs) // 2
    return union_by_name([first_df, *other_dfs[:midpoint]]).unionByName(
        union_by_name(other_dfs[midpoint:]), allowMissingColumns=True
    )


def union_with_label(
    dfs_by_label: Mapping[str | int, DataFrame], label_col: str
) -> DataFrame:
    """Combine DataFrames with `union_by_name`, adding a leading `label_col` that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def _has_field_path(data_type: DataType, path: Sequence[str]) -> bool:
    for name in path:
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return False
        data_type = data_type[name].dataType
    return True
