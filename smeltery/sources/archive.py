"""Audit queries for delivered text files that are archived in a table with one row per line.

The table has the columns `file_name`, `line_no`, `delivery_no` and `line_text`. Each file is assigned
the minimum `delivery_no` of its lines.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from smeltery.execution import settle, materialize_with_metric
from smeltery.operators.joins import Lookup
from smeltery.sources.delimited import NOT_BLANK, split_line
from smeltery.sources.inference import (
    profile_text_values,
    profile_json,
    infer_type_name,
)


def build_file_lookup(lines_df: DataFrame) -> Lookup:
    """Build a lookup from `file_name` to `delivery_no` and `header_no`, the number of the first non-blank line."""
    return _lookup_by_file_name(
        lines_df.groupBy("file_name").agg(
            F.min("delivery_no").alias("delivery_no"),
            F.min(F.when(F.col("line_text").rlike(NOT_BLANK), F.col("line_no"))).alias(
                "header_no"
            ),
        )
    )


def with_file_metadata(
    lines_df: DataFrame, file_lookup: Lookup | None = None
) -> DataFrame:
    """Join each line to its file's metadata, using `build_file_lookup` if no lookup is given."""
    return (file_lookup or build_file_lookup(lines_df)).attach(
        lines_df.drop("delivery_no")
    )


def detect_header_drift(lines_df: DataFrame, separator: str) -> DataFrame:
    """Report each file's added and missing columns relative to earlier deliveries, and flag reordered headers.

    Column order is compared against the first file of the earliest delivery.
    """
    file_lookup = build_file_lookup(lines_df)
    column_names = F.coalesce(F.split("line_text", rf"\Q{separator}\E"), F.array())
    header_lines_df = (
        with_file_metadata(lines_df, file_lookup)
        .filter("line_no = header_no")
        .select("file_name", "line_text")
    )
    headers_df = settle(
        file_lookup.facts.join(header_lines_df, "file_name", "left").select(
            "file_name", "delivery_no", column_names.alias("names")
        )
    )
    # One entry per distinct column name, so the list size is bounded by the width of the loaded table.
    first_seen_df = (
        headers_df.select(F.explode("names").alias("name"), "delivery_no")
        .groupBy("name")
        .agg(F.min("delivery_no").alias("debut"))
        .agg(F.collect_list(F.struct("name", "debut")))
    )
    baseline_df = headers_df.agg(
        F.min_by("names", F.struct("delivery_no", "file_name"))
    )
    known_columns = F.filter(
        "debuts", lambda column: column["debut"] < F.col("delivery_no")
    )["name"]

    def format_column_list(columns: Column) -> Column:
        return F.array_join(F.sort_array(columns), ",")

    return headers_df.withColumns(
        {"debuts": first_seen_df.scalar(), "original": baseline_df.scalar()}
    ).select(
        "file_name",
        "delivery_no",
        F.size("names").alias("column_count"),
        format_column_list(F.array_except("names", known_columns)).alias(
            "added_columns"
        ),
        format_column_list(F.array_except(known_columns, "names")).alias(
            "missing_columns"
        ),
        (
            F.array_intersect("names", "original")
            != F.array_intersect("original", "names")
        ).alias("is_reordered"),
    )


def infer_column_types(lines_df: DataFrame, separator: str) -> DataFrame:
    """Infer the column types of delimited files, both per delivery and cumulatively across deliveries."""
    line = F.col("line_text")
    headers_df, max_columns = materialize_with_metric(
        with_file_metadata(lines_df).filter("line_no = header_no"),
        F.max(F.size(F.split(line, rf"\Q{separator}\E"))),
    )
    cells = split_line(line, separator, max_columns or 1)
    deduplicated_names = F.expr(
        "transform(names, (name, i) -> if(array_position(names, name) = i + 1, name, NULL))"
    )
    file_lookup = _lookup_by_file_name(
        headers_df.withColumn("names", cells)
        .withColumn("names", deduplicated_names)
        .drop("line_no", line)
    )
    # Keep header rows, with null cells, so that header-only files still report their columns.
    cells_df = (
        with_file_metadata(lines_df.filter(line.rlike(NOT_BLANK)), file_lookup)
        .select(
            "delivery_no",
            "names",
            F.when(F.expr("line_no > header_no"), cells).alias("cells"),
        )
        .select("*", F.posexplode("names").alias("position", "column_name"))
        .filter("column_name <> ''")
        .selectExpr(
            "delivery_no", "column_name", "nullif(get(cells, position), '') AS cell"
        )
    )
    cumulative_window = Window.partitionBy("column_name").orderBy("delivery_no")
    return profile_text_values(cells_df, ["delivery_no", "column_name"]).select(
        "delivery_no",
        "column_name",
        "filled_cells",
        infer_type_name("type_bits").alias("inferred_type"),
        infer_type_name(F.bit_and("type_bits").over(cumulative_window)).alias(
            "merged_type"
        ),
    )


def infer_json_field_types(
    lines_df: DataFrame, hints: Mapping[str, DataType]
) -> DataFrame:
    """Report each JSON field's first delivery, inferred type, and final type after applying `hints`."""
    type_overrides = [
        F.when(F.col("field_path") == path, data_type.simpleString())
        for path, data_type in hints.items()
    ]
    return profile_json(
        with_file_metadata(lines_df), "line_text", F.col("delivery_no")
    ).select(
        "path",
        "field_path",
        "filled_lines",
        F.col("first_position").alias("first_delivery"),
        "inferred_type",
        F.coalesce(*type_overrides, "inferred_type").alias("final_type"),
    )


def _lookup_by_file_name(metadata_df: DataFrame) -> Lookup:
    return Lookup(metadata_df, ["file_name"])
