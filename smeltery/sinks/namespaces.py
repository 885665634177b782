"""Namespaces: folders of tables that jobs look up by name."""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.shaping import union_with_label
from smeltery.sinks.tables import Table, WriteRecord, origin_from_tables
from smeltery.storage import Storage

DEFAULT_NAME = "shop.retail"


class Namespace:
    """The tables under `folder`. `name` has the form `catalog.schema` and qualifies them in tags and lineage."""

    def __init__(self, spark: SparkSession, folder: str, name: str = DEFAULT_NAME):
        if name.count(".") != 1:
            raise ValueError(f"A namespace is named catalog.schema, not {name!r}")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.name = name
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.folder}/{name}", f"{self.name}.{name}"
            )
        return self._tables[name]

    def sibling(self, suffix: str) -> "Namespace":
        """Return the namespace formed by appending `suffix` to this one's folder and name."""
        return Namespace(self.spark, self.folder + suffix, self.name + suffix)

    def table_names(self) -> list[str]:
        """Return the sorted names of all existing tables."""
        names = (
            path.split("/")[-2]
            for path in Storage(self.spark).glob(self.folder, "*/log")
        )
        return sorted(name for name in names if self[name].exists())

    def sql(
        self,
        query: str,
        build_view: Callable[[str, DataFrame], DataFrame] = lambda _, df: df,
    ) -> DataFrame:
        """Run a Spark SQL query that references tables by name. For time travel, use a quoted name like `orders@3`.

        Each table is exposed as `build_view(name, df)`. Names are scoped to this query, so queries with
        different views can run concurrently.
        """
        views = {
            alias: build_view(name, self[name].read(version))
            for alias, name, version in self._mentions(query)
        }
        sql_kwargs = {f"table_{index}": df for index, df in enumerate(views.values())}
        if not sql_kwargs:
            return self.spark.sql(query)
        ctes = ", ".join(
            f"`{alias}` AS (SELECT * FROM {{{key}}})"
            for alias, key in zip(views, sql_kwargs)
        )
        escaped_query = query.rstrip("; \n").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} ({escaped_query}\n)", **sql_kwargs)

    def save_query(self, name: str, query: str) -> WriteRecord:
        """Create or replace table `name` with the result of `sql(query)`. On failure, the table is unchanged."""
        input_names = sorted({table_name for _, table_name, _ in self._mentions(query)})
        return self[name].overwrite(
            self.sql(query),
            origin_from_tables(*(self[table_name] for table_name in input_names)),
        )

    def row_counts(self, names: Iterable[str], *, recount: bool = True) -> DataFrame:
        """Count the rows in each table, returning `table_name` and `row_count`.

        If `recount` is false, use the counts logged at write time. Those include tombstones, so
        tables with a tombstone column are still scanned.
        """

        def count_rows(table: Table) -> DataFrame:
            if recount or not table.exists() or table.latest().tombstone:
                return table.read().agg(F.count("*").alias("row_count"))
            return self.spark.sql(
                f"VALUES {table.latest().row_count}L AS written(row_count)"
            )

        return union_with_label(
            {name: count_rows(self[name]) for name in names}, "table_name"
        )

    def lineage(self) -> DataFrame:
        """Return one lineage row per write and input table. The source is null for writes with only file inputs."""
        histories = {
            self[name].name: self[name].history() for name in self.table_names()
        }
        return (
            union_with_label(histories, "target_table_full_name")
            .filter("size(input_tables) + size(input_files) > 0")
            .select(
                F.explode_outer("input_tables").alias("source_table_full_name"),
                "target_table_full_name",
                F.lit("JOB").alias("entity_type"),
                F.col("written_at").alias("event_time"),
                F.col("row_count").alias("target_rows"),
            )
        )

    def _mentions(self, query: str) -> list[tuple[str, str, int | None]]:
        """Return (token, table name, version or None) for each distinct token in `query` that names a table."""
        names = {name.lower(): name for name in self.table_names()}
        tokens = sorted(set(re.findall(r"((\w+)(?:@(\d+))?)", query.lower())))
        return [
            (token, names[name], int(version) if version else None)
            for token, name, version in tokens
            if name in names
        ]
