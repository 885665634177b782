"""An extract of the shop's data: a directory with one `<name>.parquet` per table.

* `raw_orders`, `raw_events`, `order_changes`: Bronze rows, including duplicates and malformed values.
* `product_catalog`: one row per supplier offer for a product.
* `order_file_lines`, `event_file_lines`, `change_file_lines`: archived source files; see `sources.archive`.
* `table_lineage`, `tag_settings`, `reader_groups`: table-level lineage, tag assignment history,
  and access group memberships.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from smeltery.execution import new_scratch_path, get_shared_dir, materialize_as_parquet
from smeltery.jobs import names
from smeltery.retail import changes, orders, products, revenue
from smeltery.sinks.namespaces import Namespace
from smeltery.streaming.replay import FileReplay, TableReplay

DELIVERY = "delivery_no"
_BRONZE_TABLES = {"raw_orders": names.BRONZE_ORDERS, "raw_events": names.BRONZE_EVENTS}


@dataclass(frozen=True)
class Extract:
    """Reader for the tables in `folder`, with common preprocessing steps."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the Parquet path of `table`."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read `table` as a DataFrame."""
        return self.spark.read.parquet(self.path(table))

    def schema_location(self, archive_table: str) -> str:
        """Return the path of an archive's inferred schema. The path is stable across runs on this extract."""
        return f"{get_shared_dir(self.spark)}/schemas/{uuid.uuid5(uuid.NAMESPACE_URL, self.folder)}/{archive_table}"

    def silver_orders(self, through: str | None = None) -> DataFrame:
        """Return the cleaned orders, with all columns or only those up to `through`."""
        return orders.clean_orders(self.read("raw_orders"), through)

    def sales(self) -> DataFrame:
        """Return the cleaned orders without contact details, for reporting."""
        return orders.clean_sales(self.read("raw_orders"))

    def stored_sales(self, *columns: str) -> DataFrame:
        """Materialize `columns` of `sales` like a Silver table, partitioned by any month columns selected."""
        return materialize_as_parquet(
            self.sales().select(*columns),
            *(name for name in revenue.MONTH if name in columns),
        )

    def silver_products(self) -> DataFrame:
        """Build the product dimension."""
        return products.build_product_dimension(self.read("product_catalog"))

    def changes(self) -> DataFrame:
        """Return the flattened order changes, each with its delivery number."""
        return changes.flat_changes(self.read("order_changes"), DELIVERY)

    def workspace(self, *raw_tables: str) -> Namespace:
        """Create a namespace containing only `raw_tables`, registered in place as Bronze tables."""
        target = Namespace(self.spark, new_scratch_path(self.spark))
        for table in raw_tables:
            target[_BRONZE_TABLES[table]].adopt(self.path(table))
        return target

    def replay_table(self, table: str, delivery_col: Column) -> TableReplay:
        """Prepare a replay of `table` into a new landing directory, ordered by `delivery_col`."""
        return TableReplay(self.read(table), new_scratch_path(self.spark), delivery_col)

    def replay_files(self, archive_table: str) -> FileReplay:
        """Prepare a replay of the files in `archive_table` into a new landing directory."""
        return FileReplay(self.read(archive_table), new_scratch_path(self.spark))

    def landed(self, archive_table: str) -> str:
        """Write all files in `archive_table` to a new landing directory and return its path."""
        replay = self.replay_files(archive_table)
        replay.land()
        return replay.folder
