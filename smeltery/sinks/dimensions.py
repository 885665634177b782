"""Slowly changing dimension (SCD) tables for current state and history, updated one change batch at a time.

See `operators.scd` for the difference between batch order and commit order.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampType

from smeltery.operators import scd
from smeltery.sinks.tables import WriteOrigin, Table, WriteRecord
from smeltery.sinks.updates import merge_into, rewrite

_VERSION_COLUMNS = (scd.START, scd.END, scd.CURRENT, scd.OPERATION)


@dataclass(frozen=True)
class Dimension(ABC):
    """A dimension `table` maintained from change records with the given `layout`."""

    table: Table
    layout: scd.ChangeLayout

    @abstractmethod
    def create(self, change_schema: StructType) -> None:
        """Create the table from `change_schema` if it does not exist. The table rejects null keys."""

    @abstractmethod
    def apply(
        self, changes: DataFrame, origin: WriteOrigin = WriteOrigin()
    ) -> WriteRecord:
        """Apply one stored or persisted change batch, unless the batch identified by `origin` is already committed."""

    def _schema(self, change_schema: StructType, *metadata_cols: str) -> StructType:
        layout = self.layout
        types = {
            **dict.fromkeys(
                [layout.sequence, scd.START, scd.END, scd.APPLIED_AT],
                change_schema[layout.sequence].dataType,
            ),
            **dict.fromkeys([scd.CURRENT, scd.IS_DELETED], BooleanType()),
            **{
                scd.OPERATION: change_schema[name].dataType
                for name in layout.operations
            },
            scd.PROCESSED_AT: TimestampType(),
        }
        data_fields = [change_schema[name] for name in (*layout.keys, *layout.values)]
        return StructType(
            [
                *data_fields,
                *(
                    StructField(name, types[name])
                    for name in metadata_cols
                    if name in types
                ),
            ]
        )


class SoftDeleteState(Dimension):
    """SCD Type 1 in batch order: one row per key, with soft deletes."""

    def create(self, change_schema: StructType) -> None:
        schema = self._schema(
            change_schema, scd.IS_DELETED, scd.APPLIED_AT, scd.PROCESSED_AT
        )
        self.table.create(schema, required=self.layout.keys)

    def apply(
        self, changes: DataFrame, origin: WriteOrigin = WriteOrigin()
    ) -> WriteRecord:
        self.create(changes.schema)
        latest = scd.get_latest_changes(changes, self.layout)
        clauses = scd.build_soft_delete_clauses(self.layout)
        return merge_into(
            self.table, latest, self.layout.keys, clauses, unique=True, origin=origin
        )


class AppendedHistory(Dimension):
    """SCD Type 2 in batch order. Old versions are closed and new ones appended in a single atomic write.

    Each batch reads and replaces only the partition of open versions. Closed versions are never rewritten.
    """

    def create(self, change_schema: StructType) -> None:
        schema = self._schema(change_schema, *_VERSION_COLUMNS)
        self.table.create(
            schema, required=[*self.layout.keys, scd.START], open_flag=scd.CURRENT
        )

    def apply(
        self, changes: DataFrame, origin: WriteOrigin = WriteOrigin()
    ) -> WriteRecord:
        self.create(changes.schema)
        versions = scd.close_and_append_versions(
            self.table.read().filter(scd.CURRENT), changes, self.layout
        )
        return self.table.append(versions, origin, operation="merge")


class SequencedState(Dimension):
    """SCD Type 1 in commit order: keys whose latest change is a delete are hidden from readers."""

    def create(self, change_schema: StructType) -> None:
        schema = self._schema(
            change_schema, self.layout.sequence, scd.OPERATION, scd.IS_DELETED
        )
        self.table.create(schema, required=self.layout.keys, tombstone=scd.IS_DELETED)

    def apply(
        self, changes: DataFrame, origin: WriteOrigin = WriteOrigin()
    ) -> WriteRecord:
        self.create(changes.schema)
        return rewrite(
            self.table,
            lambda state: scd.build_sequenced_state(changes, self.layout, state),
            origin,
        )


class SequencedHistory(Dimension):
    """SCD Type 2 in commit order: a late-arriving change splits the version whose validity interval contains it."""

    def create(self, change_schema: StructType) -> None:
        schema = self._schema(change_schema, *_VERSION_COLUMNS, scd.IS_DELETED)
        self.table.create(
            schema, required=[*self.layout.keys, scd.START], tombstone=scd.IS_DELETED
        )

    def apply(
        self, changes: DataFrame, origin: WriteOrigin = WriteOrigin()
    ) -> WriteRecord:
        self.create(changes.schema)
        return rewrite(
            self.table,
            lambda history: scd.merge_into_history(history, changes, self.layout),
            origin,
        )
