"""Stock and component tables that upsert change events, tolerating late and duplicate events."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millplan.functions.quantities import nan_to_null
from millplan.functions.times import timestamp_ntz_lit
from millplan.operators.filters import filter_not_null
from millplan.operators.grouping import last_per_key
from millplan.operators.joins import union_by_name
from millplan.storage.batches import KeyedTable, KeySet
from millplan.storage.scratch import run_concurrently

LINE_KEY = ("machine", "order_id", "item_no")


def split_events_by_cutoff(
    events: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split events by ``arrived_at`` into one batch per cutoff (exclusive), plus a final batch for the rest."""
    bounds = [
        F.lit(False),
        *(
            F.col("arrived_at") < timestamp_ntz_lit(cutoff)
            for cutoff in sorted(cutoffs)
        ),
        F.lit(True),
    ]
    return [
        events.filter(before_end & ~before_start)
        for before_start, before_end in pairwise(bounds)
    ]


class UpsertTable:
    """A table initialized from an export, where the latest event for a key replaces all rows with that key.

    Each row stores its event's timestamp and ID, so stale and duplicate events are ignored.
    Version 0 is the original export.
    """

    keys: tuple[str, ...]
    event_time: str
    event_id: str

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, self.keys)

    def start(self, export: DataFrame) -> None:
        """Write the export as version 0, unless the table already exists."""
        null_metadata = {
            self.event_time: F.lit(None).cast("timestamp_ntz"),
            self.event_id: F.lit(None).cast("bigint"),
        }
        self._table.upsert(0, export.withColumns(null_metadata))

    def version(self) -> int:
        """Return the version of the last merged batch."""
        return self._table.version()

    def merge(self, version: int, events: DataFrame) -> None:
        """Upsert a batch of events as the given version. Events with a null key column are ignored."""
        stored = self._table.read(near=events)
        recency = F.struct(self.event_time, self.event_id)
        stored_recency = filter_not_null(stored, self.event_id).select(
            *self.keys, recency.alias("held")
        )
        latest = last_per_key(
            filter_not_null(events, *self.keys).select(*stored.columns),
            self.keys,
            recency,
        )
        updates = latest.join(stored_recency, list(self.keys), "left").filter(
            F.isnull("held") | (recency > F.col("held"))
        )
        self._table.upsert(version, updates.select(*stored.columns))

    def read(self, version: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of the given version."""
        return self._shown(self._table.read(version))

    def rows_of(self, keys: DataFrame | KeySet) -> DataFrame:
        """Return the current rows for the given keys, scanning only their buckets."""
        return self._shown(self._table.rows_of(keys))

    def changes_since(self, version: int) -> DataFrame:
        """Return the before and after images of rows changed since a version. ``is_new`` flags after images."""
        old = self._shown(self._table.replaced_rows(version))
        new = self._shown(self._table.changed_rows(version))
        return union_by_name(
            old.withColumn("is_new", F.lit(False)),
            new.withColumn("is_new", F.lit(True)),
        )

    def _shown(self, stored: DataFrame) -> DataFrame:
        return stored.drop(self.event_id)


class StockTable(UpsertTable):
    """The stock export with the latest update applied for each material."""

    keys = ("material_id",)
    event_time, event_id = "exported_at", "update_id"

    def _shown(self, stored: DataFrame) -> DataFrame:
        return (
            super()
            ._shown(stored)
            .withColumn("thickness_mm", nan_to_null(F.col("thickness_mm")))
        )


class ComponentTable(UpsertTable):
    """The component export with the latest change applied for each line.

    Deletes are stored as tombstones, so a late-arriving older change cannot restore the
    line. Changes with a null ``order_id`` or ``item_no`` are written to ``quarantine``.
    """

    keys = LINE_KEY
    event_time, event_id = "changed_at", "change_id"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", [self.event_id])

    def start(self, export: DataFrame) -> None:
        super().start(export.withColumn("removed", F.lit(False)))

    def merge(self, version: int, events: DataFrame) -> None:
        null_key_events = events.filter(F.isnull("order_id") | F.isnull("item_no"))
        run_concurrently(
            events.sparkSession,
            partial(
                self.quarantine.upsert,
                self.quarantine.version() + 1,
                null_key_events.distinct(),
            ),
            partial(super().merge, version, events),
        )

    def _shown(self, stored: DataFrame) -> DataFrame:
        return super()._shown(stored).filter(~F.col("removed")).drop("removed")
