"""Shared streaming job runner, with checkpointing and idempotent writes keyed by batch id.

Spark may replay the last micro-batch after a restart. Every job passes the batch's `Progress` to
each write, and the warehouse skips writes that are already committed to the table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spectadeck.schema import Table
from spectadeck.sources.warehouse import Progress, Warehouse

# Tiered compaction: merge the loads after this many batches, merge the results after this many
# merges, and so on. This keeps the file count low while rewriting each row only a few times.
LOADS_PER_MERGE = 16
# A running job deletes partitions that it wrote and later replaced once they are this many
# revisions old. Readers must finish within that retention window.
RETAINED_REVISIONS = 24


@dataclass(frozen=True)
class StreamingJob:
    """A job that maintains `table` by passing each micro-batch of `feed` to `apply`.

    `side_tables` are the auxiliary tables that `apply` also writes to.
    """

    warehouse: Warehouse
    table: Table
    feed: DataFrame
    apply: Callable[[DataFrame, Progress], None]
    side_tables: tuple[Table, ...] = ()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        `every` is a processing-time trigger interval, such as '5 minutes'. If it is omitted, the
        query processes the available data and then stops.
        """
        self.warehouse.create(self.table, *self.side_tables)
        # Store the checkpoint with the tables, since neither is usable without the other.
        checkpoint = self.warehouse.location / f"_streams/{self.table.name}"
        return (
            self.feed.writeStream.option("checkpointLocation", str(checkpoint))
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._process)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self.start().awaitTermination()
        return self.warehouse.read(self.table)

    def _process(self, batch: DataFrame, number: int) -> None:
        self.apply(batch, {f"stream to {self.table.name}": number})
        for table in (self.table, *self.side_tables):
            next_revision = self.warehouse.revision(table).number + 1
            compaction_span = 1
            while next_revision % (compaction_span * LOADS_PER_MERGE) == 0:
                compaction_span *= LOADS_PER_MERGE
            if compaction_span > 1:
                self.warehouse.compact(table, after=next_revision - compaction_span)
            self.warehouse.discard_replaced(table, RETAINED_REVISIONS)
