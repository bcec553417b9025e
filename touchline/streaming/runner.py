"""Write a stream to a table store with exactly-once semantics.

Corrections can arrive years late and must still be applied, so no watermark can bound the state.
State is kept in the stored tables instead of executor memory, and each micro-batch rewrites only
the affected buckets.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.sources.files import Location
from touchline.sources.store import TableStore, create_empty_df

_PROGRESS = "_progress"


@dataclass(frozen=True)
class StreamJob:
    """A stream and the function that writes each micro-batch to the store at ``target``.

    Tables are committed atomically with the batch ID and stream ID, making replays after a restart
    idempotent: a committed batch is skipped, and an uncommitted attempt was never visible. A stream
    that has lost its checkpoint gets a new ID and is rejected, as its batch IDs are not comparable.
    """

    stream: DataFrame
    target: str
    update: Callable[[DataFrame, TableStore], None]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with the trigger interval ``every``, such as '1 minute'.

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        store = TableStore(self.stream.sparkSession, self.target)
        return (
            self.stream.writeStream.foreachBatch(partial(self._write_batch, store))
            .option("checkpointLocation", f"{self.target}/{_PROGRESS}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> TableStore:
        """Process all available data and return the tables, which are empty if no data has arrived."""
        self.start().awaitTermination()
        store = TableStore(self.stream.sparkSession, self.target)
        if not store:
            self.update(create_empty_df(store.spark, self.stream.schema), store)
            store.commit()
        return store

    def _write_batch(
        self, store: TableStore, batch_df: DataFrame, batch_id: int
    ) -> None:
        committed_batch_id = store.notes.get("batch_id", -1)
        if batch_id < committed_batch_id:
            raise RuntimeError(
                f"{self.target} is at batch {committed_batch_id}, ahead of its checkpoint"
            )
        metadata_file = Location(store.spark, f"{self.target}/{_PROGRESS}/metadata")
        stream_id = json.loads(metadata_file.read_text())["id"]
        if store.notes.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(f"{self.target} was written under another checkpoint")
        if batch_id > committed_batch_id:
            self.update(batch_df, store)
            store.commit(batch_id=batch_id, stream_id=stream_id)
