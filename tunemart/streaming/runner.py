"""Write streams to stored tables with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tunemart.session import session_settings
from tunemart.storage.manifest import batch_id
from tunemart.storage.scratch import scratch_scope
from tunemart.storage.table import StoredTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each micro-batch to a table.

    After a failure Spark replays the last batch, calling `apply` with the same rows and load id.
    `apply` must either commit under that id or be idempotent. In "update" mode it must always
    consume the batch, because that is what advances Spark's state.
    """

    name: str
    rows: DataFrame
    table: StoredTable
    apply: Callable[[DataFrame, str], object]
    output_mode: str = "append"

    @property
    def checkpoint(self) -> str:
        """The checkpoint location, tied to the table so that recreating it resets the stream."""
        return f"{self.table.folder}/_streams/{self.name}-{self.table.manifest.created}"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` like "1 minute", or availableNow by default."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        spark = self.rows.sparkSession
        defaults = {
            k: v for k, v in _STATE_SETTINGS.items() if spark.conf.get(k, None) is None
        }
        with session_settings(spark, defaults):
            return (
                self.rows.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .foreachBatch(self._apply_batch)
                .start()
            )

    def catch_up(self) -> StoredTable:
        """Process all available input, stop, and return the table."""
        self.start().awaitTermination()
        return self.table

    def _apply_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            self.apply(batch_df, batch_id(self.name, batch_number))


def run_concurrently(jobs: Iterable[StreamJob], interval: str | None = None) -> None:
    """Run jobs concurrently until all terminate. If one fails, stop the others and raise."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(interval))
            stack.callback(queries[-1].stop)
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(timeout=1)
            ]
