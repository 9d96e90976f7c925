"""Helpers for starting streaming queries that write to a batch handler or a table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.session import default_settings
from quotemill.sources.tables import Table

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# State grows with the data, so store it on disk in RocksDB and upload only each batch's changelog.
STATE_STORE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a given checkpoint location and trigger.

    ``checkpoint`` must be accessible to all executors. ``every`` is a trigger interval such as
    ``"5 minutes"``. If it is omitted, the query processes all available data and then stops.
    """

    checkpoint: str
    every: str | None = None

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and a batch ID that is stable across replays."""

        def handle_with_id(batch_df: DataFrame, batch_number: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id or self.checkpoint}-{batch_number}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)
        with default_settings(stream_df.sparkSession, STATE_STORE_SETTINGS):
            return writer.outputMode(mode).foreachBatch(handle_with_id).start()

    def append_to(self, aggregated_df: DataFrame, table: Table) -> StreamingQuery:
        """Append each micro-batch's updated aggregate rows to ``table`` exactly once."""

        def append_batch(batch_df: DataFrame, batch_id: str) -> None:
            if table.has_appended(batch_id):
                # The rows are already written, but the batch must still run to update the state store.
                batch_df.count()
            else:
                table.append(batch_df, once=batch_id)

        table.create()
        return self.for_each_batch(aggregated_df, append_batch, mode="update")

    def upsert_into(
        self,
        aggregated_df: DataFrame,
        table: Table,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Apply ``transform`` to each micro-batch's updated aggregate rows and upsert the result."""

        def upsert_batch(batch_df: DataFrame, _: str) -> None:
            table.upsert(transform(batch_df))

        table.create()
        return self.for_each_batch(aggregated_df, upsert_batch, mode="update")
