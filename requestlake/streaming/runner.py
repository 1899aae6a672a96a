"""Write a stream to a table layer with exactly-once semantics.

Spark may replay a micro-batch after a crash. To keep writes idempotent, the batch ID is committed
atomically with the table updates, and batches that are already committed are skipped.
"""

from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from requestlake.session import default_settings
from requestlake.storage.scratch import materialized
from requestlake.storage.tables import Layer

# `Layer.publish` with `batch_id` already bound. A handler must call it exactly once.
Publish = Callable[..., None]

# State grows with the number of requests, so it is kept on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream: DataFrame,
    layer: Layer,
    handler: Callable[[DataFrame, Publish], None],
    stateful: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each new micro-batch to `handler`, resuming from the layer's checkpoint.

    Set `stateful` for aggregations, which run in update mode and emit only the updated groups. The
    query stops once it has caught up, unless `every` sets a trigger interval such as "5 minutes".
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark updates the state store as the batch is evaluated, so a stateful batch must be
        # fully evaluated exactly once, even if it is already committed to the tables.
        with (
            materialized(batch_df, layer.spark) if stateful else nullcontext(batch_df)
        ) as df:
            if batch_id > layer.current().notes.get("batch_id", -1):
                handler(df, partial(layer.publish, batch_id=batch_id))

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", (layer.folder / "checkpoint").path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    # A query copies the session config at startup, so the settings are only needed for `start()`.
    with default_settings(stream.sparkSession, _STATE_DEFAULTS if stateful else {}):
        return writer.start()
