"""Run streaming queries that write to a table store with one commit per micro-batch."""

import json
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wakeline.sources.folder import Folder, literal_path
from wakeline.sources.store import TableStore, Transaction


def start(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch, checkpointing inside the store.

    With a ``trigger_interval``, the query runs until it is stopped. Without one, it processes all
    available data and terminates before this returns. Both modes resume from the checkpoint.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", _checkpoint_folder(store, name).path)
    if trigger_interval is not None:
        return writer.trigger(
            processingTime=f"{trigger_interval.total_seconds():.3f} seconds"
        ).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_commits(store: TableStore) -> DataFrame:
    """Stream the store's commit log. Polling an unchanged store costs only a directory listing."""
    store.commits.create()
    return store.spark.readStream.text(literal_path(store.commits.path))


def schedule_job(
    store: TableStore,
    name: str,
    job: Callable[[], object],
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Run a job with no input stream on each trigger, or once if ``trigger_interval`` is None."""
    rate_stream = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(
        rate_stream, store, name, lambda batch_df, batch_id: job(), trigger_interval
    )


def apply_once(
    store: TableStore,
    name: str,
    batch_id: int,
    apply_batch: Callable[[Transaction], None],
) -> bool:
    """Commit a micro-batch and its ID atomically; return False if it was already committed.

    Spark replays a micro-batch if the query stopped before checkpointing its completion.
    """
    query_id = json.loads(_checkpoint_folder(store, name).read_text("metadata"))["id"]

    def apply_if_new(txn: Transaction) -> bool:
        stored_query_id, last_batch_id = txn.properties.get(
            f"stream.{name}", (query_id, -1)
        )
        if stored_query_id != query_id:
            raise RuntimeError(
                f"the stream {name} has lost its checkpoint and would repeat itself"
            )
        if batch_id <= last_batch_id:
            return False
        apply_batch(txn)
        txn.properties[f"stream.{name}"] = (query_id, batch_id)
        return True

    return store.retrying(apply_if_new)


def follow(
    stream: DataFrame,
    store: TableStore,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store exactly once. See ``start``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        applied = apply_once(
            store, name, batch_id, lambda txn: apply_batch(txn, batch_df)
        )
        if not applied and output_mode != "append":
            # Force evaluation: Spark only updates its aggregation state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return start(stream, store, name, process_batch, trigger_interval, output_mode)


def _checkpoint_folder(store: TableStore, name: str) -> Folder:
    return store.folder / f"streams/{name}"
