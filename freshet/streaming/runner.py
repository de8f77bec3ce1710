"""Run a streaming query that writes to output tables through ``foreachBatch``."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame

from freshet.session import checkpoint
from freshet.sources import files
from freshet.sources.keyed import KeyedTable
from freshet.sources.outputs import Output
from freshet.workspace import Workspace

BatchWriter = Callable[[DataFrame, int], None]


def _claim_ledger(
    ws: Workspace, ledger: KeyedTable, query_id: str, batch_id: int
) -> None:
    """Record the query and batch writing ``ledger``; reject another query or an older batch id."""
    path = f"{ws.path(ledger)}/_stream.json"
    previous = files.read_json(ws.spark, path)
    if previous and (previous["stream"] != query_id or previous["batch"] > batch_id):
        raise RuntimeError(
            f"{ws.path(ledger)} is at batch {previous['batch']} of stream {previous['stream']}, so batch"
            f" {batch_id} of stream {query_id} would lose or double rows; restore the stream's latest"
            " checkpoint, or start in a new output folder"
        )
    files.write_json(ws.spark, path, {"stream": query_id, "batch": batch_id})


def run_stream(
    ws: Workspace,
    stream_df: DataFrame,
    target: Output,
    write_batch: BatchWriter,
    interval: str | None,
    pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
    ledger: KeyedTable | None = None,
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows and its batch id.

    If given, ``pre_aggregate`` first reduces each batch independently, without streaming state.

    Spark replays the in-flight batch after a restart, so ``write_batch`` must be idempotent. If it
    detects replays by batch id, pass the table that records those ids as ``ledger``. Batch ids are
    reused when a checkpoint is lost or an older one is restored, so new rows would be mistaken for
    replays. In that case the stream fails before writing anything.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if ledger:
            _claim_ledger(ws, ledger, query_id.result(), batch_id)
        # Checkpoint so that state is updated only once, however often ``write_batch`` reads it.
        write_batch(
            checkpoint(pre_aggregate(batch_df) if pre_aggregate else batch_df), batch_id
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{ws.output_dir}/_streams/{target.name}")
        .trigger(**trigger)
        .start()
    )
    query_id.set_result(query.id)
    query.awaitTermination()
