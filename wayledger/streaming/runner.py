"""Run batch jobs on a stream through ``foreachBatch`` with exactly-once semantics."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wayledger.storage.store import ConcurrentWriteError, Store

log = logging.getLogger(__name__)

RETRY_PAUSES_SECONDS = (1, 4, 16, 64)
BATCHES_PER_COMPACTION = 64
BATCHES_PER_FOLD = 32
COMPACTED_PART_BYTES = 32 << 20

_NETWORK_FAILURES = (
    "java.net.ConnectException",
    "java.net.SocketException",
    "java.net.SocketTimeoutException",
)


def start(
    stream_df: DataFrame,
    name: str,
    stores: Sequence[Store],
    batch_handler: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Pass micro-batches to ``batch_handler``, which writes to ``stores`` and must be idempotent.

    ``every`` is the trigger interval, such as "1 minute". If set, the query runs until stopped;
    otherwise it stops after processing the available data. The checkpoint is written inside the
    first store so the two stay together. Stores are compacted periodically to keep small files
    from accumulating.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_with_retries(partial(batch_handler, batch_df, batch_id))
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for store in stores:
                run_with_retries(store.compact)

    trigger_options = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{stores[0].root}/_checkpoints/{name}")
        .trigger(**trigger_options)
        .start()
    )


def run_with_retries(action: Callable[[], object]) -> None:
    """Run an action, retrying with backoff on write conflicts and storage connection failures.

    Spark already recovers from lost tasks and executors, and bad data is quarantined without
    raising. Any other failure would recur on retry, so it propagates and stops the stream.
    """
    for delay_seconds in RETRY_PAUSES_SECONDS:
        try:
            action()
            return
        except (ConcurrentWriteError, Py4JJavaError) as error:
            if isinstance(error, Py4JJavaError) and not _is_network_failure(error):
                raise
            log.warning("Trying again in %s seconds after: %s", delay_seconds, error)
            time.sleep(delay_seconds)
    action()


def _is_network_failure(error: Py4JJavaError) -> bool:
    cause = error.java_exception
    while cause is not None and cause.getClass().getName() not in _NETWORK_FAILURES:
        cause = cause.getCause()
    return cause is not None


def append_partial_aggregates(
    store: Store,
    batch_id: int,
    datasets: Mapping[str, DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Idempotently append a micro-batch's partial aggregates (``rows``) and any side outputs.

    The batch ID is published with the data, so replaying a batch is a no-op. Small parts are
    periodically compacted into one using ``combine``, which readers also apply. Large parts are
    skipped, so compaction never rewrites the full history.
    """
    with store.change("micro-batch") as transaction:
        if batch_id <= transaction.base.notes.get("batch_id", -1):
            return
        transaction.append(datasets)
        transaction.publish(batch_id=batch_id)
    if (batch_id + 1) % BATCHES_PER_FOLD == 0:
        store.compact(COMPACTED_PART_BYTES, fold=combine)
