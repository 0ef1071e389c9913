"""Streaming jobs for document queuing, ingestion and merging.

Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state.
Instead, each micro-batch is deduplicated against the key column of the published tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayledger.documents import events
from wayledger.plans.ingest import ingest
from wayledger.plans.merge import merge
from wayledger.storage.lake import Lake
from wayledger.storage.scratch import ScratchTable
from wayledger.streaming.runner import start


def queue_documents(
    lake: Lake,
    deliveries: DataFrame,
    every: str | None = None,
    rule: events.ArrivalRule = events.DEFAULT_RULE,
) -> StreamingQuery:
    """Append each new document to ``lake.document_queue`` exactly once, deduplicating by ETag.

    Matching events without an ETag are quarantined in ``lake.untagged_events``.
    """

    def enqueue_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchTable(batch_df) as events_df:
            untagged_df = events.to_quarantine_rows(
                events_df.filter("etag IS NULL"), "queue", "no_etag"
            )
            lake.untagged_events.insert_new(untagged_df, "delivery_id")
            runs_df = events.get_admitted_runs(
                events_df.withColumn("run_id", F.col("etag"))
            )
            lake.document_queue.insert_new(runs_df.drop("deliveries"), "run_id")

    matching_df = events.decode(deliveries, rule).filter("shape = 'bus' AND starts_run")
    return start(
        matching_df,
        "queue",
        [lake.document_queue, lake.untagged_events],
        enqueue_batch,
        every,
    )


def ingest_documents(
    lake: Lake,
    deliveries: DataFrame,
    documents: Callable[[], DataFrame],
    every: str | None = None,
    rule: events.ArrivalRule = events.DEFAULT_RULE,
) -> StreamingQuery:
    """Update the wide table and the run ledger from a stream of arrival events.

    ``documents`` is called for every micro-batch to pick up newly stored OCR responses.
    Each micro-batch also resumes pending runs whose response has since arrived.
    """
    lake.bookings.require()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest(lake, batch_df, documents(), rule, skip_settled=True)

    stage_stores = [
        lake.quarantined_events,
        lake.responses,
        lake.sheets,
        lake.records,
        lake.bookings,
    ]
    return start(
        deliveries, "ingest", [lake.ledger, *stage_stores], process_batch, every
    )


def merge_records(
    lake: Lake, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of records into the wide table, keeping the first to arrive for each ID."""
    lake.bookings.require()
    return start(
        records,
        "merge",
        [lake.bookings],
        lambda batch_df, _: merge(lake, batch_df),
        every,
    )
