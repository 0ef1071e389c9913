"""Queries that run a streaming job over all available input and return its results."""

from pyspark.sql import DataFrame, SparkSession

from wayledger.operators.task_size import bounded_tasks
from wayledger.plans.bootstrap import bootstrap_scratch_lake
from wayledger.plans.ingest import ledger
from wayledger.plans.merge import get_rows_added_since
from wayledger.sources.tables import read_table, stream_table
from wayledger.storage.lake import Lake
from wayledger.streaming import documents, monitors


def stream_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue of new PDFs, deduplicated by content, each with its first delivery ID."""
    lake = Lake.scratch(spark)
    deliveries_df = stream_table(spark, data_dir, "arrival_events")
    documents.queue_documents(lake, deliveries_df).awaitTermination()
    return lake.document_queue.read().selectExpr(
        "run_id", "first_delivery_id AS delivery_id"
    )


def stream_ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all arriving documents into the wide table and return the ledger of run outcomes."""
    lake = bootstrap_scratch_lake(spark, data_dir)
    documents.ingest_documents(
        lake,
        stream_table(spark, data_dir, "arrival_events"),
        lambda: read_table(spark, data_dir, "ocr_documents"),
    ).awaitTermination()
    return ledger(lake).select("run_id", "outcome", "accepted", "rejected", "visible")


def stream_merge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings inserted by the streaming merge, with their source run and line."""
    lake = bootstrap_scratch_lake(spark, data_dir)
    base_version = lake.bookings.current()
    records_df = stream_table(spark, data_dir, "incoming_records")
    # Bound task size here: a micro-batch is partitioned before the merge can apply its own limits.
    with bounded_tasks(read_table(spark, data_dir, "incoming_records")):
        documents.merge_records(lake, records_df).awaitTermination()
    amount_columns = (
        "total_amount",
        "confirmed_revenue",
        "approved_paid_amount",
        "payment_gap",
    )
    added_df = get_rows_added_since(lake, base_version, with_origin=True)
    return added_df.select("booking_id", "run_id", "line_no", "status", *amount_columns)


def stream_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute aggregates for each metric series, including late point counts."""
    lake = Lake.scratch(spark)
    monitors.track_metrics(
        lake, stream_table(spark, data_dir, "metric_points")
    ).awaitTermination()
    return monitors.metric_windows(lake)


def stream_sql_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SQL guard verdicts per five-minute window and write rejections to an audit folder."""
    lake = Lake.scratch(spark)
    monitors.watch_statements(
        lake, stream_table(spark, data_dir, "query_log")
    ).awaitTermination()
    return monitors.read_verdict_counts(lake)


def stream_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows in which failed runs or function errors raised an alarm."""
    lake = Lake.scratch(spark)
    monitors.raise_alarms(
        lake, stream_table(spark, data_dir, "metric_points")
    ).awaitTermination()
    return monitors.read_firing_alarms(lake)
