"""Streaming five-minute window aggregates of metric points and SQL statements.

Results are stored in a table as partial aggregates. These can be merged in any order, so
late-arriving rows are never dropped and the streaming queries are stateless.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayledger.functions.dates import window_start
from wayledger.sqlguard import guard
from wayledger.storage.lake import Lake
from wayledger.storage.scratch import ScratchTable
from wayledger.storage.store import ROWS
from wayledger.streaming.runner import append_partial_aggregates, start
from wayledger.telemetry.windows import (
    SERIES_KEY_COLUMNS,
    filter_alarm_points,
    assign_windows,
)

LATENESS_THRESHOLD_SECONDS = 600


def _combine_points(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", *SERIES_KEY_COLUMNS).agg(
        F.sum("points").alias("points"),
        F.sum("total").alias("total"),
        F.max("maximum").alias("maximum"),
        F.sum("late_points").alias("late_points"),
    )


def track_metrics(
    lake: Lake, points: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends partial metric aggregates to ``lake.metric_windows``.

    Late points are counted in ``late_points`` and also included in all other aggregates.
    """
    delay_micros_expr = "unix_micros(received_at) - unix_micros(ts)"
    partials_df = assign_windows(points).selectExpr(
        "window_start",
        *SERIES_KEY_COLUMNS,
        "1 AS points",
        "value AS total",
        "value AS maximum",
        f"int({delay_micros_expr} > {LATENESS_THRESHOLD_SECONDS} * 1000000L) AS late_points",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        datasets = {ROWS: _combine_points(batch_df)}
        append_partial_aggregates(
            lake.metric_windows, batch_id, datasets, _combine_points
        )

    return start(partials_df, "metrics", [lake.metric_windows], write_batch, every)


def metric_windows(lake: Lake) -> DataFrame:
    """Return the current metric aggregates for each window and series."""
    metric_exprs = (
        "points",
        "total",
        "total / points AS mean",
        "maximum",
        "late_points",
    )
    return _combine_points(lake.metric_windows.read()).selectExpr(
        "window_start", *SERIES_KEY_COLUMNS, *metric_exprs
    )


def _combine_alarms(parts: DataFrame) -> DataFrame:
    return parts.groupBy("alarm", "window_start").agg(
        F.sum("total").alias("total"), F.sum("points").alias("points")
    )


def raise_alarms(
    lake: Lake, points: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends the partial aggregates used by ``read_firing_alarms``.

    Each point is counted in its event-time window, regardless of how late it arrives.
    """
    partials_df = filter_alarm_points(assign_windows(points)).selectExpr(
        "alarm", "window_start", "value AS total", "1 AS points"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_partial_aggregates(
            lake.alarms, batch_id, {ROWS: _combine_alarms(batch_df)}, _combine_alarms
        )

    return start(partials_df, "alarms", [lake.alarms], write_batch, every)


def read_firing_alarms(lake: Lake) -> DataFrame:
    """Return the windows in which each alarm has fired so far, with their totals."""
    return _combine_alarms(lake.alarms.read()).filter("total > 0")


def _combine_verdicts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "verdict").agg(
        F.sum("statements").alias("statements"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def watch_statements(
    lake: Lake, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends the partial aggregates used by ``read_verdict_counts``.

    Rejected statements and their rejection reasons are appended to the ``rejected`` dataset of
    ``lake.sql_watch`` and published together with the counts.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchTable(batch_df) as classified_df:
            partials_df = classified_df.withColumn(
                "window_start", window_start("ts")
            ).selectExpr(
                "window_start",
                "verdict",
                "1 AS statements",
                "ts AS first_ts",
                "ts AS last_ts",
            )
            rejected_df = classified_df.filter("verdict != 'accepted'").select(
                "*", guard.reason()
            )
            datasets = {ROWS: _combine_verdicts(partials_df), "rejected": rejected_df}
            append_partial_aggregates(
                lake.sql_watch, batch_id, datasets, _combine_verdicts
            )

    verdicts_df = guard.with_verdict(log.select("query_id", "ts", "sql_text")).drop(
        "code"
    )
    return start(verdicts_df, "statements", [lake.sql_watch], write_batch, every)


def read_verdict_counts(lake: Lake) -> DataFrame:
    """Return the current statement count for each window and verdict."""
    return _combine_verdicts(lake.sql_watch.read())
