"""Fault injection and recovery drills. Run these only against a disposable lake."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.functions.money import money_sum
from wayledger.operators.joins import union_all
from wayledger.operators.task_size import repartition_by_key
from wayledger.plans.bootstrap import bootstrap
from wayledger.plans.merge import merge
from wayledger.sources.tables import Sources
from wayledger.storage.lake import Lake
from wayledger.storage.scratch import materialize
from wayledger.storage.store import ROWS, Version
from wayledger.storage.wide_table import WideTable, read_location


class _SimulatedInterrupt(BaseException):
    """Aborts a job like a real interrupt, bypassing ``except Exception`` handlers."""


class _InterruptingTable(WideTable):
    def commit(self, version: Version) -> None:
        raise _SimulatedInterrupt


def stop_before_publishing[T](
    job: Callable[[Lake, T], object], lake: Lake, given: T
) -> None:
    """Run the real job and interrupt it after it writes its data, just before it commits."""
    failing_lake = Lake(lake.spark, lake.root)
    failing_lake.bookings = _InterruptingTable(lake.spark, lake.bookings.location)
    with suppress(_SimulatedInterrupt):
        job(failing_lake, given)


def run_reload_drill(lake: Lake, sources: Sources, records: DataFrame) -> DataFrame:
    """Bootstrap, interrupt a reload, retry it and merge. Returns the table read by path alone."""
    bootstrap(lake, sources)
    stop_before_publishing(bootstrap, lake, sources)
    bootstrap(lake, sources)
    merge(lake, records)
    return read_location(lake.spark, lake.bookings.location)


def run_restart_drill(lake: Lake, records: DataFrame) -> DataFrame:
    """Merge an empty batch, interrupt a merge before it commits, restart it, then replay it.

    Returns one row of metrics per attempt, computed on the version visible to readers afterwards.
    """
    table = lake.bookings
    attempts = [
        (merge, records.filter(F.lit(False))),
        (partial(stop_before_publishing, merge), records),
        (merge, records),
        (merge, records),
    ]
    metrics = []
    for attempt_number, (run_attempt, batch) in enumerate(attempts, start=1):
        version_before = table.require()
        run_attempt(lake, batch)
        version_after = table.current()
        count_before = table.read(ROWS, version_before).agg(F.count("*")).scalar()
        ids = repartition_by_key(
            table.read(ROWS, version_after).select("booking_id"), "booking_id"
        )
        counts = ids.selectExpr(
            f"{attempt_number} AS attempt",
            "count(*) AS bookings",
            "count(DISTINCT booking_id) AS distinct_ids",
        )
        metrics.append(
            counts.withColumns(
                {
                    "added": F.col("bookings") - count_before,
                    "published": F.lit(version_after.number != version_before.number),
                }
            )
        )
    return union_all(metrics)


def run_restore_drill(lake: Lake, records: DataFrame) -> DataFrame:
    """Merge, then restore the merge's backup. Returns a row of reader-visible totals per stage."""
    sum_exprs = [
        money_sum(name).alias(name)
        for name in ("total_amount", "confirmed_revenue", "approved_paid_amount")
    ]

    def compute_totals(stage: str) -> DataFrame:
        bookings = lake.bookings.read()
        return bookings.agg(
            F.lit(stage).alias("stage"), F.count("*").alias("bookings"), *sum_exprs
        )

    initial_totals = compute_totals("before")
    report = merge(lake, records)
    merged_totals = materialize(compute_totals("merged"))
    if report.added:
        lake.bookings.restore()
    return union_all([initial_totals, merged_totals, compute_totals("restored")])
