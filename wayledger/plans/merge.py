"""Insert-only merge of document records into the published wide table.

Existing bookings are never updated, so a merge is idempotent. It looks up the incoming ids in the
table's key index once and writes only the new rows.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.bookings.records import get_earliest_records
from wayledger.bookings.wide import record_rows
from wayledger.operators.joins import anti_join, can_broadcast_keys, get_existing_keys
from wayledger.operators.sizing import fits_broadcast, fits_single_task_sort
from wayledger.operators.task_size import bounded_tasks, repartition_by_key
from wayledger.sources.json_records import read_json_records
from wayledger.storage.lake import Lake
from wayledger.storage.scratch import ScratchTable
from wayledger.storage.store import ROWS, Version
from wayledger.storage.wide_table import ORIGINS

log = logging.getLogger(__name__)

_IS_NEW = "booking_id IS NOT NULL AND known IS NULL"


class MergeError(RuntimeError):
    """Raised when the result of a merge fails validation."""


@dataclass(frozen=True)
class MergeReport:
    """Record counts by merge outcome. ``received`` is the sum of the other four."""

    received: int
    without_id: int
    repeated: int
    already_present: int
    added: int


@dataclass(frozen=True)
class Merged:
    """The table's ``version`` after a merge, and the batch's ids that are ``present`` in it."""

    report: MergeReport
    version: Version
    present: DataFrame


def merge_folder(lake: Lake, incoming_dir: str) -> MergeReport:
    """Merge the JSON Lines records found under a folder."""
    lake.bookings.require()
    return merge(lake, read_json_records(lake.spark, incoming_dir))


def merge_landed(lake: Lake, run_id: str | None = None) -> MergeReport:
    """Merge the latest normalized records of one run, or of all runs, from the landing area.

    Duplicate ids resolve to the first record by ``run_id`` and ``line_no``, so merging the runs
    one by one in that order produces the same table.
    """
    lake.bookings.require()
    store = lake.records
    records = (
        store.read("records") if run_id is None else store.read_run("records", run_id)
    )
    return merge(lake, records.withColumn("landed_at", F.lit(None).cast("timestamp")))


def merge(lake: Lake, records: DataFrame) -> MergeReport:
    """Atomically insert the earliest record for each new booking id.

    The previous version is kept as a backup. Nothing is written if there are no new rows.
    """
    with merged(lake, records) as result:
        return result.report


@contextmanager
def merged(lake: Lake, records: DataFrame) -> Iterator[Merged]:
    """Context manager form of ``merge`` that also exposes the batch's ids present in the table."""
    table = lake.bookings
    table.require()
    with table.change("merge") as change, bounded_tasks(
        *_get_shuffle_inputs(records, change.read(ORIGINS))
    ):
        existing_keys = get_existing_keys(change.read(ORIGINS), records, "booking_id")
        flagged_keys = existing_keys.withColumn("known", F.lit(True))
        with ScratchTable(
            get_earliest_records(records).join(flagged_keys, "booking_id", "left")
        ) as classified:
            report, version = _build_merge_report(classified), change.base
            present_ids = classified.filter("known").select("booking_id")
            if report.added:
                new_df = classified.filter(_IS_NEW)
                new_df = new_df.coalesce(1) if fits_single_task_sort(new_df) else new_df
                origins = new_df.select("booking_id", "run_id", "line_no")
                change.append({ROWS: record_rows(new_df), ORIGINS: origins})
                # Published files are immutable, so only the new ones need counting.
                previous_count = version.notes["rows"]
                written_count = change.written().count()
                if written_count != report.added:
                    raise MergeError(
                        f"Of {report.added} new rows, {written_count} were written."
                    )
                backup = table.back_up(version)
                version = change.publish(
                    rows=previous_count + written_count,
                    backup=backup,
                    merge=asdict(report),
                )
                present_ids = present_ids.union(
                    table.read(ROWS, version.newest()).select("booking_id")
                )
            log.info("Merged into %s: %s", table.location, report)
            yield Merged(report, version, present_ids)


def _get_shuffle_inputs(records: DataFrame, key_index: DataFrame) -> list[DataFrame]:
    """Return the inputs a merge shuffles, omitting the index if the batch ids can be broadcast."""
    return (
        [records] if can_broadcast_keys(records, "booking_id") else [records, key_index]
    )


def _build_merge_report(classified: DataFrame) -> MergeReport:
    counts = classified.selectExpr(
        "coalesce(sum(copies), 0) AS received",
        "coalesce(sum(copies) FILTER (WHERE booking_id IS NULL), 0) AS without_id",
        "coalesce(sum(copies - 1) FILTER (WHERE booking_id IS NOT NULL), 0) AS repeated",
        "count(known) AS already_present",
        f"count_if({_IS_NEW}) AS added",
    )
    return MergeReport(**counts.first().asDict())


def get_rows_added_since(
    lake: Lake, before: Version, with_origin: bool = False
) -> DataFrame:
    """Return the rows merged into the table since version ``before``.

    ``with_origin`` adds the ``run_id`` and ``line_no`` of each row's source record. Only the newer
    files are read, unless the table has been rewritten since that version.
    """
    table = lake.bookings
    current = lake.bookings.require()

    def read_added(dataset: str) -> DataFrame:
        old_batches = set(before.batches.get(dataset, ()))
        current_batches = current.batches[dataset]
        if old_batches.issubset(current_batches):
            new_batches = [
                batch for batch in current_batches if batch not in old_batches
            ]
            return table.read(dataset, replace(current, batches={dataset: new_batches}))
        return anti_join(
            table.read(dataset, current), table.read(ROWS, before), "booking_id"
        )

    added_df = read_added(ROWS)
    if not with_origin:
        return added_df
    origins = read_added(ORIGINS)
    added_df = (
        added_df
        if fits_broadcast(origins)
        else repartition_by_key(added_df, "booking_id")
    )
    return added_df.join(origins, "booking_id", "left")
