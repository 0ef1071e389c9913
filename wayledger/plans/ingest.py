"""Batch jobs for the document ingestion pipeline: admit, extract, normalize, merge.

Each stage publishes its own output and can be run independently or rerun. Invalid events, documents
and rows are quarantined with a reason. They are not retried and do not affect other data.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.documents import events, lineage, normalize, ocr
from wayledger.operators.joins import (
    anti_join,
    fetch_by_keys,
    join_dimension,
    filter_by_keys,
    prefilter_by_keys,
    union_all,
)
from wayledger.operators.sizing import repartition_if_small
from wayledger.operators.task_size import bounded_tasks
from wayledger.plans.merge import MergeError, MergeReport, merged
from wayledger.storage.lake import Lake
from wayledger.storage.run_store import RUNS
from wayledger.storage.scratch import ScratchTable
from wayledger.storage.store import ROWS, Version
from wayledger.storage.wide_table import ORIGINS

log = logging.getLogger(__name__)

_ARRIVAL_COLUMNS = ("run_id", "document_key", "first_delivery_id", "first_received_at")


@contextmanager
def admitted(
    lake: Lake,
    deliveries: DataFrame,
    documents: DataFrame,
    rule: events.ArrivalRule = events.DEFAULT_RULE,
) -> Iterator[DataFrame]:
    """Quarantine undecodable or inadmissible deliveries and yield the admitted runs."""
    with (
        bounded_tasks(deliveries),
        ScratchTable(events.decode(deliveries, rule)) as decoded,
        ScratchTable(events.resolve_run_ids(decoded, documents)) as resolved,
    ):
        rejected = events.get_undecodable_deliveries(decoded).unionByName(
            events.get_inadmissible_deliveries(decoded, resolved)
        )
        lake.quarantined_events.insert_new(rejected, "delivery_id")
        yield events.get_admitted_runs(resolved)


def land_responses(lake: Lake, documents: DataFrame) -> None:
    """Store raw OCR responses as JSON Lines, once per run because its content is immutable."""
    with bounded_tasks(documents):
        if lake.responses.current().number:
            documents = anti_join(documents, lake.responses.read(RUNS), "run_id")
            if documents.isEmpty():
                return
        runs = documents.select("run_id", "document_key")
        lake.responses.put(runs, responses=repartition_if_small(documents, "run_id"))


def extract(lake: Lake, documents: DataFrame) -> Version:
    """Store the raw responses, then publish each run's extracted sheet or failure ``reason``.

    Returns the batch version to pass to ``lake.sheets.read``.
    """
    land_responses(lake, documents)
    reason = F.when(F.isnull("lines"), "no_table")
    with bounded_tasks(documents):
        sheets = ocr.sheets(repartition_if_small(documents, "run_id"))
        return lake.sheets.put(sheets.withColumn("reason", reason))


def normalize_sheets(lake: Lake, sheets: DataFrame) -> Version:
    """Publish normalized ``records``, ``rejects``, ``warnings``, ``quarantine`` and per-run counts.

    ``sheets`` has one row per run. Its ``landed_at`` column defaults to the current time and orders
    the records in the merge. Returns the batch version to pass to ``lake.records.read``.
    """
    if "landed_at" not in sheets.columns:
        sheets = sheets.withColumn("landed_at", F.lit(datetime.now(UTC)))
    with (
        bounded_tasks(sheets),
        ScratchTable(normalize.read_rows(sheets, "landed_at")) as rows,
    ):
        return lake.records.put(
            normalize.summarize_runs(rows).drop("booking_ids"),
            records=normalize.number_accepted_records(rows),
            rejects=normalize.rejects(rows),
            warnings=normalize.warnings(rows),
            quarantine=normalize.find_unusable_sheets(rows).selectExpr(
                "run_id",
                "'normalize' AS stage",
                "'missing_headers' AS reason",
                "fields",
            ),
        )


def extract_and_normalize_documents(
    lake: Lake, runs: DataFrame, documents: DataFrame
) -> tuple[Version, Version]:
    """Extract and normalize the documents of admitted runs. Returns each stage's batch version."""
    sheets_version = extract(lake, fetch_by_keys(documents, runs, "run_id"))
    arrival_times = runs.selectExpr("run_id", "first_received_at AS landed_at")
    sheets = ocr.with_header(
        lake.sheets.read(RUNS, sheets_version).filter("reason IS NULL")
    )
    return sheets_version, normalize_sheets(lake, sheets.join(arrival_times, "run_id"))


def land_records(lake: Lake, records: DataFrame) -> Version:
    """Write externally normalized records to ``lake.incoming`` as JSON Lines."""
    return lake.incoming.put(
        records.select("run_id").distinct(), records=records.distinct()
    )


def ingest(
    lake: Lake,
    deliveries: DataFrame,
    documents: DataFrame,
    rule: events.ArrivalRule = events.DEFAULT_RULE,
    skip_settled: bool = False,
) -> MergeReport | None:
    """Process arrival events end to end into the wide table and record each run's outcome.

    The ledger is written last, so unfinished runs are reprocessed after an interruption. Runs
    awaiting an OCR response resume as soon as it appears in ``documents``, with or without a new
    event. ``skip_settled`` skips admitted runs that are already in the ledger, unless they were
    rolled back. Returns the merge report, or None if no records were accepted.
    """
    lake.bookings.require()
    has_ledger = lake.ledger.current().number > 0
    with admitted(lake, deliveries, documents, rule) as admitted_runs:
        pending_runs = admitted_runs.select(*_ARRIVAL_COLUMNS)
        if has_ledger:
            previous_runs = ledger(lake)
            waiting_runs = previous_runs.filter("outcome = 'no_response'").select(
                *_ARRIVAL_COLUMNS
            )
            excluded_runs = (
                previous_runs.filter("outcome != 'rolled_back'")
                if skip_settled
                else waiting_runs
            )
            ids_with_response = filter_by_keys(
                documents.select("run_id"), waiting_runs, "run_id"
            )
            pending_runs = anti_join(pending_runs, excluded_runs, "run_id").unionByName(
                waiting_runs.join(ids_with_response, "run_id")
            )
        with ScratchTable(pending_runs) as runs:
            return (
                None
                if has_ledger and runs.isEmpty()
                else _process_runs(lake, runs, documents)
            )


def ledger(lake: Lake, run_id: str | None = None) -> DataFrame:
    """Return the outcomes of all ingested runs, or of one, reconciled with the current table.

    A run whose merge was reverted by a restore or reload is ``rolled_back``, with null ``visible``.
    """
    entries = (
        lake.ledger.read() if run_id is None else lake.ledger.read_run(RUNS, run_id)
    )
    is_rolled_back = (F.col("outcome") == "merged") & ~lake.bookings.still_holds(
        F.col("table_version")
    )
    return entries.withColumns(
        {
            "outcome": F.when(is_rolled_back, "rolled_back").otherwise(
                F.col("outcome")
            ),
            "visible": F.when(~is_rolled_back, F.col("visible")),
        }
    )


def _process_runs(
    lake: Lake, runs: DataFrame, documents: DataFrame
) -> MergeReport | None:
    sheets_version, records_version = extract_and_normalize_documents(
        lake, runs, documents
    )
    records = lake.records.read("records", records_version)
    stage_results = [
        runs,
        lake.sheets.read(RUNS, sheets_version).selectExpr(
            "run_id", "reason IS NULL AS has_table"
        ),
        lake.records.read(RUNS, records_version),
    ]
    if records.isEmpty():
        _write_ledger(
            lake,
            [*stage_results, _get_booking_visibility(records, records)],
            lake.bookings.current(),
        )
        return None
    with merged(lake, records) as result:
        _write_ledger(
            lake,
            [*stage_results, _get_booking_visibility(records, result.present)],
            result.version,
        )
        return result.report


def _get_booking_visibility(
    records: DataFrame, visible_bookings: DataFrame
) -> DataFrame:
    """Flag each run's distinct booking ids as ``visible`` or ``invisible`` in the table."""
    visible_ids = visible_bookings.select("booking_id", F.lit(1).alias("visible"))
    ids = records.select("run_id", "booking_id").distinct()
    joined = join_dimension(
        ids, visible_ids, "booking_id", spread_by=["run_id"], key_source=records
    )
    return joined.selectExpr(
        "run_id", "visible", "if(visible IS NULL, 1, NULL) AS invisible"
    )


def _write_ledger(
    lake: Lake, stage_results: list[DataFrame], table_version: Version
) -> None:
    """Aggregate the stage results by run in a single shuffle and write them to the ledger."""
    run_cols = [*_ARRIVAL_COLUMNS[1:], "has_table", "outcome", "accepted", "rejected"]
    run_summaries = (
        union_all(stage_results)
        .groupBy("run_id")
        .agg(
            *[F.max(name).alias(name) for name in run_cols],
            *[F.count(name).alias(name) for name in ("visible", "invisible")],
        )
    )
    # When streaming, this runs in the micro-batch session, so the merge's task limits don't apply.
    with (
        bounded_tasks(run_summaries),
        ScratchTable(_derive_run_outcomes(run_summaries)) as entries,
    ):
        if failed_run := entries.filter("invisible > 0").first():
            raise MergeError(
                f"Bookings of run {failed_run.run_id} are not in the table after merging."
            )
        lake.ledger.put(
            entries.drop("invisible").withColumn(
                "table_version", F.lit(table_version.number)
            )
        )
    log.info(
        "Ingested documents into version %s of %s",
        table_version.number,
        lake.bookings.location,
    )


def _derive_run_outcomes(run_summaries: DataFrame) -> DataFrame:
    """Derive each run's outcome from its last stage. Only readable sheets contribute row counts."""
    outcome = (
        F.when(F.isnull("has_table"), "no_response")
        .when(~F.col("has_table"), "no_table")
        .when(F.col("outcome") == "ready", "merged")
        .otherwise(F.col("outcome"))
    )
    is_readable = F.col("outcome").isin("ready", "no_records")
    return run_summaries.select(
        *_ARRIVAL_COLUMNS,
        outcome.alias("outcome"),
        *[
            F.when(is_readable, F.col(name)).otherwise(0).alias(name)
            for name in ("accepted", "rejected")
        ],
        "visible",
        "invisible",
    )


def quarantine(lake: Lake) -> DataFrame:
    """Return all deliveries, documents and rows that ``ingest`` rejected, with stage and reason."""
    rejected_rows = lake.records.read("rejects").withColumn("stage", F.lit("normalize"))
    quarantined = union_all(
        [
            lake.quarantined_events.read(),
            lake.sheets.read()
            .filter("reason IS NOT NULL")
            .withColumn("stage", F.lit("extract")),
            lake.records.read("quarantine"),
            rejected_rows,
        ]
    )
    return quarantined.select(
        "stage", "reason", "delivery_id", "run_id", "row_no", "fields"
    )


def trace_bookings(lake: Lake, run_id: str | None = None) -> DataFrame:
    """Return the lineage of bookings added by ingestion, optionally for one run. Read-only."""
    table = lake.bookings
    version = lake.bookings.require()
    origins = table.read(ORIGINS, version).filter("run_id IS NOT NULL")
    lineage_sources = [
        (lake.records, "records"),
        (lake.responses, "responses"),
        (lake.ledger, RUNS),
    ]
    if run_id is None:
        stage_dfs = [store.read(dataset) for store, dataset in lineage_sources]
    else:
        origins = origins.filter(F.col("run_id") == run_id)
        stage_dfs = [
            store.read_run(dataset, run_id) for store, dataset in lineage_sources
        ]
    records, responses, runs = stage_dfs
    candidate_bookings = prefilter_by_keys(
        table.read(ROWS, version), origins, "booking_id"
    )
    candidate_responses = prefilter_by_keys(responses, origins, "run_id")
    return lineage.trace_lineage(
        candidate_bookings.join(origins, "booking_id"),
        records,
        candidate_responses,
        runs,
    )
