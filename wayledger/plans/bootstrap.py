"""Publish the wide table from the five operational sources."""

import logging
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import SparkSession

from wayledger.bookings.wide import build_wide_rows
from wayledger.operators.task_size import bounded_tasks
from wayledger.session import run_concurrently
from wayledger.sources.csv_folders import get_malformed_records, read_csv_folders
from wayledger.sources.schemas import OPERATIONAL_SOURCES
from wayledger.sources.tables import Sources, Tables
from wayledger.storage.lake import Lake
from wayledger.storage.store import ROWS, Version
from wayledger.storage.wide_table import ORIGINS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BootstrapReport:
    rows: int
    without_customer: int


def load_csv_sources(lake: Lake, multiline: bool | None = None) -> Sources:
    """Parse the lake's raw CSV folders once into Parquet, and log each malformed record.

    The loaded sources and the ``malformed`` log are stored as datasets in ``lake.loaded_sources``.
    """
    parsed = read_csv_folders(lake.spark, lake.raw_dir, multiline)
    with lake.loaded_sources.change("load") as change:
        change.replace(parsed)
        loaded = {name: change.read(name) for name in parsed}
        change.replace({"malformed": get_malformed_records(loaded)})
        change.publish()
    return loaded


def bootstrap(lake: Lake, sources: Sources | None = None) -> BootstrapReport:
    """Atomically replace the wide table. ``sources`` defaults to the lake's CSV folders."""
    sources = load_csv_sources(lake) if sources is None else sources
    inputs = [sources[name] for name in OPERATIONAL_SOURCES]
    with bounded_tasks(*inputs), lake.bookings.change("bootstrap") as change:
        change.start_from(Version())
        change.append({ROWS: build_wide_rows(sources)})
        staged_rows = change.read()
        origins = staged_rows.selectExpr(
            "booking_id", "string(NULL) AS run_id", "int(NULL) AS line_no"
        )
        counts = staged_rows.selectExpr("count(*)", "count_if(customer_id IS NULL)")
        actions = [counts.first, partial(change.append, {ORIGINS: origins})]
        report = BootstrapReport(*run_concurrently(lake.spark, actions)[0])
        change.publish(
            rows=report.rows,
            baseline=asdict(report),
            unbroken_since=change.base.number + 1,
            earlier_spans=[],
        )
    log.info("Published %s: %s", lake.bookings.location, report)
    return report


def bootstrap_scratch_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake and bootstrap its wide table from the tables in ``data_dir``."""
    lake = Lake.scratch(spark)
    bootstrap(lake, Tables(spark, data_dir))
    return lake
