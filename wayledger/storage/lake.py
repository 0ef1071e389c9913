"""Directory layout of the data lake."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wayledger.sources.schemas import INCOMING_RECORDS, OCR_DOCUMENTS, SHEET_RECORDS
from wayledger.storage.run_store import RunStore
from wayledger.storage.scratch import create_scratch_folder
from wayledger.storage.store import ROWS, Store
from wayledger.storage.wide_table import WideTable

_JSON_RESPONSES = {"responses": OCR_DOCUMENTS}
_LOOKUP_KEYS_BY_DELIVERY = {ROWS: "delivery_id"}


class Lake:
    """All stores that the jobs publish to, under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.raw_dir = f"{root}/raw"
        self.loaded_sources = Store(spark, f"{root}/loaded")
        self.bookings = WideTable(spark, f"{root}/curated/booking_analytics")
        self.document_queue = Store(spark, f"{root}/documents/queue", {ROWS: "run_id"})
        self.responses = RunStore(
            spark, f"{root}/documents/ocr", _JSON_RESPONSES, "gzip"
        )
        self.sheets = RunStore(spark, f"{root}/documents/extracted")
        self.records = RunStore(
            spark, f"{root}/documents/normalized", {"records": SHEET_RECORDS}
        )
        self.incoming = RunStore(
            spark, f"{root}/documents/incoming", {"records": INCOMING_RECORDS}
        )
        self.ledger = RunStore(spark, f"{root}/documents/ledger")
        self.quarantined_events = Store(
            spark, f"{root}/quarantine/events", _LOOKUP_KEYS_BY_DELIVERY
        )
        self.untagged_events = Store(
            spark, f"{root}/quarantine/untagged_events", _LOOKUP_KEYS_BY_DELIVERY
        )
        self.audited_sql = Store(spark, f"{root}/audit/statements")
        self.sql_watch = Store(spark, f"{root}/audit/watch")
        self.metric_windows = Store(spark, f"{root}/telemetry/metric_windows")
        self.alarms = Store(spark, f"{root}/telemetry/alarms")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared checkpoint folder, for one-off runs."""
        return cls(spark, create_scratch_folder(spark, "lake").path)

    def stores(self) -> list[Store]:
        return [value for value in vars(self).values() if isinstance(value, Store)]

    def report(self, name: str) -> Store:
        return Store(self.spark, f"{self.root}/reports/{name}")
