"""Document pipeline queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wayledger.documents import events, headers, normalize, ocr
from wayledger.operators.sizing import repartition_if_small
from wayledger.plans import ingest
from wayledger.plans.bootstrap import bootstrap_scratch_lake
from wayledger.plans.merge import get_rows_added_since, merge_landed
from wayledger.sources.tables import Tables, read_table
from wayledger.storage.lake import Lake
from wayledger.storage.scratch import materialize


def _read_ocr_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "ocr_documents"), "run_id")


def _read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        headers.deduplicate_sheets(read_table(spark, data_dir, "document_grids")),
        "run_id",
    )


def _materialize_admitted_runs(lake: Lake, tables: Tables) -> DataFrame:
    with ingest.admitted(
        lake, tables["arrival_events"], tables["ocr_documents"]
    ) as runs:
        return materialize(runs)


def decode_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's bucket, file and content tag, and quarantine invalid payloads."""
    decoded = materialize(events.decode(read_table(spark, data_dir, "arrival_events")))
    Lake.scratch(spark).quarantined_events.insert_new(
        events.get_undecodable_deliveries(decoded), "delivery_id"
    )
    return decoded.drop("received_at", "payload")


def admit_document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create one run per distinct document content. Quarantine deliveries that can't start one."""
    return _materialize_admitted_runs(Lake.scratch(spark), Tables(spark, data_dir))


def land_ocr_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and summarize raw OCR responses, to distinguish OCR errors from downstream errors."""
    ingest.land_responses(
        Lake.scratch(spark), read_table(spark, data_dir, "ocr_documents")
    )
    return ocr.summarize_responses(_read_ocr_responses(spark, data_dir))


def extract_document_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction stage and return the lines of the published sheets."""
    lake = Lake.scratch(spark)
    ingest.extract(lake, read_table(spark, data_dir, "ocr_documents"))
    return ocr.explode_sheet_lines(lake.sheets.read())


def document_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense cell grid of every document table, including those extraction skips."""
    return ocr.table_cells(_read_ocr_responses(spark, data_dir))


def dangling_block_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return child references in OCR responses that point to a missing block."""
    return ocr.dangling_references(_read_ocr_responses(spark, data_dir))


def map_document_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sheet header to its record field."""
    return headers.header_columns(_read_sheets(spark, data_dir))


def check_document_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sheet's headers and report any that are missing or unknown."""
    return headers.validate_headers(_read_sheets(spark, data_dir))


def parse_document_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse result for every booking date in the sheets."""
    return normalize.parse_date_cells(_read_sheets(spark, data_dir))


def parse_document_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse result for every amount in the sheets."""
    return normalize.parse_amount_cells(_read_sheets(spark, data_dir))


def parse_document_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse result for every spelling of a status, product or payment value."""
    return normalize.parse_domain_cells(_read_sheets(spark, data_dir))


def normalize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the normalization stage and return the published records."""
    lake = Lake.scratch(spark)
    ingest.normalize_sheets(lake, _read_sheets(spark, data_dir))
    records = lake.records.read("records").select("run_id", "row_no", *headers.FIELDS)
    return records.withColumn("booking_date", records["booking_date"].cast("date"))


def rejected_document_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the normalization stage and return the rejected rows with their rejection reasons."""
    lake = Lake.scratch(spark)
    ingest.normalize_sheets(lake, _read_sheets(spark, data_dir))
    return lake.records.read("rejects")


def missing_provider_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted rows missing the airline or hotel required by their product type."""
    return normalize.find_missing_providers(
        normalize.read_rows(_read_sheets(spark, data_dir))
    )


def repeated_ids_in_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking ids that are duplicated within a sheet."""
    return normalize.find_duplicate_ids(
        normalize.read_rows(_read_sheets(spark, data_dir))
    )


def normalization_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's row counts and whether it proceeds to the merge."""
    return normalize.summarize_runs(normalize.read_rows(_read_sheets(spark, data_dir)))


def normalization_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List warnings per run: unknown or missing headers, missing providers and duplicate ids."""
    return normalize.warnings(
        materialize(normalize.read_rows(_read_sheets(spark, data_dir)))
    )


def ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full document pipeline and return the inserted bookings with their source runs."""
    tables = Tables(spark, data_dir)
    lake = bootstrap_scratch_lake(spark, data_dir)
    baseline = lake.bookings.current()
    ingest.ingest(lake, tables["arrival_events"], tables["ocr_documents"])
    return get_rows_added_since(lake, baseline, with_origin=True).drop("line_no")


def ingestion_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the document pipeline up to the merge and return all quarantined items with reasons."""
    lake = Lake.scratch(spark)
    tables = Tables(spark, data_dir)
    ingest.extract_and_normalize_documents(
        lake, _materialize_admitted_runs(lake, tables), tables["ocr_documents"]
    )
    return ingest.quarantine(lake)


def merge_landed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all sheets, merge the landed files and return the inserted bookings."""
    lake = bootstrap_scratch_lake(spark, data_dir)
    baseline = lake.bookings.current()
    ingest.normalize_sheets(lake, _read_sheets(spark, data_dir))
    merge_landed(lake)
    return get_rows_added_since(lake, baseline, with_origin=True)


def trace_booking_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the document pipeline and return each new value as scanned, normalized and published."""
    tables = Tables(spark, data_dir)
    lake = bootstrap_scratch_lake(spark, data_dir)
    ingest.ingest(lake, tables["arrival_events"], tables["ocr_documents"])
    return ingest.trace_bookings(lake)
