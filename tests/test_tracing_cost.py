"""Tests that document lineage tracing doesn't shuffle bookings from the operational sources."""

from tests.odd_tables import ARRIVAL_EVENTS, OCR_DOCUMENTS
from tests.samples import booking
from tests.support import LARGE_TABLE_SETTINGS, get_max_shuffle_rows, write_tables
from wayledger.documents.queries import trace_booking_lineage
from wayledger.session import settings


def test_bookings_without_a_document_are_not_shuffled(spark, tmp_path):
    tables = {
        "bookings": [booking(f"S{number}") for number in range(20_000)],
        "arrival_events": ARRIVAL_EVENTS,
        "ocr_documents": OCR_DOCUMENTS,
    }
    with settings(spark, LARGE_TABLE_SETTINGS):
        lineage_df = trace_booking_lineage(spark, write_tables(tmp_path, tables))
        assert get_max_shuffle_rows(lineage_df) < 2_000
        assert lineage_df.collect()
