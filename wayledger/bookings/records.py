"""Deduplicate document records and select the new ones for an insert-only merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.operators.dedup import first_per_key
from wayledger.operators.joins import anti_join
from wayledger.sources.schemas import RECORD_FIELDS

ARRIVAL_ORDER = ("landed_at", "run_id", "line_no")


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``run_id``, ``line_no`` and the given columns, dropping duplicates from replays."""
    return records.select("run_id", "line_no", *columns).distinct()


def get_earliest_records(records: DataFrame, *fields: str) -> DataFrame:
    """Return the earliest record per booking id, with that id's record count as ``copies``.

    Field values break ties between files without line numbers. If ``fields`` are given, only
    those fields are read.
    """
    fields = fields or [name for name in RECORD_FIELDS if name != "booking_id"]
    order_by = [*ARRIVAL_ORDER, *fields]
    return first_per_key(records, "booking_id", order_by, F.count("*").alias("copies"))


def get_new_records(
    records: DataFrame, target_df: DataFrame, *fields: str
) -> DataFrame:
    """Return the earliest record for each booking id that is not in ``target_df``.

    ``target_df`` must be unique on ``booking_id``.
    """
    records_with_id = records.filter("booking_id IS NOT NULL")
    return anti_join(
        get_earliest_records(records_with_id, *fields), target_df, "booking_id"
    )
