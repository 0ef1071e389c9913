"""Decode file arrival events and deduplicate them into one run per distinct document.

The run ID is the file's ETag, so identical content maps to the same run regardless of its object
key or how many times the event is delivered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.functions.arrays import evaluate_once
from wayledger.functions.text import null_if_empty
from wayledger.operators.dedup import first_per_key
from wayledger.operators.joins import join_dimension, filter_by_keys

# File extensions supported by OCR.
_SUPPORTED_FILE_PATTERN = r"(?i)\.(?:pdf|png|jpg|jpeg|tiff|tif)\z"


@dataclass(frozen=True)
class ArrivalRule:
    """Filter for bus events that trigger a run. Prefix and suffix match the key before decoding."""

    source: str = "aws.s3"
    detail_type: str = "Object Created"
    bucket: str = "travel-lake"
    key_prefix: str = "incoming-documents/"
    key_suffix: str = ".pdf"


DEFAULT_RULE = ArrivalRule()

# Covers both bus and manual payloads. For duplicate JSON keys, the last value is used.
_PAYLOAD_SCHEMA = """
    source variant, `detail-type` variant, bucket variant, key variant, etag variant,
    detail struct<bucket: struct<name: variant>, object: struct<key: variant, etag: variant>>
"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_valid_json(payload: Column) -> Column:
    """Check that the payload is valid JSON with no trailing content.

    The parser ignores anything after the first value. To detect trailing content, wrap the payload
    in an array and check that the second element is an appended sentinel. The sentinel is the
    payload's own hash, so the payload cannot forge it.
    """
    sentinel = F.sha2(payload, 256)
    wrapped = F.concat(F.lit("["), payload, F.lit(',"'), sentinel, F.lit('"]'))
    return (
        F.get(F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )


def _get_json_string(path: str) -> Column:
    """Return the payload value at ``path``, or null if it is not a JSON string."""
    value = F.col(f"json{path}")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _form_decode(key: Column) -> Column:
    """Decode a form-encoded key, preserving percent signs that don't start a valid escape."""
    return F.url_decode(F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25"))


def decode(events: DataFrame, rule: ArrivalRule = DEFAULT_RULE) -> DataFrame:
    """Add ``shape``, ``bucket``, ``document_key``, ``etag``, ``starts_run`` and ``supported``."""
    parsed = F.when(
        _is_valid_json(F.col("payload")),
        F.from_json("payload", _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    parsed_events = events.withColumn("json", evaluate_once(parsed)).select(
        *events.columns,
        _get_json_string(".source").alias("source"),
        _get_json_string(".`detail-type`").alias("detail_type"),
        F.struct(
            _get_json_string(".detail.bucket.name").alias("bucket"),
            _get_json_string(".detail.object.key").alias("key"),
            _get_json_string(".detail.object.etag").alias("etag"),
        ).alias("bus"),
        F.struct(
            _get_json_string(".bucket").alias("bucket"),
            _get_json_string(".key").alias("key"),
            _get_json_string(".etag").alias("etag"),
        ).alias("manual"),
    )
    is_bus = F.expr("bus.bucket IS NOT NULL AND bus.key IS NOT NULL")
    is_manual = F.expr("manual.bucket IS NOT NULL AND manual.key IS NOT NULL")
    s3_object = F.when(is_bus, F.col("bus")).when(is_manual, F.col("manual"))
    matches_rule = (
        F.col("source").eqNullSafe(rule.source)
        & F.col("detail_type").eqNullSafe(rule.detail_type)
        & (F.col("bus.bucket") == rule.bucket)
        & F.col("bus.key").startswith(rule.key_prefix)
        & F.col("bus.key").endswith(rule.key_suffix)
    )
    return parsed_events.select(
        *events.columns,
        F.when(is_bus, "bus")
        .when(is_manual, "manual")
        .otherwise("invalid")
        .alias("shape"),
        s3_object["bucket"].alias("bucket"),
        _form_decode(s3_object["key"]).alias("document_key"),
        null_if_empty(F.btrim(s3_object["etag"], F.lit('"'))).alias("etag"),
        F.when(is_bus, matches_rule).otherwise(is_manual).alias("starts_run"),
    ).withColumn(
        "supported",
        F.col("document_key").rlike(_SUPPORTED_FILE_PATTERN).eqNullSafe(True),
    )


def resolve_run_ids(decoded_events: DataFrame, documents: DataFrame) -> DataFrame:
    """Return deliveries that trigger a run on a supported file, with ``run_id`` where resolvable.

    A delivery without an ETag falls back to the minimum ``run_id`` known for its ``document_key``.
    """
    eligible = decoded_events.filter("starts_run AND supported")
    with_etag = eligible.filter("etag IS NOT NULL").withColumn("run_id", F.col("etag"))
    without_etag = eligible.filter("etag IS NULL")
    run_id_lookup = documents.groupBy("document_key").agg(
        F.min("run_id").alias("run_id")
    )
    filtered_lookup = filter_by_keys(run_id_lookup, without_etag, "document_key")
    resolved_by_key = join_dimension(
        without_etag, filtered_lookup, "document_key", spread_by=["delivery_id"]
    )
    return with_etag.unionByName(resolved_by_key)


def get_admitted_runs(resolved_deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``run_id``, keeping the earliest along with the delivery count."""
    return first_per_key(
        resolved_deliveries.filter("run_id IS NOT NULL"),
        "run_id",
        ["received_at", "delivery_id", "document_key"],
        F.count("*").alias("deliveries"),
    ).selectExpr(
        "run_id",
        "document_key",
        "delivery_id AS first_delivery_id",
        "received_at AS first_received_at",
        "deliveries",
    )


def to_quarantine_rows(deliveries: DataFrame, stage: str, reason: str) -> DataFrame:
    """Project deliveries to the quarantine schema, including the raw payload."""
    labels = [F.lit(stage).alias("stage"), F.lit(reason).alias("reason")]
    return deliveries.select("delivery_id", "received_at", *labels, "payload")


def get_undecodable_deliveries(decoded_events: DataFrame) -> DataFrame:
    return to_quarantine_rows(
        decoded_events.filter("shape = 'invalid'"), "decode", "invalid_payload"
    )


def get_inadmissible_deliveries(
    decoded_events: DataFrame, resolved_deliveries: DataFrame
) -> DataFrame:
    """Return deliveries that should trigger a run but have an unsupported extension or no run ID."""
    unsupported = decoded_events.filter("starts_run AND NOT supported")
    return to_quarantine_rows(
        unsupported, "admit", "unsupported_extension"
    ).unionByName(
        to_quarantine_rows(
            resolved_deliveries.filter("run_id IS NULL"), "admit", "no_run_identity"
        )
    )
