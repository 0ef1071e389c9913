"""Pipeline log views. Redelivered lines are exact duplicates and are counted once.

Lines are filtered before deduplication, so only the few matching rows are shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.functions.arrays import names_where
from wayledger.functions.text import WHITESPACE_PATTERN, first_match
from wayledger.operators.joins import join_dimension
from wayledger.operators.ordering import top, top_n_per_group, with_running_aggregates

RUN_ID_PATTERN = "(?<![0-9a-f])([0-9a-f]{32})(?![0-9a-f])"

# Word stems that mark a line as a possible failure, and the sources searched for them.
ERROR_KEYWORDS = ("error", "exception", "traceback", "rechazad", "descartad", "fallo")
ERROR_SOURCES = ("extract", "normalize", "query", "merge_error")


class Panel(NamedTuple):
    source: str
    lines: int
    phrases: tuple[str, ...]


# Dashboard log panels. The phrases match messages logged by the components.
PANELS = {
    "merge_activity": Panel(
        "merge",
        60,
        (
            "Tabla sabana",
            "anti-join",
            "A incorporar",
            "Registros recibidos",
            "Backup",
            "Todos los booking_id",
        ),
    ),
    "sql_activity": Panel(
        "query", 60, ("SQL ejecutado", "RECHAZADO", "QueryExecutionId")
    ),
    "discarded_rows": Panel("normalize", 50, ("FILA DESCARTADA",)),
    "rejected_sql": Panel("query", 50, ("RECHAZADO",)),
}

# The prefix of each counter in the merge job's log messages.
MERGE_COUNTER_PREFIXES = {
    "received": "Registros recibidos: ",
    "already_present": "anti-join: ",
    "added": "A incorporar: ",
}

# Fields of the REPORT line logged at the end of a function invocation.
REPORT_FIELDS = {
    "init_ms": "Init Duration",
    "duration_ms": "Duration",
    "memory_size_mb": "Memory Size",
    "memory_used_mb": "Max Memory Used",
}

_EXECUTED_SQL_PREFIX = "SQL ejecutado: "


def _order_by_latest() -> list[Column]:
    return [F.desc("ts"), F.desc("log_id")]


def get_latest_errors(logs_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest log lines from ``ERROR_SOURCES`` that contain an error keyword."""
    has_error_keyword = F.col("message").rlike(f"(?i){'|'.join(ERROR_KEYWORDS)}")
    errors_df = logs_df.filter(F.col("source").isin(*ERROR_SOURCES) & has_error_keyword)
    deduplicated_df = errors_df.select("log_id", "ts", "source", "message").distinct()
    return top(deduplicated_df, limit, *_order_by_latest())


def build_activity_panels(logs_df: DataFrame) -> DataFrame:
    """Return the latest lines for each panel in a single scan of the log."""
    source = F.col("source")
    message = F.col("message")
    panel_filters = {
        name: (source == panel.source) & message.rlike("|".join(panel.phrases))
        for name, panel in PANELS.items()
    }
    panel_logs_df = (
        logs_df.filter(source.isin([panel.source for panel in PANELS.values()]))
        .select(
            F.explode(names_where(panel_filters)).alias("panel"),
            "log_id",
            "ts",
            "message",
        )
        .distinct()
    )
    limits = [panel.lines for panel in PANELS.values()]
    panel_limit = F.map_from_arrays(F.lit(list(PANELS)), F.lit(limits))[F.col("panel")]
    ranked_df = top_n_per_group(
        panel_logs_df, ["panel"], max(limits), *_order_by_latest()
    )
    limited_df = ranked_df.filter(F.col("rank") <= panel_limit)
    return limited_df.select("panel", "rank", "log_id", "ts", "message")


def extract_merge_counters(logs_df: DataFrame) -> DataFrame:
    """Extract the received, already present and added counts logged by each merge invocation."""

    def first_non_null(name: str) -> Column:
        return F.min(F.when(F.isnotnull(name), F.struct("ts", "log_id", name)))[name]

    patterns = {"run_id": RUN_ID_PATTERN} | {
        name: f"{prefix}([0-9]+)" for name, prefix in MERGE_COUNTER_PREFIXES.items()
    }
    return (
        logs_df.filter("source = 'merge' AND request_id IS NOT NULL")
        .withColumns(
            {
                name: first_match("message", pattern)
                for name, pattern in patterns.items()
            }
        )
        .groupBy("request_id")
        .agg(
            first_non_null("run_id").alias("run_id"),
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            *[
                first_non_null(name).try_cast("bigint").alias(name)
                for name in MERGE_COUNTER_PREFIXES
            ],
            (F.count_if(F.col("message").startswith("Backup:")) > 0).alias("backed_up"),
        )
    )


def build_run_traces(logs_df: DataFrame) -> DataFrame:
    """Number the log lines mentioning each run in time order, with the gap since the previous line.

    The log may be heavily skewed toward one run, so numbering is partitioned by range, not by run.
    """
    run_id = F.explode(
        F.array_distinct(F.regexp_extract_all("message", F.lit(RUN_ID_PATTERN)))
    )
    run_logs_df = logs_df.select(
        run_id.alias("run_id"), "log_id", "ts", "source", "message"
    ).distinct()
    return with_running_aggregates(
        run_logs_df.withColumn("line", F.lit(1)),
        ["run_id"],
        ["ts", "log_id"],
        sums={"step": "line"},
        previous={"previous_ts": "ts"},
    ).selectExpr(
        "run_id",
        "step",
        "log_id",
        "ts",
        "source",
        "message",
        "(unix_micros(ts) - unix_micros(previous_ts)) DIV 1000 AS gap_ms",
    )


def scanned_bytes(logs_df: DataFrame) -> DataFrame:
    """Return the bytes scanned by each query, with the last SQL executed by its invocation."""
    message = F.col("message")
    query_logs_df = logs_df.filter("source = 'query'")
    byte_count_str = first_match(message, "bytes escaneados: ([0-9]*)")
    scans_df = query_logs_df.filter(message.contains("bytes escaneados")).select(
        "request_id",
        "log_id",
        "ts",
        first_match(message, f"QueryExecutionId: ([^{WHITESPACE_PATTERN}]*)").alias(
            "execution_id"
        ),
        byte_count_str.try_cast("bigint").alias("scanned_bytes"),
    )
    latest_message = F.max_by(message, F.struct("ts", "log_id"))
    statements_df = (
        query_logs_df.filter(
            F.isnotnull("request_id") & message.startswith(_EXECUTED_SQL_PREFIX)
        )
        .groupBy("request_id")
        .agg(
            F.substr(latest_message, F.lit(len(_EXECUTED_SQL_PREFIX) + 1)).alias(
                "executed_sql"
            )
        )
    )
    joined_df = join_dimension(
        scans_df.distinct(),
        statements_df,
        "request_id",
        spread_by=["log_id"],
        key_source=scans_df,
    )
    return joined_df.drop("request_id")


def cold_starts(logs_df: DataFrame) -> DataFrame:
    """Extract duration and memory metrics from REPORT lines that have an init duration."""

    def extract_metric(field: str) -> Column:
        field_pattern = rf"\t{field}: ([0-9]+(?:\.[0-9]+)?) (?:ms|MB)(?:\t|\z)"
        return first_match("message", field_pattern).cast("double")

    metric_columns = [
        extract_metric(field).alias(name) for name, field in REPORT_FIELDS.items()
    ]
    return (
        logs_df.filter(F.col("message").startswith("REPORT\t"))
        .select("log_id", "ts", "source", *metric_columns)
        .filter("init_ms IS NOT NULL")
        .distinct()
    )
