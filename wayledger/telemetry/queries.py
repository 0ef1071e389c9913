"""Operations dashboard queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wayledger.sources.tables import Tables, read_table
from wayledger.telemetry import logs, windows


def monitoring_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each dashboard metric series into five-minute windows."""
    return windows.build_dashboard(read_table(spark, data_dir, "metric_points"))


def workflow_outcome_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion run counts by outcome and run durations per five-minute window."""
    return windows.aggregate_workflow_outcomes(
        read_table(spark, data_dir, "metric_points")
    )


def function_health_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each function's errors, throttles and p95 duration per five-minute window."""
    return windows.aggregate_function_health(
        read_table(spark, data_dir, "metric_points")
    )


def approx_duration_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each function's approximate p95 duration per five-minute window."""
    return windows.estimate_p95_duration(read_table(spark, data_dir, "metric_points"))


def analytics_cost_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad-hoc analytics usage (tokens, bytes scanned, statements) per five-minute window."""
    tables = Tables(spark, data_dir)
    return windows.aggregate_analytics_cost(
        tables["metric_points"], tables["query_log"]
    )


def alarm_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows in which an alarm fires, grouping consecutive windows into episodes."""
    return windows.find_alarm_episodes(read_table(spark, data_dir, "metric_points"))


def error_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest log lines that contain an error keyword."""
    return logs.get_latest_errors(read_table(spark, data_dir, "log_lines"))


def latest_activity_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest merge activity, executed SQL, discarded rows and rejected statements."""
    return logs.build_activity_panels(read_table(spark, data_dir, "log_lines"))


def merge_log_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each merge invocation's counters from its log lines."""
    return logs.extract_merge_counters(read_table(spark, data_dir, "log_lines"))


def trace_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run across all components in time order."""
    return logs.build_run_traces(read_table(spark, data_dir, "log_lines"))


def scanned_bytes_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes scanned by each query, with its SQL text."""
    return logs.scanned_bytes(read_table(spark, data_dir, "log_lines"))


def cold_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return function cold starts with their init duration and memory usage."""
    return logs.cold_starts(read_table(spark, data_dir, "log_lines"))
