"""Aggregate metric points into five-minute windows, skipping nulls and keeping duplicates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayledger.functions.dates import WINDOW_SECONDS, window_start
from wayledger.functions.money import percent
from wayledger.operators.joins import union_all
from wayledger.operators.ordering import exact_percentile

SERIES_KEY_COLUMNS = ("namespace", "metric_name", "dimension")

# Statistics shown per metric. Durations use the 95th percentile; other unlisted metrics are summed.
STATISTICS = {
    "ExecutionTime": ["avg", "max"],
    "EngineExecutionTime": ["avg"],
    "QueryQueueTime": ["avg"],
}
DURATION_METRIC = "Duration"

# The namespace and metric that each alarm monitors.
ALARMS = {
    "workflow_failed": ("workflow", "ExecutionsFailed"),
    "function_errors": ("function", "Errors"),
}


def assign_windows(points_df: DataFrame) -> DataFrame:
    return points_df.filter("value IS NOT NULL").withColumn(
        "window_start", window_start("ts")
    )


def _build_metric_sums(metrics_by_alias: Mapping[str, str]) -> list[Column]:
    """Build an aliased sum expression for each metric. A metric with no points sums to 0."""
    return [
        F.expr(f"sum(if(metric_name = '{metric}', value, 0)) AS {alias}")
        for alias, metric in metrics_by_alias.items()
    ]


def _filter_function_points(points_df: DataFrame) -> DataFrame:
    function_points_df = assign_windows(points_df).filter("namespace = 'function'")
    return function_points_df.withColumnRenamed("dimension", "component")


def build_dashboard(points_df: DataFrame) -> DataFrame:
    """Return one row per window, series and statistic, with its point count."""
    group_keys = ["window_start", *SERIES_KEY_COLUMNS]
    windowed_df = assign_windows(points_df)
    metric_name = F.col("metric_name")
    stat_names = F.coalesce(
        *[
            F.when(metric_name == metric, F.lit(stats))
            for metric, stats in STATISTICS.items()
        ],
        F.lit(["sum"]),
    )
    stats_map_sql = (
        "map('sum', sum(value), 'avg', avg(value), 'max', max(value)) AS figures"
    )
    stats_df = (
        windowed_df.filter(metric_name != DURATION_METRIC)
        .groupBy(*group_keys)
        .agg(F.expr(stats_map_sql), F.count("*").alias("points"))
        .withColumn("stat", F.explode(stat_names))
        .selectExpr(*group_keys, "stat", "figures[stat] AS value", "points")
    )
    p95_df = exact_percentile(
        windowed_df.filter(metric_name == DURATION_METRIC), group_keys, "value", 0.95
    )
    return stats_df.unionByName(
        p95_df.selectExpr(*group_keys, "'p95' AS stat", "percentile AS value", "points")
    )


def aggregate_workflow_outcomes(points_df: DataFrame) -> DataFrame:
    """Count started, succeeded, failed and timed-out runs per window, with avg and max duration."""
    outcome_metrics = {
        "started": "ExecutionsStarted",
        "succeeded": "ExecutionsSucceeded",
        "failed": "ExecutionsFailed",
        "timed_out": "ExecutionsTimedOut",
    }
    duration_ms = F.when(F.col("metric_name") == "ExecutionTime", F.col("value"))
    return (
        assign_windows(points_df)
        .filter("namespace = 'workflow'")
        .groupBy("window_start")
        .agg(
            *_build_metric_sums(outcome_metrics),
            F.avg(duration_ms).alias("avg_time_ms"),
            F.max(duration_ms).alias("max_time_ms"),
        )
    )


def aggregate_function_health(points_df: DataFrame) -> DataFrame:
    """Compute invocations, errors, throttles, error rate and exact p95 per window and function."""
    group_keys = ["window_start", "component"]
    function_points_df = _filter_function_points(points_df)
    counter_metrics = {
        "invocations": "Invocations",
        "errors": "Errors",
        "throttles": "Throttles",
    }
    counts_df = function_points_df.groupBy(*group_keys).agg(
        *_build_metric_sums(counter_metrics)
    )
    p95_df = exact_percentile(
        function_points_df.filter(F.col("metric_name") == DURATION_METRIC),
        group_keys,
        "value",
        0.95,
    )
    return (
        union_all([counts_df, p95_df])
        .groupBy(*group_keys)
        .agg(
            *[F.max(name).alias(name) for name in counter_metrics],
            percent(F.max("errors"), F.max("invocations")).alias("error_pct"),
            F.max("percentile").alias("p95_ms"),
        )
    )


def estimate_p95_duration(points_df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p95 duration per window and function, with relative rank error <= 1/accuracy."""
    return (
        _filter_function_points(points_df)
        .filter(F.col("metric_name") == DURATION_METRIC)
        .groupBy("window_start", "component")
        .agg(
            F.count("*").alias("points"),
            F.max("value").alias("max_ms"),
            F.percentile_approx("value", 0.95, accuracy).alias("p95_ms"),
        )
    )


def aggregate_analytics_cost(
    points_df: DataFrame, query_log_df: DataFrame
) -> DataFrame:
    """Aggregate input and output tokens, bytes scanned and statements submitted per window."""
    token_filter = "namespace = 'agent' AND metric_name = 'TokenUsage'"
    usage_filters = {
        "input_tokens": f"{token_filter} AND dimension = 'input'",
        "output_tokens": f"{token_filter} AND dimension = 'output'",
        "scanned_bytes": "namespace = 'sql' AND metric_name = 'ProcessedBytes'",
    }
    usage_df = assign_windows(points_df).filter(" OR ".join(usage_filters.values()))
    statements_df = query_log_df.select(
        window_start("ts").alias("window_start"), F.lit(True).alias("is_statement")
    )
    return (
        union_all([usage_df, statements_df])
        .groupBy("window_start")
        .agg(
            *[
                F.expr(f"sum(if({condition}, value, 0)) AS {alias}")
                for alias, condition in usage_filters.items()
            ],
            F.count("is_statement").alias("statements"),
        )
    )


def filter_alarm_points(points_df: DataFrame) -> DataFrame:
    """Return the points monitored by an alarm, with its name in the ``alarm`` column."""
    alarm_filters = {
        alarm: f"namespace = '{namespace}' AND metric_name = '{metric}'"
        for alarm, (namespace, metric) in ALARMS.items()
    }
    alarm_name = F.coalesce(
        *[
            F.when(F.expr(condition), alarm)
            for alarm, condition in alarm_filters.items()
        ]
    )
    return points_df.filter(" OR ".join(alarm_filters.values())).withColumn(
        "alarm", alarm_name
    )


def find_alarm_episodes(points_df: DataFrame) -> DataFrame:
    """Return the windows in which each alarm fires, with the start time of their episode.

    An episode is a sequence of consecutive firing windows. Episodes are detected after
    aggregation, which leaves at most 288 rows per alarm per day.
    """
    window_spec = Window.partitionBy("alarm").orderBy("window_start")
    start_seconds = F.unix_seconds("window_start")
    is_consecutive = (
        start_seconds - F.lag(start_seconds).over(window_spec)
    ).eqNullSafe(WINDOW_SECONDS)
    return (
        filter_alarm_points(assign_windows(points_df))
        .groupBy("alarm", "window_start")
        .agg(F.sum("value").alias("total"))
        .filter("total > 0")
        .withColumn("opening", F.when(~is_consecutive, F.col("window_start")))
        .withColumn("episode_start", F.max("opening").over(window_spec))
        .drop("opening")
    )
