"""Business metric definitions, shared by all reports to keep them consistent."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.functions.arrays import melt
from wayledger.functions.money import money_sum, percent
from wayledger.operators.joins import union_all

METRICS: dict[str, Callable[[], Column]] = {
    "bookings": lambda: F.count("*"),
    "cancelled": lambda: F.count_if("is_cancelled"),
    # Pending bookings are part of the denominator.
    "cancellation_rate_pct": lambda: percent(F.count_if("is_cancelled"), F.count("*")),
    "customers": lambda: F.count_distinct("customer_id"),
    "destinations": lambda: F.count_distinct("destination_city"),
    # Total booking value across all statuses. For revenue, use confirmed_revenue instead.
    "contracted": lambda: money_sum("total_amount"),
    "confirmed_revenue": lambda: money_sum("confirmed_revenue"),
    "collected": lambda: money_sum("approved_paid_amount"),
    # Global coverage (ratio of sums) and mean coverage (mean of ratios) are not interchangeable.
    "global_coverage_pct": lambda: percent(metric("collected"), metric("contracted")),
    "mean_coverage_pct": lambda: F.avg("payment_coverage_pct"),
    "average_ticket": lambda: F.expr("avg(total_amount) FILTER (WHERE is_confirmed)"),
    # Unpaid amounts on cancelled or pending bookings are not receivable.
    "receivable": lambda: money_sum("payment_gap", where="is_confirmed"),
    "first_date": lambda: F.min("booking_date"),
    "last_date": lambda: F.max("booking_date"),
}
_DISTINCT_COUNTS = ("customers", "destinations")


def metric(name: str) -> Column:
    """Return the named metric's aggregate expression over the wide bookings table."""
    if name not in METRICS:
        raise ValueError(f"Unknown metric {name!r}. Choose from: {', '.join(METRICS)}.")
    return METRICS[name]().alias(name)


def measure(df: DataFrame, *names: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the named metrics over the wide bookings table, optionally grouped by columns."""
    return df.groupBy(*by).agg(*map(metric, names))


def aggregate_by_each_dimension(
    df: DataFrame, *names: str, dimensions: Sequence[str]
) -> DataFrame:
    """Compute metrics for each dimension separately, with one row per ``dimension`` and ``value``.

    A distinct count shuffles one row per group and distinct value. Each is aggregated separately
    to keep the other metrics' aggregation buffers out of that shuffle, at the cost of one extra
    scan of ``df`` per distinct count.
    """
    string_cols = {name: F.col(name).cast("string") for name in dimensions}
    melted = df.select("*", melt(string_cols, "dimension", "value"))
    keys = ["dimension", "value"]
    non_distinct = [name for name in names if name not in _DISTINCT_COUNTS]
    metric_groups = [
        non_distinct,
        *([name] for name in names if name in _DISTINCT_COUNTS),
    ]
    aggregates = union_all(
        measure(melted, *group, by=keys) for group in metric_groups if group
    )
    return aggregates.groupBy(keys).agg(*[F.max(name).alias(name) for name in names])
