"""Connected components of runs that share bookings and customer ids that share email addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.functions.text import ascii_lower
from wayledger.operators.components import linked_components
from wayledger.operators.dedup import distinct_ids
from wayledger.operators.joins import join_dimension
from wayledger.storage.scratch import materialize


def _with_component_stats(
    nodes: DataFrame, roots: DataFrame, component_col: str, *aggs: Column
) -> DataFrame:
    """Return each node id (the first column) with its component id and component aggregates."""
    node_col = nodes.columns[0]
    nodes_with_roots = nodes.join(roots, node_col, "left")
    labeled_nodes = materialize(
        nodes_with_roots.select(
            *nodes.columns, F.coalesce("root", node_col).alias(component_col)
        )
    )
    component_stats = labeled_nodes.groupBy(component_col).agg(*aggs)
    joined = join_dimension(
        labeled_nodes, component_stats, component_col, spread_by=[node_col], how="inner"
    )
    return joined.select(node_col, *component_stats.columns)


def cluster_resubmissions(records: DataFrame) -> DataFrame:
    """Cluster runs to detect re-uploads and overlapping sheets that content tags miss."""
    # Runs that share a booking are in the same cluster, so it can be counted under any one of them.
    booking_runs = records.groupBy("booking_id").agg(F.min("run_id").alias("run_id"))
    runs = distinct_ids(records, "run_id").join(
        booking_runs.groupBy("run_id").count(), "run_id", "left"
    )
    return _with_component_stats(
        runs,
        linked_components(records, "run_id", "booking_id"),
        "family_id",
        F.count("*").alias("family_runs"),
        F.sum("count").alias("family_bookings"),
    )


def cluster_customer_identities(customers: DataFrame) -> DataFrame:
    """Cluster customer ids that share email addresses and may belong to the same person."""
    customers_with_email = customers.filter(
        "customer_id IS NOT NULL AND contains(email, '@')"
    )
    emails = customers_with_email.select(
        "customer_id", ascii_lower(F.trim("email")).alias("address")
    )
    return _with_component_stats(
        distinct_ids(customers, "customer_id"),
        linked_components(emails, "customer_id", "address"),
        "cluster_id",
        F.count("*").alias("cluster_size"),
    )
