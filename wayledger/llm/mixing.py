"""Mix sources to target weights by systematic sampling, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayledger.llm.frames import write_checkpoint, assign_row_ids
from wayledger.llm.words import WORD_PATTERN
from wayledger.operators.joins import join_dimension
from wayledger.operators.ordering import with_running_aggregates

# Prefix sums of doubles would accumulate rounding error that varies with source size and
# partitioning.
_COPIES_TYPE = "decimal(24, 12)"


def word_count(text_col: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def assign_round_robin_weights(*weights: float) -> Column:
    """Assign the weights round-robin to sources sorted in code-point order, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_idx % len(weights)
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weight: Column,
    *,
    budget_share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to sample. ``docs`` must have ``doc_id`` and ``source``.

    The budget is ``budget_share`` of the total size, allocated to sources by ``weight``, an
    expression over ``source``. Each target is capped at ``max_repeats`` times its source's size,
    and the excess is redistributed by weight. Within a source, expected copies are cumulatively
    summed in size order and shifted by one random offset. A document gets one copy for each
    integer in its interval, which is its expected count rounded down or up, so a source misses its
    target by less than its largest document. ``seed`` determines offsets and tie-breaking, so
    results are reproducible.

    Returns ``row`` (a struct of all input columns, whatever their names), ``size``,
    ``source_size``, ``target`` and ``copies``. Null is treated as a separate source. A null size
    or weight counts as 0, and a source of size 0 gets no copies. Duplicate rows are sampled
    separately.
    """
    indexed_df = assign_row_ids(
        docs,
        F.struct("source").alias("stratum"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
    )
    source_sizes_df = indexed_df.groupBy("stratum").agg(
        F.sum("size").alias("source_size")
    )
    targets_df = write_checkpoint(
        _compute_source_targets(source_sizes_df, weight, budget_share, max_repeats)
    )

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    with_targets_df = join_dimension(
        indexed_df.drop("row"), targets_df, "stratum", spread_by=["row_id"]
    )
    cumulative_df = with_running_aggregates(
        with_targets_df.withColumn("expected", sampling_rate.cast(_COPIES_TYPE)),
        ["stratum"],
        ["size", "lot", "row_id"],
        sums={"through": "expected"},
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(10**9)) / 10**9
    ).cast(_COPIES_TYPE)
    interval_end = F.col("through") + offset
    copies = (
        (F.floor(interval_end) - F.floor(interval_end - F.col("expected")))
        .cast("int")
        .alias("copies")
    )
    copies_df = cumulative_df.select("row_id", "size", "source_size", "target", copies)
    return indexed_df.select("row_id", "row").join(copies_df, "row_id").drop("row_id")


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Expand the output of ``mix_sources`` into its input rows, each repeated ``copies`` times."""
    return mixed_df.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _compute_source_targets(
    source_sizes_df: DataFrame, weight: Column, budget_share: float, max_repeats: float
) -> DataFrame:
    """Allocate the budget by weighted water-filling, with a cap on each source.

    Sources saturate in order of cap divided by weight. Each source's candidate level assumes that
    only the preceding sources are saturated. This never overestimates the true level and is exact
    for the first unsaturated source. The unpartitioned windows process only one row per source.
    """
    weighted_df = source_sizes_df.withColumn(
        "source", F.col("stratum.source")
    ).withColumns(
        {
            "weight": F.greatest(weight.cast("double"), F.lit(0.0)),
            "most": F.col("source_size") * float(max_repeats),
        }
    )
    saturation_window = Window.orderBy(
        F.try_divide("most", "weight").asc_nulls_last(), "stratum"
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(column: str) -> Column:
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    budget = F.sum("source_size").over(full_window) * budget_share
    level = F.try_divide(
        budget - sum_preceding("most"),
        F.sum("weight").over(full_window) - sum_preceding("weight"),
    )
    uncapped_target = F.coalesce(F.max("level").over(full_window), F.lit(0)) * F.col(
        "weight"
    )
    return weighted_df.withColumn("level", level).select(
        "stratum", "source_size", F.least("most", uncapped_target).alias("target")
    )
