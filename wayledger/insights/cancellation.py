"""Predict a booking's cancellation probability from its product, destination, month and total.

The model is a logistic regression. Bookings with identical features and label are aggregated into
one weighted example, so the training set barely grows with the input.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayledger.storage.scratch import ScratchTable

INPUT_COLUMNS = (
    "booking_id",
    "status",
    "product_type",
    "destination_city",
    "booking_month",
    "total_amount",
)

_CATEGORICAL_FEATURES = [
    "product_type",
    "destination_city",
    "booking_month",
    "is_priced",
]
_FEATURES = [*_CATEGORICAL_FEATURES, "log_total"]
_NUM_HASHED_FEATURES = 1 << 14

# Totals are log-transformed, centered on a typical booking and binned in steps of about 10%.
_TYPICAL_TOTAL = 1_000
_LOG_STEP = 0.1

# Precision of the prior on each weight (L2 penalty). Shrinks rare destinations toward the mean.
_PRIOR_PRECISION = 4.0
_ITERATIONS = 25

_FINAL_STATUS_FILTER = "status IN ('confirmed', 'cancelled')"


def _with_features(df: DataFrame) -> DataFrame:
    total = F.col("total_amount")
    is_priced = ((total > 0) & (total < float("inf"))).eqNullSafe(True)
    log_bin = F.rint(F.log(total / _TYPICAL_TOTAL) / _LOG_STEP)
    return df.withColumns(
        {
            "is_priced": is_priced,
            "log_total": F.when(is_priced, log_bin * _LOG_STEP).otherwise(0.0),
        }
    )


def score(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit on confirmed and cancelled wide rows of ``train_df``; predict ``risk`` on ``scoring_df``.

    If either class is missing, skip training and give every row the smoothed cancellation rate.
    """
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    label = (F.col("status") == "cancelled").cast("double").alias("label")
    example_counts = (
        _with_features(train_df.filter(_FINAL_STATUS_FILTER))
        .groupBy(*_FEATURES, label)
        .count()
    )
    with ScratchTable(example_counts) as examples:
        totals = examples.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
        )
        num_labeled, num_cancelled = totals.first()
        if num_cancelled in (0, num_labeled):
            base_rate = (num_cancelled + 1) / (num_labeled + 2)
            return scoring_df.select(
                "booking_id", "status", F.lit(base_rate).alias("risk")
            )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_PRECISION / num_labeled,
            standardization=False,
            maxIter=_ITERATIONS,
        )
        model = estimator.fit(hasher.transform(examples))
    predictions = model.transform(hasher.transform(_with_features(scoring_df)))
    return predictions.select(
        "booking_id", "status", vector_to_array("probability")[1].alias("risk")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of calibration metrics and ``auc`` for confirmed and cancelled bookings.

    Risks are rounded to four decimals, so the ranking window processes at most 10,001 rows.
    """
    risk_bins = (
        predictions.filter(_FINAL_STATUS_FILTER)
        .groupBy(F.round("risk", 4).alias("level"))
        .agg(
            F.count_if(F.col("status") == "cancelled").alias("lost"),
            F.count_if(F.col("status") == "confirmed").alias("sold"),
            F.sum("risk").alias("risk"),
        )
        .withColumn("sold_up_to", F.sum("sold").over(Window.orderBy("level")))
    )
    return risk_bins.selectExpr(
        "coalesce(sum(lost + sold), 0) AS settled",
        "try_divide(sum(lost), sum(lost + sold)) AS cancelled_share",
        "try_divide(sum(risk), sum(lost + sold)) AS mean_risk",
        "try_divide(sum(lost * (sold_up_to - sold / 2)), double(sum(lost)) * sum(sold)) AS auc",
    )
