"""A model of the risk that a device reports offline soon after an active window."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofleet.fleet import (
    FAULT_EVENT,
    MAX_SHARED_DEVICEID,
    OFFLINE,
    RECOVERY_EVENTS,
    REGULAR_STATUSES,
)
from chronofleet.functions.time import (
    MINUTE,
    floor_time,
    to_micros,
    period_end,
    add_duration,
)
from chronofleet.operators.sequences import MAX, SUM, aggregate_by_key
from chronofleet.operators.windows import explode_periods
from chronofleet.sources.tables import filter_with_rowtime

WINDOW = 10 * MINUTE
HORIZON = 30 * MINUTE

_CELL_AGGREGATIONS = {
    "actions": SUM,
    "faults": SUM,
    "recoveries": SUM,
    "last_action": MAX,
    "last_fault": MAX,
}


def build_examples(actions: DataFrame, reports: DataFrame) -> DataFrame:
    """Build one labelled example per device and window with at least one action.

    The ``went_offline`` label is true if an offline report follows within the horizon.
    ``features`` uses only data from before ``window_end``.
    """
    keys = ["deviceid", "window_end"]
    window_end = period_end("rowtime", WINDOW).alias("window_end")
    is_fault = F.col("event_name").eqNullSafe(FAULT_EVENT)
    action_metrics = filter_with_rowtime(actions, "deviceid").select(
        "deviceid",
        window_end,
        F.lit(1).alias("actions"),
        is_fault.cast("int").alias("faults"),
        F.col("event_name").isin(*RECOVERY_EVENTS).cast("int").alias("recoveries"),
        F.col("rowtime").alias("last_action"),
        F.when(is_fault, F.col("rowtime")).alias("last_fault"),
    )
    reports = filter_with_rowtime(reports, "deviceid", "status")
    windowed_reports = reports.select(
        "deviceid", window_end, F.struct("rowtime", "status").alias("report")
    )
    positive_labels = explode_periods(
        reports.where(F.col("status") == OFFLINE),
        "window_end",
        first=period_end(add_duration("rowtime", -HORIZON), WINDOW),
        last=floor_time("rowtime", WINDOW),
        size=WINDOW,
    ).select(*keys, F.lit(True).alias("went_offline"))
    statuses = aggregate_by_key(
        windowed_reports.unionByName(positive_labels, allowMissingColumns=True),
        keys,
        {"report": MAX, "went_offline": MAX},
    )

    # After aggregation, even a high-volume device has at most one row per time window.
    device_window = Window.partitionBy("deviceid").orderBy(F.unix_micros("window_end"))
    return (
        aggregate_by_key(action_metrics, keys, _CELL_AGGREGATIONS)
        .join(statuses, keys, "full")
        .withColumns(
            {
                "report": F.max("report").over(device_window),
                "earlier_faults": F.sum("faults").over(
                    device_window.rangeBetween(-to_micros(HORIZON), -1)
                ),
            }
        )
        .where(F.col("actions").isNotNull())
        .select(
            *keys,
            F.col("went_offline").isNotNull().alias("went_offline"),
            F.array(*_build_feature_columns()).alias("features"),
        )
    )


def _build_feature_columns() -> list[Column]:
    """Build low-cardinality features, so examples aggregate into few distinct vectors."""
    features = [
        F.col("faults") > 0,
        F.least("faults", F.lit(3)),
        F.col("last_fault") == F.col("last_action"),
        F.col("earlier_faults") > 0,
        F.col("recoveries") > 0,
        F.col("actions") > 2,
        F.col("deviceid") <= MAX_SHARED_DEVICEID,
        *[F.col("report.status") == status for status in REGULAR_STATUSES],
    ]
    return [F.coalesce(feature.cast("int"), F.lit(0)) for feature in features]


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the distinct examples, weighted by frequency.

    One synthetic example per class acts as a prior, so training succeeds even if the history
    is empty or has no outages.
    """
    prior = examples.sparkSession.range(2).select(
        F.array_repeat(F.lit(0), len(_build_feature_columns())).alias("features"),
        (F.col("id") == 1).alias("went_offline"),
    )
    weighted_examples = (
        examples.select(*prior.columns)
        .unionByName(prior)
        .groupBy("features", F.col("went_offline").cast("double").alias("label"))
        .count()
        .withColumn("features", _build_feature_vector())
    )
    return LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(
        weighted_examples
    )


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    scored = model.transform(examples.withColumn("features", _build_feature_vector()))
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return scored.select("deviceid", "window_end", "went_offline", risk)


def _build_feature_vector() -> Column:
    return array_to_vector(F.col("features").cast("array<double>"))


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC and the Brier score.

    The unpartitioned window runs over distinct risk scores, at most one per feature vector.
    """
    risk = F.col("risk")
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_by_risk = (
        scores.groupBy("risk")
        .agg(
            F.count_if("went_offline").alias("positives"),
            F.count_if(~F.col("went_offline")).alias("negatives"),
        )
        .withColumn(
            "outranked", F.sum(negatives).over(Window.orderBy(risk)) - negatives / 2
        )
    )
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    squared_error = F.sum(positives * (1 - risk) ** 2 + negatives * risk**2)
    return counts_by_risk.agg(
        F.sum(positives + negatives).alias("examples"),
        F.sum(positives).alias("went_offline"),
        F.try_divide(F.sum(positives * F.col("outranked")), pair_count).alias(
            "area_under_roc"
        ),
        F.try_divide(squared_error, F.sum(positives + negatives)).alias("brier_score"),
    )
