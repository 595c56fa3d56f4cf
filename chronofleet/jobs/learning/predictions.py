"""Training and inference jobs for the fleet models.

Prediction jobs train only on data before the ``cut`` timestamp. They return predictions
for the period after the cutoff alongside the actual outcomes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.functions.time import DAY, timestamp_literal
from chronofleet.models import behaviour, load_forecast, next_action, offline_risk
from chronofleet.sources.tables import DEVICE_ACTIONS, read_actions, read_reports
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.scratch import materialize, scratch_scope
from chronofleet.storage.tables import replace_table

DEFAULT_CUTOFF = datetime(2025, 4, 3, tzinfo=timezone.utc)


@scratch_scope()
def offline_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
    saved_model: str | None = None,
) -> DataFrame:
    """Score the risk of going offline in the next 30 minutes for each active device and window.

    The trained model is saved to ``model``; pass that path as ``saved_model`` to score without
    retraining. Evaluation metrics are written to the ``quality`` table.
    """
    folder = get_job_folder(spark, out, "offline_risk_model")
    examples = materialize(
        offline_risk.build_examples(
            read_actions(spark, data_dir), read_reports(spark, data_dir)
        )
    )
    if saved_model is None:
        is_label_known = F.col("window_end") <= timestamp_literal(
            cut - offline_risk.HORIZON
        )
        model = offline_risk.train(examples.where(is_label_known))
        model.write().overwrite().save((folder / "model").path)
    else:
        model = LogisticRegressionModel.load(saved_model)
    test_examples = examples.where(F.col("window_end") > timestamp_literal(cut))
    scores = replace_table(offline_risk.score(model, test_examples), folder / "scores")
    replace_table(offline_risk.evaluate_scores(scores), folder / "quality")
    return scores


def device_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    num_clusters: int = 4,
    min_actions: int = 10,
    num_inits: int = 2,
) -> DataFrame:
    """Cluster devices by their distribution of regular actions.

    The ``clusters`` table holds each cluster's size and centroid.
    """
    folder = get_job_folder(spark, out, "device_behaviour_clusters")
    profiles = behaviour.build_device_profiles(
        DEVICE_ACTIONS.read(spark, data_dir), min_actions
    )
    assignments = behaviour.assign_clusters(
        materialize(profiles), num_clusters, num_inits
    )
    centroids = replace_table(
        behaviour.compute_centroids(assignments), folder / "clusters"
    )
    distances = behaviour.with_distance(assignments, centroids)
    return distances.select("deviceid", "actions", "cluster_id", "distance")


def hourly_load_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = DEFAULT_CUTOFF,
    days_ahead: int = 4,
) -> DataFrame:
    """Forecast hourly action counts per regular event name, starting at ``cut``.

    The cutoff must fall on midnight. The model is fitted on all actions before it.
    """
    forecast_end = cut + days_ahead * DAY
    counts = materialize(
        load_forecast.count_hourly_actions(read_actions(spark, data_dir), forecast_end)
    )
    hourly_series = materialize(
        load_forecast.fill_missing_hours(counts, cut, forecast_end)
    )
    is_training = F.col("hour_start") < timestamp_literal(cut)
    return load_forecast.with_forecast(
        hourly_series.where(~is_training), hourly_series.where(is_training)
    )


def next_action_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
    saved_model: str | None = None,
) -> DataFrame:
    """Predict each user's next action from frequent action sequences.

    The trained model is saved to ``model``; pass that path as ``saved_model`` to predict
    without retraining.
    """
    steps = next_action.build_user_steps(read_actions(spark, data_dir))
    steps = materialize(steps.where(F.col("next_event").isNotNull()))
    if saved_model is None:
        trained_model = next_action.train(
            steps.where(F.col("next_time") < timestamp_literal(cut))
        )
        model = replace_table(
            trained_model, get_job_folder(spark, out, "next_action_model") / "model"
        )
    else:
        model = spark.read.parquet(saved_model)
    predictions = next_action.predict(
        model, steps.where(F.col("rowtime") >= timestamp_literal(cut))
    )
    return predictions.select(
        "userid", "step_no", "event_name", "next_event", "predicted_event"
    )
