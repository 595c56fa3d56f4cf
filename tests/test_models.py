"""Tests for model accuracy on held-out days and for leakage of future data."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from chronofleet import jobs
from chronofleet.fleet import REGULAR_EVENTS
from chronofleet.models import next_action
from tests import fleets
from tests.compare import assert_rows_equal, query_rows, collect_rows

REGULAR_EVENT_FILTER = f"event_name IN {REGULAR_EVENTS}"


def write_history_before(cutoff: str, data_dir: str, output_dir: Path) -> str:
    for name in ("device_actions.parquet", "device_status.parquet"):
        table = pq.read_table(Path(data_dir) / name)
        pq.write_table(
            table.filter(pc.less(table["event_time"], cutoff)), output_dir / name
        )
    return str(output_dir)


def test_behaviour_clusters(spark, fleet_dir, tmp_path):
    share_exprs = ", ".join(
        f"avg((event_name = '{name}')::INT)" for name in REGULAR_EVENTS
    )
    query = f"""
        SELECT deviceid, count(*), {share_exprs} FROM device_actions
        WHERE deviceid IS NOT NULL AND {REGULAR_EVENT_FILTER} GROUP BY 1 HAVING count(*) >= 10 ORDER BY 1
    """
    expected = query_rows(query, fleet_dir)
    actual = sorted(
        collect_rows(
            jobs.device_behaviour_clusters(spark, fleet_dir, out=str(tmp_path))
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]

    features = np.array([row[2:] for row in expected])
    labels = np.array([row[2] for row in actual])
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(features - centroids[labels], axis=1)
    assert [row[3] for row in actual] == pytest.approx(distances, abs=1e-9)
    assert (distances**2).sum() <= 0.55 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    saved_clusters = np.array(
        sorted(collect_rows(spark.read.parquet(f"{tmp_path}/clusters")))
    )
    assert saved_clusters == pytest.approx(
        np.column_stack([range(4), np.bincount(labels), centroids])
    )


def test_load_forecast(spark, fleet_dir, tmp_path):
    forecast = collect_rows(jobs.hourly_load_forecast(spark, fleet_dir))
    hourly_query = f"""
        SELECT event_name, date_trunc('hour', rowtime), count(*) FROM history_actions
        WHERE {REGULAR_EVENT_FILTER} AND rowtime >= '2025-04-03' AND rowtime < '2025-04-07' GROUP BY ALL
    """
    assert len(forecast) == 96 * len(REGULAR_EVENTS)
    assert {row[:3] for row in forecast if row[2]} == set(
        query_rows(hourly_query, fleet_dir)
    )

    baseline_query = """
        SELECT event_name, count(*) / 240 FROM history_actions
        WHERE rowtime >= '2025-03-24' AND rowtime < '2025-04-03' GROUP BY ALL
    """
    baseline = dict(query_rows(baseline_query, fleet_dir))
    absolute_error = sum(
        abs(actual - predicted) for _, _, actual, predicted in forecast
    )
    assert absolute_error <= 0.85 * sum(
        abs(actual - baseline[name]) for name, _, actual, _ in forecast
    )

    no_holdout_df = jobs.hourly_load_forecast(
        spark, write_history_before("2025-04-03", fleet_dir, tmp_path)
    )
    assert_rows_equal(
        no_holdout_df,
        [(name, hour, 0, predicted) for name, hour, _, predicted in forecast],
    )


def test_forecast_trains_on_history_long_before_cutoff(spark, tmp_path):
    clock_reset_action = fleets.make_action(0, 1, 1, "reboot", 0) | {
        "event_time": "2000-01-03 00:00:00"
    }
    history = fleets.make_history_rows(
        [clock_reset_action, *[fleets.make_action(1, 1, 1, "signIn", 0)] * 50]
    )
    data_dir = fleets.write(tmp_path, device_actions=history)
    forecast_df = jobs.hourly_load_forecast(
        spark, data_dir, cut=datetime(2025, 4, 21), days_ahead=1
    )
    assert_rows_equal(
        forecast_df.where("forecast > 0"),
        [("signIn", datetime(2025, 4, 21, 15), 0, 50)],
    )


def test_next_action_model(spark, fleet_dir, tmp_path, monkeypatch):
    predictions_df = jobs.next_action_model(spark, fleet_dir, out=f"{tmp_path}/out")
    transitions_query = f"""
        SELECT userid, row_number() OVER w, event_name, lead(event_name) OVER w AS next_event
        FROM history_actions WHERE userid IS NOT NULL AND rowtime IS NOT NULL AND {REGULAR_EVENT_FILTER}
        WINDOW w AS (PARTITION BY userid ORDER BY rowtime, actionid, deviceid, event_name)
        QUALIFY rowtime >= '2025-04-03' AND next_event IS NOT NULL
    """
    assert_rows_equal(
        predictions_df.drop("predicted_event"), query_rows(transitions_query, fleet_dir)
    )
    rows = collect_rows(predictions_df)
    assert {row[4] for row in rows} <= set(REGULAR_EVENTS)
    assert sum(row[3] == row[4] for row in rows) >= 0.4 * len(rows)

    truncated_dir = write_history_before("2025-04-04 12:00", fleet_dir, tmp_path)
    assert (
        set()
        < set(collect_rows(jobs.next_action_model(spark, truncated_dir)))
        < set(rows)
    )

    monkeypatch.delattr(next_action, "train")
    assert_rows_equal(
        jobs.next_action_model(spark, fleet_dir, saved_model=f"{tmp_path}/out/model"),
        rows,
    )
