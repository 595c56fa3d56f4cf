"""Check that approximate aggregations stay within their documented error bounds."""

from collections import Counter

import pytest

from chronofleet import jobs
from chronofleet.streaming.job import FeedConfig
from tests import fleets
from tests.compare import query_rows, collect_rows


@pytest.fixture(params=["fleet_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    query = """
        SELECT grain, period_start, count(*), count(DISTINCT deviceid), count(DISTINCT userid)
        FROM (
            SELECT *, unnest(['hour', 'day', 'all']) AS grain,
                   unnest([date_trunc('hour', rowtime), date_trunc('day', rowtime), NULL])
                       AS period_start
            FROM history_actions WHERE rowtime IS NOT NULL)
        GROUP BY ALL
    """
    exact = {row[:2]: row[2:] for row in query_rows(query, data_dir)}
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(jobs.approx_active_devices(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    for period, (action_count, *distinct_counts) in estimates.items():
        assert action_count == exact[period][0]
        assert distinct_counts == pytest.approx(exact[period][1:], rel=0.05, abs=2)


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    heavy_hitters = collect_rows(jobs.approx_heavy_hitters(spark, data_dir))
    for kind in ("user", "device"):
        query = f"SELECT {kind}id, count({kind}id) FROM device_actions GROUP BY 1"
        exact = Counter(dict(query_rows(query, data_dir)))
        error_bound = exact.total() / 1000
        estimates = {row[1]: row[2] for row in heavy_hitters if row[0] == kind}
        assert {row[3] for row in heavy_hitters if row[0] == kind} == {exact.total()}
        assert {i for i, n in exact.items() if n > 2 * error_bound} <= estimates.keys()
        assert all(
            exact[i] >= error_bound and 0 <= exact[i] - n <= error_bound
            for i, n in estimates.items()
        )


def test_heavy_hitters_state_stays_bounded_across_runs(spark, tmp_path):
    exact = Counter()
    for run in range(3):
        rare_ids = range(10_000 * (run + 1), 10_000 * (run + 1) + 4000)
        userids = [*rare_ids, *[1] * 2000, *[2] * 14, *[3] * 5, *[10 + run] * 45]
        exact.update(userids)
        records = [
            fleets.make_action(0, userid, None, "signIn", 0)
            for userid in [*userids, None]
        ]
        input_dir = fleets.write(
            tmp_path / "data", device_actions=fleets.make_history_rows(records)
        )
        heavy_hitters_df = jobs.approx_heavy_hitters(
            spark, input_dir, out=f"{tmp_path}/out", feed=FeedConfig()
        )

    error_bound = exact.total() / 1000
    estimates = dict(
        collect_rows(heavy_hitters_df.select("entity_id", "estimated_actions"))
    )
    assert set(collect_rows(heavy_hitters_df.select("id_kind", "total_actions"))) == {
        ("user", exact.total())
    }
    assert (
        {1, 2, 10, 11, 12}
        == {i for i, n in exact.items() if n > 2 * error_bound}
        <= estimates.keys()
    )
    assert all(
        exact[i] >= error_bound and 0 <= exact[i] - n <= error_bound
        for i, n in estimates.items()
    )
    assert spark.read.parquet(f"{tmp_path}/out/summary/batch=2").count() == 1000
