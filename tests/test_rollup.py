"""Tests that the rollup counts distinct devices exactly without a group per device and period."""

from chronofleet.jobs.activity import counts
from tests import fleets
from tests.compare import assert_matches_sql
from tests.fleets import make_action, make_history_rows


def aggregation_sizes(node):
    """Yield the output row count of each aggregate node in an executed plan."""
    node_name = node.nodeName()
    if node_name.endswith("Aggregate"):
        yield node.metrics().apply("numOutputRows").value()
    if node_name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node_name.endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from aggregation_sizes(child)


def test_rollup_group_count_does_not_exceed_input_rows(
    any_spark, tmp_path, monkeypatch
):
    events = [
        ("x", 0),
        (None, 0),
        ("x", 1),
        ("x", 10),
        ("y", 60),
        ("x", 539),
        ("x", 540),
    ]
    actions = [
        make_action(1, 1, deviceid, event_name, minutes)
        for deviceid in (None, *range(100))
        for event_name, minutes in events
    ]
    data_dir = fleets.write(tmp_path, device_actions=make_history_rows(actions))
    monkeypatch.setattr(counts, "replace_table", lambda df, location: df)

    rollup_df = counts.action_rollup(any_spark, data_dir)
    assert_matches_sql(rollup_df, "action_rollup", data_dir)
    assert (
        0
        < max(aggregation_sizes(rollup_df._jdf.queryExecution().executedPlan()))
        <= len(actions)
    )
