"""Tests for the command-line interface."""

import pytest

from chronofleet.cli import main
from tests import fleets
from tests.compare import assert_rows_equal


def test_list_describes_queries_and_jobs(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert "patternRecognition" in listing and "device_daily_uptime" in listing


def test_runs_named_query_on_unbounded_feed(spark, tmp_path, capsys):
    actions = [
        fleets.make_action(1, 1, 1, "signIn", minutes) for minutes in (0, 10, 20.5)
    ]
    data_dir = fleets.write(tmp_path, broker_messages=fleets.messages(actions))
    path_args = ["--data", data_dir, "--out", f"{tmp_path}/out"]
    main(
        ["query", "live", "TUMBLINGwindow", *path_args, "--running", "--disorder", "60"]
    )
    assert "number_of_results" in capsys.readouterr().out
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/result"), [(fleets.at(0), fleets.at(10), 1)]
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["query", "LIVE", "projection"], "testing, live"),
        (["query", "live", "nothing"], "windowAggregation"),
        (["job", "device_flapping", "--running"], "takes no options for: feed"),
        (["job", "nothing"], "device_flapping"),
    ],
)
def test_rejects_invalid_arguments_before_reading_data(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main([*arguments, "--data", "nowhere", "--out", "nowhere"])
    assert complaint in capsys.readouterr().err
