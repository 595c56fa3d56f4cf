"""Tests for the physical plan properties that the jobs rely on at scale."""

import inspect
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet import jobs
from chronofleet.operators.sequences import SUM, KeyedSequences, running_totals
from chronofleet.operators.skew import lookup_join, spread_join
from chronofleet.plans.catalog import NAMED_QUERIES
from chronofleet.plans.queries import DEFAULT_PARAMETERS
from chronofleet.sources.files import read_records, stage_records
from chronofleet.sources.messages import decode_messages
from chronofleet.sources.records import ACTION
from chronofleet.sources.tables import BROKER_MESSAGES
from chronofleet.storage.folders import Location
from chronofleet.storage.tables import KeyedTable

REPORTS = [
    name
    for name in jobs.__all__
    if not {"out", "options"} & set(inspect.signature(getattr(jobs, name)).parameters)
]


def explain_plan(df: DataFrame) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


class TestReports:
    @pytest.fixture(scope="class")
    @classmethod
    def plans(cls, side_by_side, spark, odd_dir):
        return side_by_side(
            lambda name: explain_plan(getattr(jobs, name)(spark, odd_dir))
        )

    @pytest.mark.parametrize("name", REPORTS)
    def test_plan_has_no_python_udfs_or_keyless_joins(self, plans, name):
        assert not re.search("Python|Pandas|Cartesian|NestedLoop", plans[name].result())


@pytest.mark.parametrize("query", NAMED_QUERIES, ids=lambda query: query.name)
def test_named_queries_have_efficient_plans_on_pruned_inputs(
    spark, odd_dir, tmp_path, query
):
    folder = Location(spark, tmp_path)
    requirements = query.demand(DEFAULT_PARAMETERS)
    inputs = [
        stage_records(odd_dir, record, folder, demand=requirements)
        for record in query.inputs
    ]
    plan = explain_plan(query.on_tables(*inputs, DEFAULT_PARAMETERS))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    assert "line_text" not in plan and re.search(
        r"PartitionFilters: .*= accepted", plan
    )
    assert plan.split("\n\n")[0].count(" Exchange") <= 2


def test_small_lookup_pushes_down_bucket_filter(spark, tmp_path):
    table = KeyedTable(Location(spark, tmp_path), "id bigint", ["id"])
    table.write(spark.range(1000), 0)
    matched_df = table.look_up(spark.range(998, 1001))
    assert re.search(
        r"PushedFilters: \[In\(_bucket, \[\d+,\d+,\d+\]\)", explain_plan(matched_df)
    )
    assert matched_df.count() == 2


def test_scans_prune_columns_and_push_down_filters(spark, odd_dir):
    periods_plan = explain_plan(jobs.device_status_periods(spark, odd_dir))
    assert "IsNotNull(deviceid)" in periods_plan and "name:string" not in periods_plan
    messages_plan = explain_plan(
        decode_messages(BROKER_MESSAGES.read(spark, odd_dir), [ACTION])
    )
    assert "EqualTo(topic,fleet/actions)" in messages_plan


def test_filters_do_not_duplicate_parsing(spark, odd_dir):
    assert explain_plan(jobs.window_assign(spark, odd_dir)).count("RLIKE") == 1
    filtered_df = read_records(spark, odd_dir, ACTION).where(
        "userid = 1 AND deviceid > 1"
    )
    assert re.findall(r"from_json\((\w+)", explain_plan(filtered_df)) == [
        "StructField",
        "MapType",
    ]


def test_chained_steps_share_one_shuffle_and_sort(spark, odd_dir):
    plan_tree = explain_plan(jobs.device_status_periods(spark, odd_dir)).split("\n\n")[
        0
    ]
    assert (plan_tree.count("Exchange"), plan_tree.count("Sort ")) == (1, 1)


def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir):
    assert "row_number(), 2, Partial" in explain_plan(
        jobs.latest_actions_per_device(spark, odd_dir)
    )


def test_lookup_join_broadcasts_only_within_threshold(touchy_spark):
    def is_broadcast(num_rows):
        joined_df = lookup_join(
            touchy_spark.range(100), touchy_spark.range(num_rows), "id"
        )
        assert joined_df.count() == num_rows
        return "Broadcast" in explain_plan(joined_df)

    assert is_broadcast(5) and not is_broadcast(6)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: KeyedSequences.of(df, ["key"], ["time"]).previous(v="v").rows(),
        lambda df: running_totals(df, ["key"], "time", v=SUM),
        lambda df: spread_join(df, df.select("key").distinct(), "key"),
    ],
    ids=["sequences", "running_totals", "spread_join"],
)
@pytest.mark.parametrize("adaptive", [False, True])
def test_duplicate_rows_of_skewed_key_are_split_across_tasks(spark, operator, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = session.range(600_000, numPartitions=64).select(
        (skewed_id % 5000).alias("key"), skewed_id.alias("time"), F.lit(1).alias("v")
    )
    # AQE may coalesce the other keys' small partitions, but the hot key's rows must stay split.
    count_col = F.when(F.col("key") == 0, F.col("v")) if adaptive else F.col("v")
    counts_df = (
        operator(df)
        .groupBy(F.spark_partition_id())
        .agg(F.count(count_col).alias("rows"))
    )
    assert counts_df.agg(F.max("rows")).first()[0] < 600_000 / 8
