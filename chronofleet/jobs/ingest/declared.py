"""Jobs for tables and messages with user-declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.functions.time import MINUTE
from chronofleet.functions.topics import split_levels
from chronofleet.operators.windows import aggregate_tumbling
from chronofleet.sources.declarations import RecordDeclaration
from chronofleet.sources.files import stage_records
from chronofleet.sources.messages import subscribe
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.tables import replace_table
from chronofleet.streaming.event_time import EventClock
from chronofleet.streaming.job import BOUNDED_FEED, FeedConfig, StreamJob
from chronofleet.views import sql_with_views

FLEET_TABLES = {
    "action_lines.parquet": RecordDeclaration(
        "actions",
        {
            "actionid": "bigint",
            "userid": "bigint",
            "deviceid": "bigint",
            "event_name": "string",
            "event_time": "string",
        },
        time_field="event_time",
    ),
    "status_lines.parquet": RecordDeclaration(
        "statuses",
        {
            "deviceid": "bigint",
            "name": "string",
            "status": "string",
            "event_time": "string",
        },
        time_field="event_time",
    ),
    "user_lines.parquet": RecordDeclaration(
        "users",
        {"nameid": "bigint", "name": "string", "timeValue": "timestamp_ntz"},
        time_field="timeValue",
    ),
}

# Pre-aggregate actions per id before joining to the known ids, so a hot user or device key adds
# only one row per day and event name to the join.
UNKNOWN_ACTORS_SQL = """
    WITH dated AS (
        SELECT date_from_unix_date(int(floor(unix_seconds(rowtime) / 86400))) AS action_day,
               event_name, stack(2, 'user', userid, 'device', deviceid) AS (role, id)
        FROM actions
    ), counted AS (
        SELECT action_day, event_name, role, id, count(*) AS n FROM dated GROUP BY ALL
    ), known AS (
        SELECT 'user' AS role, nameid AS id, true AS is_known FROM users
        UNION
        SELECT 'device', deviceid, true FROM statuses
    )
    SELECT action_day, event_name,
           sum(if(role = 'user', n, 0)) AS actions,
           sum(if(role = 'user' AND is_known IS NULL, n, 0)) AS unknown_user_actions,
           sum(if(role = 'device' AND is_known IS NULL, n, 0)) AS unknown_device_actions
    FROM counted LEFT JOIN known USING (role, id)
    GROUP BY action_day, event_name
"""

SENSOR_READING = RecordDeclaration("sensor", {"reading": "double"})


def declared_tables_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Mapping[str, RecordDeclaration] = FLEET_TABLES,
    statement: str = UNKNOWN_ACTORS_SQL,
    out: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run SQL on declared JSON-lines tables; by default, count the actions of unknown actors.

    ``tables`` maps each input path to its declaration. A path is a file, a folder or a Parquet
    table of lines, either absolute or relative to ``data_dir``. Valid records are exposed as views
    under the declared names, and the query output overwrites the ``result`` table. Invalid lines
    are quarantined with a rejection reason; in ``strict`` mode they fail the job.
    """
    if not tables or len({table.name.lower() for table in tables.values()}) < len(
        tables
    ):
        raise ValueError(
            "Declare at least one table, and each under a name of its own."
        )
    folder = get_job_folder(spark, out, "declared_tables_sql")
    views = {}
    for path, table in tables.items():
        records = stage_records(data_dir, table.record.at(path), folder, strict)
        views[table.name] = records.select(
            [c.alias(name) for name, c in table.columns().items()]
        )
    return replace_table(sql_with_views(views, statement), folder / "result")


def live_sensor_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    topic_filter: str = "fleet/+/sensor/+",
    level_names: Sequence[str] = ("zone", "metric"),
    declaration: RecordDeclaration = SENSOR_READING,
    measure: str = "reading",
    window: timedelta = 10 * MINUTE,
    out: str | None = None,
    strict: bool = False,
    feed: FeedConfig = BOUNDED_FEED,
) -> DataFrame:
    """Append the count, min, max and mean of a declared measure as each tumbling window closes.

    Readings are grouped by the topic levels matched by the filter's ``+`` wildcards, with column
    names taken from ``level_names``. Event time is the declared time field, or the arrival time
    if none is declared. Null readings are ignored. Invalid messages are quarantined with a
    rejection reason; in ``strict`` mode they fail the job.
    """
    record_type = declaration.record.on(topic_filter)
    columns = declaration.columns()
    wildcard_indices = [
        i for i, level in enumerate(topic_filter.split("/")) if level == "+"
    ]
    if len(wildcard_indices) != len(level_names):
        raise ValueError(f"Each + in {topic_filter!r} needs one name.")
    if declaration.fields.get(measure) not in ("bigint", "double"):
        raise ValueError(f"{measure!r} is not declared as a number.")

    def aggregate_readings(readings: DataFrame) -> DataFrame:
        return aggregate_tumbling(
            readings.where(F.col("reading").isNotNull()),
            window,
            F.count("*").alias("readings"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            F.avg("reading").alias("mean_reading"),
            keys=level_names,
        )

    with StreamJob(get_job_folder(spark, out, "live_sensor_readings"), feed) as job:
        source = subscribe(
            job, data_dir, [record_type], strict, ["topic", "received_at"]
        )[record_type]
        readings = source.stream().select(
            *[
                split_levels("topic")[i].alias(name)
                for i, name in zip(wildcard_indices, level_names)
            ],
            columns[measure].cast("double").alias("reading"),
            columns.get("rowtime", F.col("received_at")).alias("rowtime"),
        )
        window_stats = EventClock(job, window).run(aggregate_readings, readings)
        table = job.append(
            window_stats.select(*level_names, *window_stats.drop(*level_names).columns),
            "result",
        )
    return table.read()
