"""Run user-defined SQL on the action and status streams, exposed as views with event time."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.functions.time import EPOCH, timestamp_literal
from chronofleet.sources.records import ACTION, STATUS
from chronofleet.sources.tables import stream_actions, stream_reports
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.tables import BatchTable, SnapshotTable, Table
from chronofleet.streaming.event_time import with_watermark
from chronofleet.streaming.job import BOUNDED_FEED, FeedConfig, StreamJob
from chronofleet.views import sql_with_views

# A window join followed by a windowed count. Both sides are pre-aggregated, so a high-volume
# device contributes one row per event name or status in each window instead of every pair.
PAIRS_PER_WINDOW_SQL = """
    WITH acted AS (
        SELECT window, deviceid, event_name, count(*) AS actions
        FROM actions
        GROUP BY window(rowtime, '10 minutes'), deviceid, event_name
    ), reported AS (
        SELECT window, deviceid, status, count(*) AS reports
        FROM statuses
        GROUP BY window(rowtime, '10 minutes'), deviceid, status
    )
    SELECT window.start AS window_start, window.end AS window_end, event_name, status,
           sum(actions * reports) AS pair_count
    FROM acted JOIN reported USING (window, deviceid)
    GROUP BY window, event_name, status
"""


@dataclass(frozen=True)
class Statement:
    """A SQL statement on the views. ``keys`` optionally names its ``GROUP BY`` output columns."""

    sql: str
    keys: Sequence[str] = ()


GROUP_COUNTS = {
    "per_user": Statement(
        "SELECT userid AS group_id, count(*) AS number_of_results FROM actions GROUP BY userid",
        keys=["group_id"],
    ),
    "per_device": Statement(
        "SELECT deviceid AS group_id, count(*) AS number_of_results FROM actions "
        "GROUP BY deviceid HAVING deviceid > 1",
        keys=["group_id"],
    ),
    "reported_once": Statement(
        "SELECT deviceid AS group_id, count(*) AS number_of_results FROM statuses "
        "WHERE deviceid IS NOT NULL GROUP BY deviceid HAVING count(*) = 1"
    ),
}

_VIEWS = {"actions": (stream_actions, ACTION), "statuses": (stream_reports, STATUS)}


def stream_view_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = PAIRS_PER_WINDOW_SQL,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
    drop_before_1970: bool = False,
) -> DataFrame:
    """Run a SQL statement on both streams and append its final rows to the ``result`` table.

    The views are ``actions (actionid, userid, deviceid, event_name, rowtime)`` and
    ``statuses (deviceid, name, status, rowtime)``, and contain every record. A stateless
    statement appends immediately. Execution of a stateful statement depends on the feed:

    - With unlimited out-of-order tolerance, no row is final until the input ends. The streams
      are staged in files, and the statement runs on them as a final batch.
    - Otherwise the views have a watermark on ``rowtime``. Spark's watermark starts at the Unix
      epoch, so its state cannot hold earlier records. Such a record fails the job and is included
      in the error, unless ``drop_before_1970`` is set to treat it as late data.
    """
    with StreamJob(get_job_folder(spark, out, "stream_view_sql"), feed) as job:
        views = _build_views(job, data_dir)
        if _is_stateless(result := sql_with_views(views, statement)):
            table = job.append(result, "result")
        elif feed.lossless:
            table = _run_as_final_batch(job, views, statement)
        else:
            watermarked_views = {
                name: with_watermark(
                    job,
                    df if drop_before_1970 else _require_after_epoch(df),
                    keep_ties=True,
                )
                for name, df in views.items()
            }
            table = job.append(sql_with_views(watermarked_views, statement), "result")
    return table.read()


def stream_updating_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str | Mapping[str, Statement] = GROUP_COUNTS,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
) -> DataFrame:
    """Incrementally maintain the result of SQL on the streaming views.

    Uses the same views as ``stream_view_sql`` but without a watermark, so no record is ever late.
    Accepts multiple named statements with the same output columns. Each writes to a table named
    after it, and ``statement_name`` identifies its rows in the combined result.

    With ``keys``, each micro-batch upserts only the changed groups. Without them it overwrites
    the full aggregation result, so rows can also be removed. A statement without aggregation
    appends. If none of these modes gives a correct result, the statement is rejected with a
    reason before it reads any rows.
    """
    statements = (
        {"result": Statement(statement)} if isinstance(statement, str) else statement
    )
    with StreamJob(get_job_folder(spark, out, "stream_updating_sql"), feed) as job:
        views = _build_views(job, data_dir)
        tables = {
            name: _run_incrementally(job, views, name, s)
            for name, s in statements.items()
        }
    labelled_results = [
        t.read().select(F.lit(n).alias("statement_name"), "*")
        for n, t in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_results)


def _build_views(job: StreamJob, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read(job, data_dir).select(*r.columns)
        for name, (read, r) in _VIEWS.items()
    }


def _explain_plan(df: DataFrame) -> str:
    """Return the ``explain`` output: one operator per line, from the result down to the sources."""
    # The plan is only recognized as streaming when built on top of the resolved statement.
    execution = df.select("*")._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "simple")


def _is_stateless(stream: DataFrame) -> bool:
    try:
        return not re.search(
            "Exchange|Limit|TakeOrdered|Subquery", _explain_plan(stream)
        )
    except AnalysisException:
        return False


def _require_after_epoch(df: DataFrame) -> DataFrame:
    record_json = F.to_json(F.struct("*"), {"timeZone": "UTC"})
    error_message = F.concat(
        F.lit("A watermark cannot keep this record from before 1970: "), record_json
    )
    return df.where(
        F.when(
            F.col("rowtime") <= timestamp_literal(EPOCH), F.raise_error(error_message)
        ).isNull()
    )


def _run_as_final_batch(
    job: StreamJob, views: Mapping[str, DataFrame], statement: str
) -> Table:
    result = BatchTable(job.folder / "result", sql_with_views(views, statement).schema)
    staging_tables = {name: job.append_files(df, name) for name, df in views.items()}

    def write_final_result(end_markers: DataFrame, batch_id: int) -> None:
        if not end_markers.isEmpty() and not result.batch_ids():
            result.write(
                sql_with_views(
                    {name: t.read() for name, t in staging_tables.items()}, statement
                ),
                0,
            )

    job.each_batch(job.end_of_input(), "result", write_final_result)
    return result


def _run_incrementally(
    job: StreamJob, views: Mapping[str, DataFrame], name: str, statement: Statement
) -> Table:
    result_df = sql_with_views(views, statement.sql)
    error_prefix = f"The statement {name} cannot be kept current: "
    try:
        plan = _explain_plan(result_df)
        if reason := _get_unsupported_reason(plan, statement.keys):
            raise ValueError(error_prefix + reason)
        if statement.keys:
            return job.upsert(result_df, name, statement.keys)
        if "StateStoreSave" not in plan:
            return job.append(result_df, name)
        table = SnapshotTable(job.folder / name, result_df.schema)
        job.each_batch(result_df, name, table.write, mode="complete")
        return table
    except AnalysisException as exc:
        raise ValueError(error_prefix + str(exc).splitlines()[0]) from exc


def _get_unsupported_reason(plan: str, keys: Sequence[str]) -> str | None:
    """Return why a plan that Spark accepts would give incorrect results, or None if supported."""
    num_aggregations = plan.count("StateStoreSave")
    downstream_plan, _, upstream_plan = plan.partition("StateStoreSave")
    if "Subquery" in plan:
        return "a subquery would see only one micro-batch."
    if num_aggregations not in (0, plan.count("StreamingRelation")):
        return (
            "each use of a view must pass through exactly one aggregation, or none may."
        )
    if re.search("Limit|TakeOrdered", upstream_plan):
        return "a limit under an aggregation would apply to each micro-batch."
    grouping_match = re.search(r"StateStoreSave \[(.*?)\]", plan)
    if keys and (num_aggregations != 1 or grouping_match[1].count("#") != len(keys)):
        return "its keys must be the columns of its one GROUP BY."
    if keys and re.search(
        r"\b(Filter|Generate)\b|Limit|TakeOrdered|Join", downstream_plan
    ):
        return "groups can leave its result, so it must be given without keys."
    return None
