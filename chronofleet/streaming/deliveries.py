"""Process a stream as a series of deliveries, one per UTC day of ``received_at``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.time import DAY, floor_time, to_micros, add_duration
from chronofleet.storage.scratch import materialize
from chronofleet.storage.tables import SnapshotTable
from chronofleet.streaming.job import UNBOUNDED_LATENESS, InputEndedError, StreamJob

# Lower and upper bounds on all arrival days, in microseconds since the epoch.
_MIN_WATERMARK = -to_micros(UNBOUNDED_LATENESS)
_MAX_WATERMARK = to_micros(UNBOUNDED_LATENESS)


def foreach_delivery(
    job: StreamJob,
    stream: DataFrame,
    name: str,
    aggregate: Callable[[DataFrame], DataFrame],
    publish: Callable[[DataFrame, int], None],
) -> None:
    """Call ``publish`` with each completed delivery, in order and never split across calls.

    A delivery is complete when arrival times pass the end of its day by the feed's allowed
    lateness, or when the input ends. Late rows are not dropped; they are assigned to the
    earliest open delivery.

    Args:
        aggregate: Reduces each day's rows, which have ``day`` in place of ``received_at``.
            It must preserve the columns, and is reapplied to its own output.
        publish: Called with the aggregated rows of one or more days and the micro-batch ID.
    """
    pending = SnapshotTable(
        job.folder / f"{name}_waiting",
        stream.withColumnRenamed("received_at", "day").schema,
    )
    progress = SnapshotTable(job.folder / f"{name}_progress", "open_from bigint")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        (prev_watermark,) = progress.read(batch_id).first() or (_MIN_WATERMARK,)
        watermark_day = floor_time(
            add_duration(F.max("received_at"), -job.feed.disorder), DAY
        )
        batch_watermark, ended = batch_df.agg(
            F.unix_micros(watermark_day), F.max("_ended")
        ).first()
        if prev_watermark == _MAX_WATERMARK and batch_watermark is not None:
            raise InputEndedError(job.folder)
        watermark = (
            prev_watermark
            if batch_watermark is None
            else max(prev_watermark, batch_watermark)
        )
        if ended:
            watermark = _MAX_WATERMARK

        day = F.greatest(
            floor_time("received_at", DAY), F.timestamp_micros(F.lit(prev_watermark))
        )
        new_df = batch_df.where(F.col("_ended").isNull()).withColumn("day", day)
        new_df = new_df.drop("received_at", "_ended")
        daily_df = materialize(
            aggregate(new_df.unionByName(pending.read(batch_id))), job.spark
        )
        is_complete = F.unix_micros("day") < watermark
        if watermark > prev_watermark:
            publish(daily_df.where(is_complete), batch_id)
            progress.write(
                job.spark.range(watermark, watermark + 1).toDF("open_from"), batch_id
            )
        pending.write(daily_df.where(~is_complete), batch_id)

    end_markers = job.end_of_input().select(F.lit(True).alias("_ended"))
    job.each_batch(
        stream.unionByName(end_markers, allowMissingColumns=True), name, process_batch
    )
