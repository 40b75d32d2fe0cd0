"""Write a stream to a snapshot folder with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cratekeep.operators.events import filter_events_since_earliest
from cratekeep.sources.snapshots import (
    Draft,
    Snapshot,
    find_latest_snapshot,
    open_snapshot,
    resolve_output_folder,
    publish,
)
from cratekeep.sources.storage import Storage


def run_available_now(
    stream_df: DataFrame,
    out_dir: str | None,
    start: Callable[[Draft], object],
    merge_batch: Callable[[Draft, DataFrame], object],
) -> Snapshot:
    """Process all data that has arrived since the last run for ``out_dir`` and return the latest snapshot.

    ``start`` initializes the tables on the first run, and ``merge_batch`` merges one micro-batch into them. All
    tables are published atomically with the batch ID, so a batch that Spark replays after a restart is either
    merged in full or skipped as already committed.
    """
    spark = stream_df.sparkSession
    folder = resolve_output_folder(spark, out_dir)
    checkpoint_dir = f"{folder}/checkpoint"
    previous_snapshot = find_latest_snapshot(spark, folder)
    if previous_snapshot is None:
        with publish(spark, folder) as out:
            start(out)
            out.notes["batch"] = -1
    elif previous_snapshot.notes.get("batch") != -1 and not Storage(spark).exists(
        checkpoint_dir
    ):
        # A new checkpoint would restart batch IDs at 0, so new batches would be skipped as already committed.
        raise FileNotFoundError(
            f"{folder} has tables but no checkpoint; restore it or use a new folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = open_snapshot(spark, folder)
        if batch_id <= snapshot.notes["batch"]:
            # The state store only advances when the batch is consumed, so write it to the noop sink.
            batch_df.write.format("noop").mode("append").save()
            return
        with publish(spark, folder, snapshot) as out:
            merge_batch(out, out.save("last_batch", batch_df))
            out.notes["batch"] = batch_id

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(availableNow=True)
    )
    writer.option("checkpointLocation", checkpoint_dir).start().awaitTermination()
    return open_snapshot(spark, folder)


def append_new_events(out: Draft, batch_df: DataFrame) -> DataFrame:
    """Deduplicate a micro-batch, append its previously unseen events to the ``events`` table and return them.

    Streaming ``dropDuplicates`` would keep every ID in state indefinitely, since events can be arbitrarily late,
    and would shuffle all duplicates of an event to one task. Here duplicates are combined before the shuffle. They
    also share an event time, so only history from the batch's earliest event onward is scanned.
    """
    new_events_df = batch_df.distinct()
    if "events" in out:
        new_events_df = new_events_df.join(
            filter_events_since_earliest(out["events"], batch_df, "event_time"),
            "event_id",
            "left_anti",
        )
    return out.append("events", new_events_df.select(batch_df.columns))
