"""Late-data handling, watermarking and deduplication for change feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.times import interval, to_instant

ALLOWED_DELAY = timedelta(hours=24)


def is_late() -> Column:
    """Return whether a change was received more than ``ALLOWED_DELAY`` after it occurred."""
    return F.col("received_at") > F.col("changed_at") + interval(ALLOWED_DELAY)


def drop_late_changes(changes: DataFrame) -> DataFrame:
    """Filter out late changes and set a watermark on ``event_time`` that drops none of the remaining rows.

    This assumes the feed is read in ``received_at`` order. Event time is capped at ``received_at``, so a producer
    with clock skew cannot advance the watermark past other producers' changes.
    """
    event_time = to_instant(F.least("changed_at", "received_at"))
    watermark_delay = f"{ALLOWED_DELAY.total_seconds() + 1:.0f} seconds"
    return (
        changes.filter(~is_late())
        .withColumn("event_time", event_time)
        .withWatermark("event_time", watermark_delay)
    )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Remove duplicate changes. After :func:`drop_late_changes`, state older than the watermark can be evicted.

    Streams have no map-side combine, so watermarked input is first deduplicated per input partition to limit skew
    from bursts of duplicates. Without a watermark, IDs are retained indefinitely, so only one state store is used.
    """
    if "event_time" not in changes.columns:
        return changes.dropDuplicates(["change_id"])
    dedup_keys = ["change_id", "event_time"]
    partially_deduplicated_df = changes.withColumn(
        "_salt", F.spark_partition_id()
    ).dropDuplicates([*dedup_keys, "_salt"])
    return partially_deduplicated_df.drop("_salt").dropDuplicates(dedup_keys)
