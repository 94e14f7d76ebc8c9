"""Gap-based sessionization of time intervals."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.times import interval, time_bucket


def with_session(
    df: DataFrame, key: str, *, start: str, end: str, gap: timedelta
) -> DataFrame:
    """Add a per-key ``session`` number that increments after a period of inactivity longer than ``gap``.

    Rows that start in the same ``gap``-wide time bucket always share a session, so the window only sorts one
    aggregate row per bucket. The bucket count is bounded by the time range, however many rows a key has.
    """
    bucketed_df = df.withColumn("_slot", time_bucket(F.col(start), gap))
    buckets = bucketed_df.groupBy(key, "_slot").agg(
        F.min(start).alias("start"), F.max(end).alias("end")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets.withColumn(
        "is_break", F.col("start") > max_previous_end + interval(gap)
    )
    sessions = flagged_df.select(
        key, "_slot", F.count_if("is_break").over(window).alias("session")
    )
    return bucketed_df.join(sessions, [key, "_slot"]).drop("_slot")
