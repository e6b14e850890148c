"""Structured Streaming versions of the email, share and web-session extracts.

Each query reads its event table as a file stream, drops events that arrive
too late (arrival time minus event time over a limit; a row-wise rule, so
the result does not depend on micro-batch boundaries), removes replays with
state bounded by a watermark on arrival time, and keeps its aggregate in
checkpointed state. A restart with the same checkpoint resumes from the
last committed batch: no row is lost or counted twice.

Results are written in full after every batch (complete output mode) by
``foreachBatch`` overwriting the result table, which makes the write
idempotent on replay of a batch. The web-session query can instead run in
append mode, writing each day once the watermark on event time passes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from giftlens.functions.timecols import local_month_text, parse_utc_text
from giftlens.sources.tables import EMAIL_EVENTS, SHARE_ACTIONS, SITE_SESSIONS

c = F.col

EMAIL_SINCE = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
EMAIL_LATE = "7 days"
SHARE_LATE = "30 days"
SITE_LATE = "3 days"


def _late(arrival: str, event, limit: str):
    return (c(arrival) - event) > F.expr(f"INTERVAL {limit}")


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def email_monthly_counts_stream(events: DataFrame, donor_accounts: DataFrame) -> DataFrame:
    """Streaming aggregate of distinct sent / opened / clicked emails per donor, type and month."""
    on_time = events.where((c("sent_at") >= F.lit(EMAIL_SINCE)) & ~_late("ingested_at", c("sent_at"), EMAIL_LATE))
    keyed = on_time.withColumn("email_sent_month", local_month_text("sent_at"))
    # an id counts once per result group
    once = keyed.withWatermark("ingested_at", EMAIL_LATE).dropDuplicatesWithinWatermark(
        ["donor_id", "email_type", "email_sent_month", "email_id"])
    known = donor_accounts.select("donor_id").distinct().withColumn("_known", F.lit(True))
    tagged = once.join(known, "donor_id", "left").withColumn("donor_id", F.when(c("_known"), c("donor_id")))
    return tagged.groupBy("donor_id", "email_type", "email_sent_month").agg(
        F.count("email_id").alias("email_sent_count"),
        F.count(F.when(c("last_opened_at").isNotNull(), 1)).alias("email_open_count"),
        F.count(F.when(c("last_clicked_at").isNotNull(), 1)).alias("email_click_count"),
    )


def share_monthly_counts_stream(events: DataFrame) -> DataFrame:
    """Streaming count of distinct share events per donor and New York month."""
    on_time = events.where(c("event_id").isNotNull() & ~_late("ingested_at", c("event_at"), SHARE_LATE))
    keyed = on_time.withColumn("share_sent_month", local_month_text("event_at"))
    # an id counts once per result group
    once = keyed.withWatermark("ingested_at", SHARE_LATE).dropDuplicatesWithinWatermark(
        ["donor_id", "share_sent_month", "event_id"])
    return once.groupBy("donor_id", "share_sent_month").agg(
        F.count("event_id").alias("share_event_count"))


def site_session_day_stream(sessions: DataFrame, tracking_users: DataFrame) -> DataFrame:
    """Distinct on-time rows per identified donor, UTC day and session.

    State is one counter per (donor, day, session): a donor with very many
    sessions spreads over many small state entries instead of one growing
    set. Grouped by a one-day event-time window, so in append mode a day's
    rows are written once the watermark (latest start time minus three days)
    passes its end; in complete mode they are rewritten after each batch.
    """
    users = tracking_users.where(c("donor_id").isNotNull()).select("tracking_user_id", "donor_id")
    rows = sessions.withColumn("start_ts", parse_utc_text("start_time")).where(c("start_ts").isNotNull())
    rows = rows.where(~_late("ingested_at", c("start_ts"), SITE_LATE))
    once = rows.withWatermark("start_ts", SITE_LATE).dropDuplicatesWithinWatermark(list(SITE_SESSIONS.fieldNames()))
    joined = once.join(users, "tracking_user_id")
    per_session = joined.groupBy(F.window("start_ts", "1 day").alias("w"), "donor_id", "session_id").agg(
        F.count(F.lit(1)).alias("rows"))
    return per_session.select(
        "donor_id", F.to_date(F.convert_timezone(None, F.lit("UTC"), c("w.start"))).alias("activity_date"),
        "session_id", "rows")


def site_day_sessions(session_days: DataFrame) -> DataFrame:
    """Per (donor, day): distinct sessions and distinct rows, from the per-session stream output."""
    return session_days.groupBy("donor_id", "activity_date").agg(
        F.count(F.lit(1)).alias("sessions_day"), F.sum("rows").cast("bigint").alias("rows_day"))


def run_to_sink(query_df: DataFrame, sink_path: str, checkpoint_path: str, mode: str,
                available_now: bool = True) -> StreamingQuery:
    """Start the streaming query with a checkpoint; ``available_now`` processes what exists and stops."""
    writer = query_df.writeStream.option("checkpointLocation", checkpoint_path).outputMode(mode)
    if mode == "append":
        writer = writer.format("parquet").option("path", sink_path)
    else:
        writer = writer.foreachBatch(_overwrite_sink(sink_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def event_stream(spark: SparkSession, schema, folder: str, file_glob: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """A file stream of event files landing in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def email_stream_source(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    return event_stream(spark, EMAIL_EVENTS, folder, file_glob, max_files)


def share_stream_source(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    return event_stream(spark, SHARE_ACTIONS, folder, file_glob, max_files)


def site_stream_source(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    return event_stream(spark, SITE_SESSIONS, folder, file_glob, max_files)
